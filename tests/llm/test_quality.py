"""Tests for quality metrics (against a Python reference), rule ordering and short-circuiting."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import assert_true, expr, repeat, sha2

from snaptrail.llm import quality
from snaptrail.llm.quality import QualityRule
from snaptrail.llm.queries import quality_verdicts, read_table
from tests.llm.corpus import EDGE_CASE_DOCS, make_docs_df, generate_text
from tests.support import to_multiset

LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 9),
    "repeated_phrases": f"{generate_text(2, 5)} {generate_text(3, 39)} {generate_text(2, 5)}",
    "repeated_lines": f"{generate_text(4, 30)}\nmenu\nmenu\nmenu\nmenu",
    "many_symbols": " | ".join(generate_text(5, 30).split()),
    "mostly_capitals": generate_text(6, 30).upper(),
    "few_letters": " ".join(map(str, range(100, 130))),
    "odd_word_length": " ".join("abcdefghijkl"),
}


def compute_expected_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
    ngrams = [tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)]
    counts = Counter(ngrams)
    num_repeated = len(
        {
            pos + i
            for pos, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(5)
        }
    )
    num_symbols = len(re.findall(r"[#*$%&|<>]", text))
    failed = len(words) < 10 or 100 * num_repeated > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


@pytest.mark.parametrize("is_empty", [False, True], ids=["odd", "empty"])
def test_metrics_match_reference_implementation(spark, tmp_path, is_empty):
    edge_cases = [
        "a a a a a",
        "a a a a a a",
        "a b c d e a b c d e a",
        "x\n\n \n \nx\nx\r\nx",
        "<&>",
    ]
    docs = (
        []
        if is_empty
        else [*EDGE_CASE_DOCS, *enumerate([*LOW_QUALITY_TEXTS.values(), *edge_cases])]
    )
    make_docs_df(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    result = quality_verdicts(spark, str(tmp_path)).collect()
    assert to_multiset(row[:7] for row in result) == to_multiset(
        (doc_id, *compute_expected_metrics(text or "")) for doc_id, text in docs
    )
    assert not any(row.kept and row.base_failed for row in result)


def test_each_rule_rejects_matching_text_and_boundary_cases_pass(spark):
    valid_texts = [
        generate_text(1, 10),
        f"{generate_text(2, 5)} {generate_text(3, 40)} {generate_text(2, 5)}",
    ]
    docs_df = make_docs_df(
        spark,
        [
            *enumerate([*LOW_QUALITY_TEXTS.values(), *valid_texts]),
            *[(None, valid_texts[0])] * 2,
        ],
    )
    reasons = dict(
        quality.assess_quality(docs_df).select("doc_id", "rejected_by").collect()
    )
    assert [reasons[doc_id] for doc_id in range(len(LOW_QUALITY_TEXTS) + 2)] == [
        *LOW_QUALITY_TEXTS,
        None,
        None,
    ]

    filtered_df = quality.drop_low_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert to_multiset(filtered_df.select("doc_id")) == to_multiset(
        [(7,), (8,), (None,), (None,)]
    )


def test_orders_cheap_selective_rules_first_and_redundant_rules_last(spark):
    def slow_predicate(metrics):
        return sha2(repeat(metrics["text"], 20_000), 512) != ""

    rules = [
        QualityRule(
            "slow", lambda metrics: slow_predicate(metrics) & (metrics["n_words"] <= 30)
        ),
        QualityRule(
            "implied",
            lambda metrics: slow_predicate(metrics) & (metrics["n_words"] <= 10),
        ),
        QualityRule("cheap", lambda metrics: metrics["n_words"] <= 20),
    ]
    plan = quality.plan_cascade(
        make_docs_df(spark, [(n, generate_text(n, n)) for n in range(1, 41)]), rules
    )
    rejection_rates = [(estimate.rule.name, estimate.rejected) for estimate in plan]
    assert rejection_rates == [("cheap", 0.5), ("slow", 0.5), ("implied", 0)]


def test_cascade_short_circuits_after_first_rejection(spark):
    rules = [
        QualityRule("empty", lambda metrics: metrics["n_words"] == 0),
        QualityRule(
            "fragile", lambda metrics: assert_true(metrics["n_words"] > 0).isNotNull()
        ),
    ]
    assessed_df = quality.assess_quality(
        make_docs_df(spark, [(1, ""), (2, "word")]), rules, sample_rows=0
    )
    assert dict(assessed_df.select("doc_id", "kept").collect()) == {1: False, 2: True}


def test_additional_rules_agree_with_sample_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labeled_df = quality_verdicts(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    by_label = labeled_df.filter("NOT base_failed").groupBy("quality")
    pass_rates = dict(by_label.agg(expr("avg(int(kept))")).collect())
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1
