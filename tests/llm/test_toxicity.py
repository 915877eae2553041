"""Tests for the toxicity model: valid probabilities, held-out accuracy and edge cases."""

import numpy as np
import pyarrow as pa
import pytest

from snaptrail.llm import toxicity
from snaptrail.llm.queries import read_table, toxicity_scores
from snaptrail.llm.words import TokenizedTexts
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_docs_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, table


def make_text(seed):
    """Generate synthetic text, with an invented insult for every third seed."""
    prefix = f"you grumbo{'xyz'[seed % 9 // 3]} " if seed % 3 == 0 else "you friend "
    return prefix + generate_text(seed, 40)


def make_labels_df(spark, labels):
    return with_conflicting_columns(table(spark, "doc_id BIGINT, toxic INT", labels))


TRAINING_DOCS = [(n, make_text(n)) for n in range(150)]
TOXICITY_LABELS = [(n, int(n % 3 == 0)) for n in range(150)]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [(None, 1), (1, None), (0, 1), (901, 0), (5_000, 1)]
    docs_df = make_docs_df(spark, [*TRAINING_DOCS, TRAINING_DOCS[0], *EDGE_CASE_DOCS])
    return toxicity.fit(
        docs_df, make_labels_df(spark, TOXICITY_LABELS + edge_case_labels)
    )


@pytest.mark.parametrize("context", ["you", "friend", "unseen"])
def test_both_class_models_sum_to_one_over_vocabulary_and_unknown_token(model, context):
    word_hashes = np.unique(
        TokenizedTexts(
            pa.array([text for _, text in TRAINING_DOCS] + ["unknown"])
        ).hashes
    )
    context_hashes = TokenizedTexts(pa.array([context])).hashes.repeat(len(word_hashes))
    probabilities = model.probabilities(context_hashes, word_hashes)
    assert probabilities.min() > 0
    assert probabilities.sum(axis=0, dtype=float) == pytest.approx([1, 1], abs=1e-5)


def test_classifies_unseen_texts_and_scores_edge_cases(spark, model):
    docs = [*((n, make_text(n)) for n in range(300, 360)), *EDGE_CASE_DOCS]
    scored_rows = toxicity.score(make_docs_df(spark, docs), model).collect()
    assert all(0 <= row.score <= 1 for row in scored_rows)
    expected = [(doc_id, "grumbo" in (text or "")) for doc_id, text in docs]
    assert to_multiset(
        (row.doc_id, row.score >= 0.5) for row in scored_rows
    ) == to_multiset(expected)
    assert toxicity.score(make_docs_df(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (2, 0)]], ids=["no labels", "one class"]
)
def test_returns_constant_low_score_when_a_class_is_missing(spark, labels):
    docs_df = make_docs_df(spark, TRAINING_DOCS[:6])
    scored_df = toxicity.score(
        docs_df, toxicity.fit(docs_df, make_labels_df(spark, labels))
    )
    [score] = {row.score for row in scored_df.collect()}
    assert 0 < score < 0.5


def test_training_sample_respects_per_class_size_limit(spark):
    examples = toxicity._sample_examples(
        make_docs_df(spark, TRAINING_DOCS),
        make_labels_df(spark, TOXICITY_LABELS),
        5_000,
    )
    assert all(4_000 < size <= 5_000 for size in toxicity._class_sizes(examples))


def test_base_rate_comes_from_all_labels_not_the_sample(spark):
    # These synthetic texts contain no words and give no evidence, so their score is the base rate.
    docs_df = make_docs_df(
        spark, [(n, f"{n:b}".translate({48: ".", 49: "-"})) for n in range(4_000)]
    )
    labels_df = make_labels_df(spark, [(n, int(n % 10 == 0)) for n in range(4_000)])
    model = toxicity.fit(docs_df, labels_df, class_bytes=400 * 256)
    assert toxicity.score(docs_df, model).first().score == pytest.approx(0.1, abs=0.03)


def test_achieves_high_f1_on_held_out_sample_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = toxicity_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    f1_expr = "2 * sum(toxic * predicted) / sum(toxic + predicted)"
    assert scored_df.filter("held_out").selectExpr(f1_expr).first()[0] > 0.9
