"""Tests for block-max WAND against exhaustive scoring, and for detecting injected benchmark text."""

from collections import Counter

import numpy as np
import pytest

from snaptrail.llm import decontamination as leaks
from snaptrail.llm.batches import mix64, segment_ids
from snaptrail.llm.queries import benchmark_leaks, read_table
from snaptrail.llm.wand import K1, B, BlockMaxIndex
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_docs_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, table

# Synthetic benchmark items.
BENCHMARK_ITEMS = [
    (1, f"{generate_text(1, 20)}?", generate_text(2, 10)),
    (1, f"{generate_text(1, 20)}?", generate_text(2, 10)),
    (2, generate_text(3, 300), None),
    (None, None, generate_text(4, 3)),
    (4, "", "?"),
    *((n, generate_text(n, 25), generate_text(n + 100, 5)) for n in range(10, 40)),
]


def make_items_df(spark, items):
    return with_conflicting_columns(
        table(spark, "item_id BIGINT, question STRING, answer STRING", items)
    )


@pytest.mark.parametrize("threshold", [0.05, 0.35, 0.7])
def test_index_search_matches_exhaustive_bm25_scoring(threshold):
    rng = np.random.default_rng(0)
    items, queries = (
        [
            mix64(rng.zipf(1.3, rng.integers(1, 40)).astype(np.uint64))
            for _ in range(count)
        ]
        for count in (75, 200)
    )
    doc_freqs = Counter(word for item in items for word in set(item))
    idf = {
        word: np.log1p((len(items) - n + 0.5) / (n + 0.5))
        for word, n in doc_freqs.items()
    }
    lengths = np.array(list(map(len, items)))
    words = np.concatenate(items)

    expected = {}
    for item_id, item in enumerate(items):
        length_norm = K1 * (1 - B + B * len(item) / lengths.mean())
        weights = {
            w: idf[w] * tf * (K1 + 1) / (tf + length_norm)
            for w, tf in Counter(item).items()
        }
        for query_id, query_words in enumerate(queries):
            score = sum(weights.get(word, 0) for word in set(query_words)) / sum(
                weights.values()
            )
            if score >= threshold:
                expected[query_id, item_id] = score

    word_idf = np.array([idf[word] for word in words])
    index = BlockMaxIndex(words, lengths, word_idf, lengths.mean(), threshold)
    term_ids = index.terms.find(np.concatenate(queries))
    query_ids = segment_ids(np.array(list(map(len, queries))))
    hit_batches = index.search(query_ids[term_ids >= 0], term_ids[term_ids >= 0])
    hits = [hit for batch in hit_batches for hit in zip(*batch)]
    assert len(hits) == len(expected) > 20
    assert {
        (query_id, item_id): score for query_id, item_id, score in hits
    } == pytest.approx(expected)


@pytest.mark.parametrize("shard_words", [leaks.SHARD_WORDS, 500])
def test_flags_contamination_at_any_offset(spark, shard_words):
    item_text = f"{generate_text(1, 20)}? {generate_text(2, 10)}"
    edited_words = item_text.split()
    edited_words[10] = "changed"
    contaminated_docs = {
        **{
            n: f"{generate_text(50, n)} {item_text} {generate_text(51, 200 - n)}"
            for n in range(0, 201, 5)
        },
        301: item_text.replace(" ", ",\n").replace("a", "A"),
        302: " ".join(edited_words),
        303: f"{generate_text(52, 30)} “{generate_text(1, 20)}”",
        304: f"{generate_text(53, 9_000)} {generate_text(3, 300)}",
        305: f"{generate_text(54, 9)} {generate_text(4, 3)}",
        403: generate_text(3, 100),
    }
    clean_docs = [
        (401, " ".join(sorted(item_text.split()))),
        (402, generate_text(2, 10)),
    ]
    docs = [
        *contaminated_docs.items(),
        (301, contaminated_docs[301]),
        *clean_docs,
        *EDGE_CASE_DOCS,
    ]

    flagged_rows = leaks.flag_contaminated(
        make_docs_df(spark, docs),
        make_items_df(spark, BENCHMARK_ITEMS),
        shard_words=shard_words,
    ).collect()
    assert to_multiset(row[:2] for row in flagged_rows) == to_multiset(
        (n, n in contaminated_docs) for n, _ in docs
    )
    matches = {
        row.doc_id: (row.item_id, row.question_overlap, row.answer_overlap)
        for row in flagged_rows
    }
    assert {matches[n] for n in contaminated_docs if n <= 301} == {(1, 1, 1)}
    assert [matches[302], matches[303]] == [(1, 0.95, 1), (1, 1, 0)]
    assert [matches[304], matches[305]] == [(2, 1, None), (None, None, 1)]


def test_detects_question_without_its_long_answer(spark):
    question = generate_text(60, 13)
    short_question = generate_text(61, 12)
    answer = generate_text(62, 90)
    items_df = make_items_df(
        spark, [(1, question, answer), (2, short_question, generate_text(63, 90))]
    )
    texts = [
        f"{generate_text(64, 70)} {question}",
        f"{question} {answer}",
        short_question,
        generate_text(60, 6),
    ]
    flagged_df = leaks.flag_contaminated(
        make_docs_df(spark, list(enumerate(texts))), items_df
    )
    actual_df = flagged_df.select(
        "doc_id", "n_items", "item_id", "question_overlap", "answer_overlap"
    )
    no_match = (0, None, None, None)
    assert to_multiset(actual_df) == to_multiset(
        [(0, 1, 1, 1, None), (1, 1, 1, 1, 1), (2, *no_match), (3, *no_match)]
    )


@pytest.mark.parametrize("shard_words", [leaks.SHARD_WORDS, 200])
def test_detects_exact_ngram_match_regardless_of_overlap_ratio(spark, shard_words):
    # Synthetic items; the first two share one 13-gram.
    words = generate_text(70, 300).split()
    overlapping_text = f"{generate_text(71, 287)} {generate_text(70, 13)}"
    items_df = make_items_df(
        spark,
        [
            (1, " ".join(words), None),
            (2, overlapping_text, None),
            (3, generate_text(72, 59), ""),
        ],
    )
    ngram_docs = [
        (n, "pad " * n + " ".join(words[n : n + 13]) + " pad" * (n % 3))
        for n in range(288)
    ]
    short_docs = [(401, " ".join(words[:12])), (402, " ".join(words[12:24]))]
    docs_df = (
        make_docs_df(spark, [*ngram_docs, (300, generate_text(72, 29)), *short_docs])
        .coalesce(1)
        .sort("doc_id")
    )

    leaks_df = leaks.find_leaks(docs_df, items_df, shard_words=shard_words)
    expected = [
        *((n, 1, 13 / 300) for n, _ in ngram_docs),
        (0, 2, 13 / 300),
        (300, 3, 29 / 59),
    ]
    assert to_multiset(
        leaks_df.select("doc.doc_id", "item_id", "overlap")
    ) == to_multiset(expected)
    retrieved_df = leaks.find_leaks(
        docs_df, items_df, min_score=0.001, min_overlap=13 / 300
    )
    scores = [
        [row.score for row in df.sort("doc", "item_id").collect()]
        for df in (leaks_df, retrieved_df)
    ]
    assert scores[0] == pytest.approx(scores[1])


def test_drops_only_contaminated_rows(spark):
    docs_df = make_docs_df(
        spark,
        [
            (1, generate_text(3, 300)),
            (1, "clean"),
            (None, generate_text(3, 300)),
            (None, None),
        ],
    )
    clean_df = leaks.drop_contaminated(docs_df, make_items_df(spark, BENCHMARK_ITEMS))
    assert clean_df.dtypes == docs_df.dtypes
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(
        [(1, "clean"), (None, None)]
    )


def test_handles_empty_inputs(spark):
    assert leaks.flag_contaminated(
        make_docs_df(spark, []), make_items_df(spark, BENCHMARK_ITEMS)
    ).isEmpty()
    assert (
        leaks.drop_contaminated(
            make_docs_df(spark, [(1, "a")]), make_items_df(spark, [])
        ).count()
        == 1
    )


def test_split_items_uses_last_sentence_as_answer(spark):
    items_df = table(
        spark, "item_id INT, text STRING", [(1, "A. B?\nC."), (2, "A."), (3, None)]
    )
    actual = sorted(leaks.split_items(items_df).collect())
    assert actual == [(1, "A. B?", "C."), (2, "A.", ""), (3, None, None)]


def test_flags_sample_documents_containing_benchmark_items(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    items = [row.text for row in read_table(spark, data_dir, "benchmark").collect()]
    docs = read_table(spark, data_dir, "documents").collect()
    exact_match_ids = {
        doc.doc_id for doc in docs if any(item in doc.text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in benchmark_leaks(spark, data_dir).collect()
        if row.contaminated
    }
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(exact_match_ids)
    )
