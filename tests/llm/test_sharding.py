"""Tests for shard assignment: balanced sizes, low edge cut and contiguous slots."""

from collections import Counter
from random import Random
from zlib import crc32

import pytest

from snaptrail.llm.queries import document_shards
from snaptrail.llm.sharding import assign_shards
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_docs_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, table


def get_shard_sizes(rows):
    """Return the total size of each shard, asserting that its slots are contiguous from 0."""
    shard_sizes = {}
    for shard in {row.shard for row in rows}:
        shard_rows = [row for row in rows if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        shard_sizes[shard] = sum(row["size"] or 0 for row in shard_rows)
    return shard_sizes


def shard_documents(spark, folder, docs):
    make_docs_df(spark, docs).write.parquet(str(folder / "documents.parquet"))
    return document_shards(spark, str(folder)).collect()


def test_colocates_duplicates_unless_they_exceed_shard_capacity(spark, tmp_path):
    texts = [generate_text(n, 5 + n % 9) for n in range(1_200)]
    texts += [text for n, text in enumerate(texts[:60]) for _ in range(1 + n % 5)]
    hot_text = generate_text(5_000, 9)
    rows = shard_documents(spark, tmp_path, list(enumerate(texts + [hot_text] * 700)))

    shard_sizes = get_shard_sizes(rows)
    max_doc_size = max(row["size"] for row in rows)
    assert sorted(shard_sizes) == list(range(8))
    assert max(shard_sizes.values()) - min(shard_sizes.values()) <= 3 * max_doc_size
    shards_per_text = Counter(
        crc for crc, _ in {(row.text_crc32, row.shard) for row in rows}
    )
    assert shards_per_text.pop(crc32(hot_text.encode())) >= 3
    assert sum(count > 1 for count in shards_per_text.values()) <= 6


def test_detects_communities_under_tight_capacity_limits(spark):
    rng = Random(0)
    edges = [(n, n % 4 + 4 * rng.randrange(60)) for n in range(240) for _ in range(6)]
    irregular_edges = [(None, 1), (2, 2), (3, 999), edges[0]]
    docs_df = table(
        spark, "doc_id INT, size INT", [*((n, 10) for n in range(240)), (500, None)]
    )
    rows = assign_shards(
        with_conflicting_columns(docs_df),
        table(spark, "a INT, b INT", edges + irregular_edges),
        4,
        0.1,
        tolerance=0.05,
    ).collect()

    shard_by_doc = {row.doc_id: row.shard for row in rows}
    assert len(rows) == 241 and max(get_shard_sizes(rows).values()) <= 660
    # Hash partitioning would cut 75% of the edges.
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b in edges) < 0.3 * len(edges)


@pytest.mark.parametrize("docs", [EDGE_CASE_DOCS, []], ids=["odd", "empty"])
def test_assigns_every_row_a_shard_and_slot(spark, tmp_path, docs):
    rows = shard_documents(spark, tmp_path, docs)
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    expected = [
        (doc_id, len(content) + 1, crc32(content), "bytes")
        for doc_id, content in encoded_docs
    ]
    assert to_multiset(row[:4] for row in rows) == to_multiset(expected)
    assert set(get_shard_sizes(rows)) <= set(range(8))
