"""Tests for SimHash near-duplicate grouping, checked against brute-force pairwise comparison."""

import re
from random import Random

import pytest
import xxhash

from snaptrail.llm import hamming, queries, simhash
from snaptrail.llm.hamming import cluster_by_hamming_distance
from tests.llm.brute_force import hamming_distance, label_components
from tests.llm.corpus import EDGE_CASE_DOCS, make_docs_df, generate_text
from tests.support import to_multiset, table

LONG_TEXT = generate_text(1, 900)
DOCS = [
    *EDGE_CASE_DOCS,
    (7, LONG_TEXT),
    *((10 + n, f"{LONG_TEXT} {generate_text(n, 4 * n)}") for n in range(12)),
    (30, "one"),
    (31, "éé two words\x00 😀 漢字かな"),
]


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        words[pos : pos + 3] for pos in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def compute_expected_groups(docs):
    docs = sorted(docs, key=lambda doc: (doc[0] is None, doc[0]))
    fingerprints = [fingerprint(text) for _, text in docs]
    labels = label_components(fingerprints, lambda a, b: hamming_distance(a, b) <= 3)
    return [
        (doc[0], f"{fp:016x}", docs[label][0])
        for doc, fp, label in zip(docs, fingerprints, labels)
    ]


@pytest.mark.parametrize("docs", [DOCS, []], ids=["odd", "empty"])
def test_fingerprints_and_groups_match_brute_force(spark, tmp_path, docs):
    make_docs_df(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    assert to_multiset(queries.near_copy_groups(spark, str(tmp_path))) == to_multiset(
        compute_expected_groups(docs)
    )


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    duplicates = [
        (2, LONG_TEXT),
        (2, LONG_TEXT),
        (3, f"{LONG_TEXT} x"),
        (None, LONG_TEXT),
    ]
    docs_df = make_docs_df(spark, [*duplicates, (5, ""), (4, None)])
    deduped_df = simhash.drop_near_copies(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert sorted(row.doc_id for row in deduped_df.collect()) == [2, 4]


@pytest.mark.parametrize("radius, bucket_rows", [(3, 10_000), (3, 150), (0, 5)])
def test_splitting_skewed_buckets_preserves_clusters(spark, radius, bucket_rows):
    rng = Random(0)
    # Only a few bits vary, so nearly all fingerprints collide in the same buckets.
    varying_bits = [bit for bit in range(0, 63, 2) if bit % 4 or bit < 30]
    colliding = {
        sum(1 << bit for bit in varying_bits if rng.random() < 0.5) - 2**63
        for _ in range(900)
    }
    fingerprints = sorted(colliding | {rng.getrandbits(63) for _ in range(50)})
    fingerprints_df = table(spark, "fingerprint BIGINT", [(fp,) for fp in fingerprints])

    labels = dict(
        cluster_by_hamming_distance(fingerprints_df, radius, bucket_rows).collect()
    )
    actual = label_components(
        fingerprints, lambda a, b: labels.get(a, a) == labels.get(b, b)
    )
    assert actual == label_components(
        fingerprints, lambda a, b: hamming_distance(a, b) <= radius
    )
    assert bool(labels) == bool(radius)


def test_fingerprints_are_packed_and_shuffled_once_per_block(spark):
    fingerprints_df = spark.range(60_000, numPartitions=2).selectExpr(
        "xxhash64(id) AS fingerprint"
    )
    bucketed_df = hamming._bucket_fingerprints(fingerprints_df, 5, hamming.BUCKET_ROWS)
    assert bucketed_df.count() < 600
    by_partition = bucketed_df.selectExpr(
        "part", "length(fingerprints) DIV 8 AS size"
    ).groupBy("part")
    partition_sizes = [size for _, size in by_partition.sum("size").collect()]
    assert sum(partition_sizes) == 6 * 60_000 and max(partition_sizes) < 6_000
