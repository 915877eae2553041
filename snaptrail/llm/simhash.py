"""Near-duplicate document detection with SimHash.

Documents are split into words on ASCII whitespace, with A to Z lowercased. A fingerprint bit is set
if it is set in more than half of the XXH64 hashes of the document's word shingles. A text with too
few words for a shingle is treated as a single shingle. A null text, or one without words, has
fingerprint zero and is linked like any other.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from snaptrail.llm.batches import Batches, split_batches
from snaptrail.llm.columns import (
    DOC_KEY_TYPE,
    doc_key,
    doc_text,
    pack_with_doc_key,
    dedup_by_doc_key,
)
from snaptrail.llm.hamming import cluster_by_hamming_distance, majority_bits
from snaptrail.llm.staging import limit_arrow_batch_size, stage, stage_result
from snaptrail.operators.joins import join_skewed_lookup

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42


def near_copy_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (as a signed long) and `component_id` for every row.

    Documents are linked if their fingerprints differ in at most `max_distance` bits, and
    `component_id` is the smallest id in the connected component. Rows with a null or duplicate id
    are treated like any other; a component with only null ids has a null `component_id`.
    """
    doc_fingerprints = stage(fingerprints(docs, shingle_words))
    representatives = stage_result(
        docs.sparkSession,
        lambda: _find_group_representatives(doc_fingerprints, max_distance).filter(
            "has_company"
        ),
    )
    return join_skewed_lookup(
        doc_fingerprints,
        representatives,
        "fingerprint",
        representatives.count(),
        "left",
    ).selectExpr(
        "doc.doc_id", "fingerprint", "coalesce(first, doc).doc_id AS component_id"
    )


def drop_near_copies(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the first document of each `near_copy_groups` group, dropping its duplicate rows too."""

    def find_representative_keys() -> DataFrame:
        representatives = _find_group_representatives(
            stage(fingerprints(docs, shingle_words)), max_distance
        )
        return representatives.filter("is_first").selectExpr("first AS doc")

    # Avoid a semi join, which the optimizer would push below the deduplication.
    representative_keys = stage_result(docs.sparkSession, find_representative_keys)
    return (
        dedup_by_doc_key(pack_with_doc_key(docs))
        .join(representative_keys, "doc")
        .select("row.*")
    )


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return the `doc` key and SimHash `fingerprint` of every row."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(doc_key(), doc_text().cast("binary").alias("text")).mapInArrow(
        partial(_fingerprint_batches, width=shingle_words),
        f"doc {DOC_KEY_TYPE}, fingerprint BIGINT",
    )


def _find_group_representatives(
    doc_fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Map each distinct fingerprint to the `first` document of its group.

    `is_first` is true if that document has this fingerprint, and `has_company` is true if the
    group has more than one row.
    """
    distinct_fingerprints = stage(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min("doc").alias("own"), count("*").alias("copies")
        )
    )
    clustered = stage(
        cluster_by_hamming_distance(distinct_fingerprints, max_distance).join(
            distinct_fingerprints, "fingerprint"
        )
    )
    representatives = clustered.groupBy("label").agg(F.min("own").alias("leader"))
    assignments = join_skewed_lookup(
        clustered.select("fingerprint", "label"),
        representatives,
        "label",
        clustered.count(),
    )
    return distinct_fingerprints.join(assignments, "fingerprint", "left").selectExpr(
        "fingerprint",
        "coalesce(leader, own) AS first",
        "coalesce(leader, own) = own AS is_first",
        "leader IS NOT NULL OR copies > 1 AS has_company",
    )


def _fingerprint_batches(batches: Batches, width: int) -> Batches:
    for batch in split_batches(batches, "text"):
        hashes = [_shingle_hashes(text, width) for text in batch["text"].to_pylist()]
        simhashes = majority_bits(
            np.concatenate(hashes), np.array([len(row) for row in hashes])
        )
        yield pa.record_batch({"doc": batch["doc"], "fingerprint": simhashes})


def _shingle_hashes(text: bytes, width: int) -> np.ndarray:
    words = text.lower().split()
    shingles = zip(*(words[offset:] for offset in range(min(width, len(words)))))
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED))
    return np.fromiter(hashes, np.uint64)
