"""Exact substring deduplication with suffix arrays: remove passages found in an earlier document.

A single Burrows-Wheeler transform (BWT) of the whole corpus would be rewritten once per byte of its
longest text. So the corpus is split into short overlapping fragments, keyed such that equal windows
have equal keys (`anchors`). Each task builds the BWT and longest common prefix (LCP) array of its
own distinct fragments, column by column (`collection_bwt`). Suffixes that share a window-length
prefix are then adjacent, and all but those of the earliest document are duplicates. Anchors only
determine where text is compared, and never cause a missed match.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    isnull,
    length,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from snaptrail.files import FileStore
from snaptrail.llm.anchors import find_shared_fragments
from snaptrail.llm.batches import (
    Batches,
    flatten_bytes,
    list_array,
    concat_ranges,
    runs,
    split_batches,
    rebatch_by_key,
)
from snaptrail.llm.collection_bwt import sort_suffixes
from snaptrail.llm.columns import doc_id
from snaptrail.llm.staging import limit_arrow_batch_size, stage, stage_result
from snaptrail.operators.joins import broadcast_if_small, join_skewed_lookup
from snaptrail.scratch import new_scratch_path

WINDOW_BYTES = 50
COLLECTION_FRAGMENTS = 100_000
_HOT_ANCHOR_SAMPLE = 1_000
# Must match the seed of Spark's xxhash64, so a document's own fragments can be looked up by hash.
_SPARK_SEED = 42


def remove_duplicate_spans(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    collection_fragments: int = COLLECTION_FRAGMENTS,
) -> DataFrame:
    """Remove every `window`-byte substring that also occurs in a document with a smaller id.

    For every row, the result has `doc_id`, the `n_bytes` of its UTF-8 text, the maximal removed
    `spans` (`start`, `stop`) and the `kept` bytes, which may begin or end inside a character.
    Matches are computed on the original input and never cross document boundaries, and duplicates
    within a document are kept. Rows that share an id are not deduplicated against each other. Rows
    with a null id have no ordering, so they are left intact and cause no removals from other rows.

    Each BWT covers about `collection_fragments` fragments; this does not affect the result.
    """
    if window < 1:
        raise ValueError("window must be positive")
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    texts = docs.select(
        doc_id(), coalesce("text", lit("")).cast("binary").alias("text")
    )
    marked = stage_result(spark, lambda: _mark_candidates(texts, window))
    duplicate_windows = stage_result(
        spark, lambda: _find_duplicate_windows(marked, window, collection_fragments)
    )
    return (
        marked.selectExpr(
            "doc_id", "text", "is_copy", "suspects.start", "suspects.length"
        )
        .join(duplicate_windows, _is_owner(), "left")
        .drop("owner")
        .mapInArrow(
            partial(_remove_spans, window=window),
            "doc_id BIGINT, n_bytes BIGINT, spans ARRAY<STRUCT<start: BIGINT, stop: BIGINT>>,"
            " kept BINARY",
        )
    )


def _mark_candidates(texts: DataFrame, window: int) -> DataFrame:
    """Flag exact duplicates of an earlier text as `is_copy`, and add `suspects` to the rest.

    `suspects` lists the candidate fragments, which may also occur in another document.
    """
    is_eligible = col("doc_id").isNotNull() & (length("text") >= window)
    texts = texts.withColumn("variant", xxhash64("text"))
    digest_exprs = [
        "doc_id",
        "variant",
        "unhex(sha2(text, 256)) AS digest",
        "length(text) AS size",
    ]
    digests = stage(texts.filter(is_eligible).selectExpr(*digest_exprs))
    canonical_ids = digests.groupBy("digest").agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    )
    canonical_ids = stage(canonical_ids.filter("n > 1"))
    duplicates = join_skewed_lookup(
        digests, canonical_ids, "digest", canonical_ids.count()
    ).filter("doc_id > first")
    duplicates = stage(
        duplicates.selectExpr("doc_id", "variant", "true AS is_copy").distinct()
    )
    flagged = texts.join(
        broadcast_if_small(duplicates), ["doc_id", "variant"], "left"
    ).drop("variant")

    total_bytes = digests.selectExpr("coalesce(sum(size), 0)").first()[0]
    candidates = stage(
        find_shared_fragments(
            flagged.filter(is_eligible & isnull("is_copy")), window, total_bytes
        )
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list(struct("start", "length", "anchor"))).alias(
                "suspects"
            )
        )
        .withColumnRenamed("doc_id", "owner")
    )
    return flagged.join(candidates, _is_owner(), "left").drop("owner")


def _is_owner() -> Column:
    """Return the join condition `doc_id = owner`, salting null ids to avoid partition skew."""
    salted_match = coalesce("doc_id", xxhash64("text")) == col("owner")
    return salted_match & col("doc_id").isNotNull()


def _find_duplicate_windows(
    marked: DataFrame, window: int, collection_fragments: int
) -> DataFrame:
    """Return, for each `owner`, the `hashes` of the candidate fragments that first occur in it.

    `repeats` holds a bitmask per fragment with one bit per window, set if an earlier document has
    that window in a different fragment. A candidate that its document does not own is a duplicate
    in full.
    """
    spark = marked.sparkSession
    fragments_expr = (
        "transform(suspects, s -> (s.anchor, substring(t, s.start + 1, s.length)))"
    )
    fragments = stage(
        marked.filter("is_copy IS NULL")
        .selectExpr(
            "doc_id",
            f"inline(transform(array(text), t -> {fragments_expr})[0]) AS (anchor, text)",
        )
        .filter(length("text") >= window)
        .groupBy("anchor", "text")
        .agg(F.min("doc_id").alias("owner"))
    )
    # Both comparison strategies are exact, so a sampled estimate is enough to choose between them.
    sample_fraction = min(1.0, _HOT_ANCHOR_SAMPLE / collection_fragments)
    anchor_counts = (
        fragments.select("anchor")
        .sample(sample_fraction, seed=0)
        .groupBy("anchor")
        .count()
    )
    hot_anchors = stage(
        anchor_counts.filter(
            col("count") > sample_fraction * collection_fragments
        ).select("anchor")
    )

    scratch_dir = new_scratch_path(spark, "piles")
    compare = partial(
        _compare_suffixes,
        window=window,
        min_rows=collection_fragments,
        folder=FileStore(spark, scratch_dir).qualify(scratch_dir),
    )
    duplicate_masks = (
        fragments.join(broadcast_if_small(hot_anchors), "anchor", "left_anti")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .withColumn("hash", xxhash64("text"))
        .mapInArrow(compare, "owner BIGINT, hash BIGINT, repeats BIGINT")
    )
    if not hot_anchors.isEmpty():
        hot_fragments = fragments.join(
            broadcast_if_small(hot_anchors), "anchor", "left_semi"
        )
        duplicate_masks = duplicate_masks.unionByName(
            _compare_windows(hot_fragments, window)
        )
    return (
        duplicate_masks.repartition("owner")
        .groupBy("owner")
        .agg(collect_list(struct("hash", "repeats")).alias("own"))
        .selectExpr("owner", "own.hash AS hashes", "own.repeats")
    )


def _compare_suffixes(
    batches: Batches, window: int, min_rows: int, folder: str
) -> Batches:
    for batch in rebatch_by_key(batches, "anchor", min_rows):
        group_sizes = runs(batch["anchor"].to_numpy())[1]
        shared_anchor_rows = np.flatnonzero(np.repeat(group_sizes > 1, group_sizes))
        duplicate_masks = np.zeros(len(batch), np.int64)
        if len(shared_anchor_rows):
            duplicate_masks[shared_anchor_rows] = _flag_repeated_windows(
                batch.take(shared_anchor_rows), window, folder
            )
        yield batch.select(["owner", "hash"]).append_column(
            "repeats", pa.array(duplicate_masks)
        )


def _flag_repeated_windows(
    fragments: pa.RecordBatch, window: int, folder: str
) -> np.ndarray:
    data, offsets = flatten_bytes(fragments["text"])
    owners = fragments["owner"].to_numpy()
    duplicate_masks = np.zeros(len(fragments), np.int64)
    for bucket in sort_suffixes(data, offsets, folder):
        matches_previous = bucket.lcp >= window
        matched = np.flatnonzero(matches_previous | np.roll(matches_previous, -1))
        starts, sizes = runs(np.cumsum(~matches_previous[matched]))
        positions = bucket.suffix[matched].astype(np.int64)
        rows = np.searchsorted(offsets, positions, "right") - 1
        is_duplicate = owners[rows] > np.repeat(
            np.minimum.reduceat(owners[rows], starts), sizes
        )
        np.bitwise_or.at(
            duplicate_masks,
            rows[is_duplicate],
            1 << (positions - offsets[rows])[is_duplicate],
        )
    return duplicate_masks


def _compare_windows(fragments: DataFrame, window: int) -> DataFrame:
    """Compute the `repeats` bitmasks by grouping windows, for anchors too large for one task."""
    exploded = fragments.selectExpr(
        "*", f"explode(sequence(0, length(text) - {window})) AS bit"
    )
    windows = stage(
        exploded.selectExpr(
            "owner",
            "xxhash64(text) AS hash",
            "bit",
            f"substring(text, bit + 1, {window}) AS bytes",
        )
    )
    shared_windows = stage(
        windows.groupBy("bytes")
        .agg(F.min("owner").alias("first"), F.max("owner").alias("last"))
        .filter("first < last")
    )
    return (
        join_skewed_lookup(
            windows, shared_windows, "bytes", shared_windows.count(), "left"
        )
        .groupBy("owner", "hash")
        .agg(expr("bit_or(if(owner > first, shiftleft(1L, bit), 0L)) AS repeats"))
    )


def _remove_spans(batches: Batches, window: int) -> Batches:
    for batch in split_batches(batches, "text"):
        list_columns = [
            batch[name] for name in ("start", "length", "hashes", "repeats")
        ]
        sizes, span_bounds, deduped_texts = [], [], []
        for text, is_copy, *fields in zip(
            batch["text"].to_pylist(), batch["is_copy"], *list_columns
        ):
            arrays = (
                f.values.to_numpy() if f.is_valid else np.empty(0, int) for f in fields
            )
            spans = (
                [0, len(text)]
                if is_copy.is_valid
                else _compute_removed_spans(text, *arrays, window)
            )
            bounds = [0, *spans, len(text)]
            deduped_texts.append(
                b"".join(
                    text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
                )
            )
            sizes.append(len(text))
            span_bounds.append(np.array(spans, np.int64))
        flat_bounds = np.concatenate(span_bounds)
        spans = pa.StructArray.from_arrays(
            [flat_bounds[::2], flat_bounds[1::2]], ["start", "stop"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pa.array(sizes, pa.int64()),
                "spans": list_array(spans, [len(row) // 2 for row in span_bounds]),
                "kept": pa.array(deduped_texts, pa.binary()),
            }
        )


def _compute_removed_spans(
    text: bytes,
    starts: np.ndarray,
    lengths: np.ndarray,
    owned_hashes: np.ndarray,
    owned_masks: np.ndarray,
    window: int,
) -> list[int]:
    """Merge a text's duplicate windows into spans, returned as alternating starts and stops."""
    if not len(starts):
        return []
    mask_by_hash: dict[int, int] = {}
    for digest, mask in zip(
        owned_hashes.view(np.uint64).tolist(), owned_masks.tolist()
    ):
        mask_by_hash[digest] = mask_by_hash.get(digest, 0) | mask
    stops = np.minimum(starts + lengths, len(text))
    fragments = (
        text[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())
    )
    masks = [
        mask_by_hash.get(xxhash.xxh64_intdigest(fragment, _SPARK_SEED), -1)
        for fragment in fragments
    ]
    window_counts = np.maximum(stops - starts - window + 1, 0)
    window_offsets = concat_ranges(0, window_counts)
    is_duplicate = (
        np.repeat(np.array(masks, np.int64), window_counts) >> window_offsets
    ) & 1 == 1
    positions = np.sort(
        (np.repeat(starts, window_counts) + window_offsets)[is_duplicate]
    )
    if not len(positions):
        return []
    gaps = np.flatnonzero(np.diff(positions) > window)
    first_positions = positions[np.append(0, gaps + 1)]
    last_positions = positions[np.append(gaps, -1)]
    return np.column_stack([first_positions, last_positions + window]).ravel().tolist()
