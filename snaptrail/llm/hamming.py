"""SimHash fingerprints and clustering by Hamming distance.

If two fingerprints differ in at most k bits, they match on at least one of any k + 1 disjoint bit
blocks. Each fingerprint is therefore assigned to one bucket per block and compared only within
buckets. The same holds for a bucket's free (not yet fixed) bits, so oversized buckets are split
recursively, first across tasks and then within them. No pair is missed, and the size of each
bucket in a task is bounded.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set

from snaptrail.llm.batches import (
    GOLDEN_RATIO_64,
    Batches,
    binary_array,
    flatten_bytes,
    coalesce_batches,
    sort_hashes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    runs,
    split_batches,
    rebatch_by_key,
)
from snaptrail.llm.staging import stage
from snaptrail.operators.graph import connected_components
from snaptrail.operators.joins import broadcast_if_small, union_all

BUCKET_ROWS = 250_000
_BATCH_ROWS = 50_000
# Small buckets are shuffled together, packed into parts of about this many fingerprints.
_PART_ROWS = 2_000
_PART_SCHEMA = "part BIGINT, free BIGINT, fingerprints BINARY"
_PACKING_BYTES = 4 << 20
# Sorting a fingerprint into one more bucket costs about as much as this many comparisons.
_SORT_COST = 8
_BYTE_LANES = np.uint64(0x0101010101010101)

MaskFunction = Callable[[int], list[int]]
PairBatches = Iterator[tuple[np.ndarray, np.ndarray]]


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the bitwise strict majority of each consecutive group of `counts` hashes (0 if empty)."""
    # Count eight bits at once, one per byte lane. Chunks of 255 hashes cannot overflow a lane.
    chunk_counts = -(-counts // 255)
    starts = np.repeat(
        lengths_to_offsets(counts)[:-1], chunk_counts
    ) + 255 * concat_ranges(0, chunk_counts)
    non_empty = counts > 0
    first_chunks = lengths_to_offsets(chunk_counts)[:-1][non_empty]
    result = np.zeros((len(counts), 8), np.uint8)
    for bit in range(8):
        sums = np.add.reduceat((hashes >> bit) & _BYTE_LANES, starts)
        bit_counts = np.add.reduceat(
            sums.view(np.uint8).reshape(-1, 8), first_chunks, dtype=np.int64
        )
        result[non_empty] |= (2 * bit_counts > counts[non_empty, None]).view(
            np.uint8
        ) << bit
    return result.view(np.int64).ravel()


def cluster_by_hamming_distance(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Cluster the distinct values of a staged `fingerprint` column, linking pairs within `max_distance`.

    Returns `fingerprint` and `label` for every fingerprint that has a neighbour. The label is one
    of the cluster's fingerprints. Each bucket emits a spanning forest rather than all of its pairs.
    """
    if not 0 <= max_distance < 16:
        raise ValueError("max_distance must be between 0 and 15")
    edges = (
        _bucket_fingerprints(
            fingerprints, max_distance, max(bucket_rows, 1 << max_distance)
        )
        .repartition("part")
        .sortWithinPartitions("free", "part")
        .mapInArrow(
            partial(_find_spanning_edges, radius=max_distance), "a BIGINT, b BIGINT"
        )
    )
    return connected_components_bigint(stage(edges.distinct())).toDF(
        "fingerprint", "label"
    )


def connected_components_bigint(edges: DataFrame) -> DataFrame:
    """Run `connected_components` on BIGINT nodes, contracting edges locally to save iterations."""
    return connected_components(
        edges, lambda df: df.mapInArrow(_contract_to_stars, "a BIGINT, b BIGINT")
    )


def _contract_to_stars(batches: Batches) -> Batches:
    for batch in coalesce_batches(batches, _PACKING_BYTES):
        nodes, edges = np.unique_inverse(
            np.stack([batch[column].to_numpy() for column in "ab"])
        )
        roots = nodes[union_roots(np.arange(len(nodes)), edges)]
        yield pa.record_batch({"a": roots, "b": nodes}).filter(roots != nodes)


def _bucket_fingerprints(
    fingerprints: DataFrame, radius: int, bucket_rows: int
) -> DataFrame:
    """Replicate fingerprints into buckets of at most `bucket_rows`, and pack the buckets into parts."""
    num_parts = fingerprints.count() // _PART_ROWS + 1

    def pack_buckets(df: DataFrame, masks_of: MaskFunction) -> DataFrame:
        pack = partial(_pack_fingerprints, parts=num_parts, masks_of=masks_of)
        return df.select("fingerprint", "free").mapInArrow(pack, _PART_SCHEMA)

    pending = fingerprints.selectExpr("fingerprint", "-1L AS free")
    masks, packed_dfs = [-1], []
    while True:
        map_entries = (
            f"{mask}L, array({', '.join(f'{submask}L' for submask in _split_free_mask(mask, radius))})"
            for mask in masks
        )
        bucketed = pending.selectExpr(
            "fingerprint", f"explode(map({', '.join(map_entries)})[free]) AS free"
        ).selectExpr("*", "fingerprint & ~free AS block")
        bucket_sizes = bucketed.groupBy("free", "block").count()
        oversized = stage(bucket_sizes.filter(col("count") > bucket_rows).drop("count"))
        masks = oversized.agg(collect_set("free")).first()[0]
        if not masks:
            return union_all(
                [
                    *packed_dfs,
                    pack_buckets(pending, partial(_split_free_mask, radius=radius)),
                ]
            )
        oversized = broadcast_if_small(oversized)
        within_limit = bucketed.join(oversized, ["free", "block"], "left_anti")
        packed_dfs.append(pack_buckets(within_limit, lambda free: [free]))
        pending = stage(
            bucketed.join(oversized, ["free", "block"], "left_semi").drop("block")
        )


def _split_free_mask(free: int, radius: int) -> list[int]:
    """Split the `free` bits into `radius + 1` blocks and return the signed mask left by fixing each."""
    bits = [
        1 << pos if pos < 63 else -(1 << 63) for pos in range(64) if free >> pos & 1
    ]
    return [free - sum(bits[block :: radius + 1]) for block in range(radius + 1)]


def _pack_fingerprints(batches: Batches, parts: int, masks_of: MaskFunction) -> Batches:
    """Pack fingerprints into binary values by `part`, a set of whole buckets with one `free` mask.

    Each fingerprint goes into one bucket per mask that `masks_of` returns for its current mask.
    """
    for batch in coalesce_batches(batches, _PACKING_BYTES):
        masks = batch["free"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        for mask in batch["free"].unique().to_pylist():
            values = fingerprints[masks == mask]
            for free in masks_of(mask):
                order, part_indices = sort_hashes(
                    mix64((values & ~free).view(np.uint64)) % parts
                )
                starts, sizes = runs(part_indices)
                free_masks = np.full(len(starts), free)
                part_keys = (
                    mix64(free_masks.view(np.uint64)) + part_indices[starts]
                ).view(np.int64)
                packed = binary_array(values[order], sizes)
                yield pa.record_batch(
                    {"part": part_keys, "free": free_masks, "fingerprints": packed}
                )


def _find_spanning_edges(batches: Batches, radius: int) -> Batches:
    for batch in rebatch_by_key(
        split_batches(batches, "fingerprints", 8 * _BATCH_ROWS), "part"
    ):
        masks = batch["free"].to_numpy()
        for start, size in zip(*runs(masks)):
            packed = batch["fingerprints"][start : start + size]
            free = int(masks[start])
            values = np.sort(flatten_bytes(packed)[0].view(np.int64))
            indices = np.arange(len(values))
            bucketed = _sort_by_fixed_bits(values, indices, free)
            roots = find_component_roots(
                len(values), _find_close_pairs(values, *bucketed, free, radius)
            )
            non_root = roots != indices
            yield pa.record_batch({"a": values[roots[non_root]], "b": values[non_root]})


def _sort_by_fixed_bits(
    values: np.ndarray, indices: np.ndarray, free: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return `indices` sorted by a hash of the fixed bits, and each one's count of later hash matches."""
    order, block_hashes = sort_hashes(
        (values[indices] & ~free).view(np.uint64) * GOLDEN_RATIO_64 >> 32
    )
    starts, sizes = runs(block_hashes)
    return indices[order], np.repeat(starts + sizes - 1, sizes) - np.arange(len(order))


def _find_close_pairs(
    values: np.ndarray,
    indices: np.ndarray,
    candidate_counts: np.ndarray,
    free: int,
    radius: int,
) -> PairBatches:
    compare_cost = candidate_counts.sum()
    split_cost = _SORT_COST * (radius + 1) * len(indices)
    if compare_cost > 2 * split_cost:
        splits = [
            (*_sort_by_fixed_bits(values, indices, mask), mask)
            for mask in _split_free_mask(free, radius)
        ]
        if compare_cost > split_cost + sum(split[1].sum() for split in splits):
            for split in splits:
                yield from _find_close_pairs(values, *split, radius)
            return
    bits = values[indices].view(np.uint64)
    active = np.flatnonzero(candidate_counts)
    offset = 1
    while len(active):
        matches = active[
            np.bitwise_count(bits.take(active) ^ bits[offset:].take(active)) <= radius
        ]
        if len(matches):
            yield indices[matches], indices[matches + offset]
        active = active.compress(candidate_counts.take(active) > offset)
        offset = offset + 1


def find_component_roots(size: int, pairs: PairBatches) -> np.ndarray:
    """Return the smallest node in the component of each of `size` nodes, using a bounded edge buffer."""
    roots = np.arange(size)
    buffer = []
    num_buffered = 0
    for pair in pairs:
        edges = np.stack(pair)
        buffer.append(edges[:, roots[edges[0]] != roots[edges[1]]])
        num_buffered += buffer[-1].shape[1] + 1
        if num_buffered > size:
            roots = union_roots(roots, np.hstack(buffer))
            buffer = []
            num_buffered = 0
    return union_roots(roots, np.hstack(buffer)) if buffer else roots


def union_roots(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Union the 2 x N `edges` and return the smallest node in each node's component. Mutates `roots`."""
    while edges.size:
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
