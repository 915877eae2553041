"""Split a corpus into fragments keyed by minimizer, and filter out those unique to one document.

The *anchor* (minimizer) of a byte window is the minimum hash of its shorter substrings, so equal
windows have equal anchors. Adjacent windows usually share an anchor, and a run of such windows is
a *fragment*. A fragment whose anchor appears in no other document cannot be a cross-document
duplicate, so its text does not need to be shuffled.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from math import ceil, log
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from snaptrail.llm.batches import (
    GOLDEN_RATIO_64,
    Batches,
    flatten_bytes,
    mix64,
    segment_ids,
    concat_ranges,
    runs,
    split_batches,
)
from snaptrail.operators.balance import estimate_task_count

MAX_FRAGMENT_WINDOWS = 21
BUCKET_TEXT_BYTES = 4 << 20
MAX_FAN_OUT = 16_384
_MAX_TASK_BUCKETS = 64
_PACK_BYTES = 5 << 20
_SCAN_CHUNK_BYTES = 1 << 16
# Anchors seen more often than this in one task are hot keys: always kept, and salted to avoid skew.
_COMMON_ANCHOR_THRESHOLD = 8
_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64))
_FRAGMENT_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("length", "<i4"),
        ("anchor", "<i8"),
        ("role", "u1"),
    ]
)
# Roles of a hot anchor's fragments: the first flags the anchor in its bucket; the rest are salted.
_WITNESS, _SPARE = 1, 2
_PACK_SCHEMA = "bucket INT, pack BINARY"


def find_shared_fragments(texts: DataFrame, window: int, total_bytes: int) -> DataFrame:
    """Return `doc_id`, `start`, `length` and `anchor` of fragments that may occur in other documents.

    `texts` has a non-null `doc_id` and binary `text`, totaling about `total_bytes`. Fragments are
    shuffled as binary packs, one per anchor bucket, costing about one byte per byte of text. With
    more than `MAX_FAN_OUT` buckets the shuffle runs in multiple stages to avoid tiny packs.
    """
    min_buckets = total_bytes // BUCKET_TEXT_BYTES + 1
    num_tasks = max(
        min(min_buckets, estimate_task_count(texts, None)),
        min_buckets // _MAX_TASK_BUCKETS,
    )
    buckets = num_tasks * ceil(min_buckets / num_tasks)
    num_stages = max(ceil(log(buckets, MAX_FAN_OUT)), 1)
    first_packer, *later_packers = (
        partial(
            _pack_fragments,
            buckets=buckets,
            spread=ceil(buckets ** (1 / num_stages)) ** stages_left,
        )
        for stages_left in reversed(range(num_stages))
    )

    def shuffle_by_bucket(packs_df: DataFrame) -> DataFrame:
        return packs_df.repartitionById(num_tasks, "bucket").sortWithinPartitions(
            "bucket"
        )

    # Sort the input so that a retried task detects the same hot anchors.
    sorted_df = texts.select("doc_id", "text").sortWithinPartitions("doc_id", "text")
    packs_df = sorted_df.mapInArrow(
        partial(_emit_fragments, window=window, pack=first_packer), _PACK_SCHEMA
    )
    for pack in later_packers:
        packs_df = shuffle_by_bucket(packs_df).mapInArrow(
            partial(_forward_fragments, pack=pack), _PACK_SCHEMA
        )
    return shuffle_by_bucket(packs_df).mapInArrow(
        _filter_shared_fragments, "doc_id BIGINT, start INT, length INT, anchor BIGINT"
    )


def _emit_fragments(batches: Batches, window: int, pack: Callable) -> Batches:
    for batch in split_batches(batches, "text", _PACK_BYTES):
        fragments = np.frombuffer(
            bytearray().join(_extract_fragments(batch, window)), _FRAGMENT_DTYPE
        )
        anchors = fragments["anchor"].copy()
        sorted_anchors = np.sort(anchors)
        starts, sizes = runs(sorted_anchors)
        hot_indices = np.flatnonzero(
            pc.is_in(
                anchors,
                pa.array(sorted_anchors[starts[sizes > _COMMON_ANCHOR_THRESHOLD]]),
            )
        )
        fragments["role"][hot_indices] = _SPARE
        fragments["role"][
            hot_indices[np.unique(anchors[hot_indices], return_index=True)[1]]
        ] = _WITNESS
        yield pack(fragments, int(_hash_positions(fragments[:1]).sum()))


def _forward_fragments(batches: Batches, pack: Callable) -> Batches:
    return (pack(fragments, bucket) for bucket, fragments in _unpack_fragments(batches))


def _filter_shared_fragments(batches: Batches) -> Batches:
    for _, fragments in _unpack_fragments(batches):
        order = np.argsort(fragments["anchor"])
        starts, sizes = runs(fragments["anchor"][order])
        doc_ids = fragments["doc_id"][order]
        is_shared = np.minimum.reduceat(doc_ids, starts) < np.maximum.reduceat(
            doc_ids, starts
        )
        is_shared |= np.maximum.reduceat(fragments["role"][order], starts) >= _WITNESS
        shared_indices = np.sort(order[np.repeat(is_shared, sizes)])
        yield pa.record_batch(
            {
                name: fragments[name][shared_indices]
                for name in _FRAGMENT_DTYPE.names[:-1]
            }
        )


def _pack_fragments(
    found: np.ndarray, sender: int, buckets: int, spread: int
) -> pa.RecordBatch:
    """Serialize fragments into one pack per destination bucket.

    Each fragment is routed to the group of `spread` consecutive buckets that contains its final
    bucket, and `sender` selects the bucket within that group.
    """
    partition_keys = found["anchor"].copy()
    is_salted = found["role"] == _SPARE
    partition_keys[is_salted] = _hash_positions(found[is_salted])
    group_ids = (partition_keys % buckets // spread).astype(
        np.min_scalar_type(buckets // spread)
    )
    order = np.argsort(group_ids, kind="stable")
    starts, sizes = runs(group_ids[order])
    # Transpose into byte planes so that the high bytes compress well in the shuffle.
    rows = (
        found.view(np.uint8).reshape(-1, _FRAGMENT_DTYPE.itemsize).take(order, axis=0)
    )
    packs = [
        rows[start : start + size].T.copy().tobytes()
        for start, size in zip(starts, sizes)
    ]
    bucket_ids = group_ids[order[starts]].astype(np.int32) * spread + sender % spread
    return pa.record_batch({"bucket": bucket_ids, "pack": pa.array(packs, pa.binary())})


def _unpack_fragments(batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each bucket's id and deserialized fragments. The input must be sorted by bucket."""
    packs = (
        pack
        for batch in batches
        for pack in zip(batch["bucket"].to_pylist(), batch["pack"])
    )
    for bucket, bucket_packs in groupby(packs, itemgetter(0)):
        planes = (np.frombuffer(pack.as_buffer(), np.uint8) for _, pack in bucket_packs)
        rows = [part.reshape(_FRAGMENT_DTYPE.itemsize, -1).T.ravel() for part in planes]
        yield bucket, np.concatenate(rows).view(_FRAGMENT_DTYPE)


def _hash_positions(found: np.ndarray) -> np.ndarray:
    """Return a uniformly distributed hash of each fragment's `doc_id` and `start`."""
    position_keys = found["doc_id"].astype(np.uint64) * GOLDEN_RATIO_64 + found[
        "start"
    ].astype(np.uint64)
    return mix64(position_keys) >> 16


def _extract_fragments(batch: pa.RecordBatch, window: int) -> Iterator[np.ndarray]:
    """Yield the fragments of a batch's texts. Every window belongs to exactly one fragment."""
    data, offsets = flatten_bytes(batch["text"])
    doc_ids = batch["doc_id"].to_numpy()
    ngrams_per_window = min(MAX_FRAGMENT_WINDOWS, (window + 1) // 2)
    boundaries = np.concatenate([offsets, offsets - window + 1])
    for base in range(0, len(data) - window + 1, _SCAN_CHUNK_BYTES):
        hashes = _BYTE_HASHES.take(data[base : base + _SCAN_CHUNK_BYTES + window - 1])
        hashes = _rolling_reduce(
            hashes, window - ngrams_per_window + 1, _combine_hashes
        )
        anchors = _rolling_reduce(
            hashes, ngrams_per_window, lambda left, right, _: np.minimum(left, right)
        )

        is_run_start = np.append(True, anchors[1:] != anchors[:-1])
        is_run_start[
            boundaries[(boundaries >= base) & (boundaries < base + len(anchors))] - base
        ] = True
        starts = np.flatnonzero(is_run_start)
        stops = np.append(starts[1:], len(anchors))
        rows = np.searchsorted(offsets, base + starts, "right") - 1
        is_within_doc = base + starts + window <= offsets[rows + 1]
        # Split runs of more than `ngrams_per_window` windows, which only occur in periodic text.
        fragment_counts = is_within_doc * -((starts - stops) // ngrams_per_window)
        run_ids = segment_ids(fragment_counts)
        fragment_starts = starts[run_ids] + ngrams_per_window * concat_ranges(
            0, fragment_counts
        )

        fragments = np.zeros(len(run_ids), _FRAGMENT_DTYPE)
        fragments["doc_id"] = doc_ids[rows[run_ids]]
        fragments["start"] = base + fragment_starts - offsets[rows[run_ids]]
        fragments["length"] = (
            np.minimum(stops[run_ids] - fragment_starts, ngrams_per_window) + window - 1
        )
        fragments["anchor"] = mix64(anchors[fragment_starts]) >> 16
        yield fragments


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of `width` values, doubling the covered width at each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:], covered)
        covered = covered + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray, width: int) -> np.ndarray:
    return left * np.uint64(pow(int(GOLDEN_RATIO_64), width, 1 << 64)) + right
