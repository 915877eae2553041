"""Cluster near-duplicate lines with MinHash LSH, avoiding an all-pairs comparison.

A line's signature is the minimum hash of its character shingles under each of 64 seeds (Broder,
1997). Lines share a bucket if they agree on one *band* of a few seeds, and match if their lengths
are close and they agree on enough of the other seeds. The search is probabilistic: recall is
lowest for lines with so many evenly spread edits that few shingles stay intact.

Many lines share no bucket with a line of similar length. So a small *probe* is shuffled to each
bucket first, and the line's *entry*, which is eight times as large, is shuffled only where the
probe found a candidate.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, floor

from snaptrail.llm.batches import (
    GOLDEN_RATIO_64,
    Batches,
    binary_array,
    flatten_bytes,
    sort_hashes,
    list_array,
    mix64,
    lengths_to_offsets,
    slice_by_weight,
    run_starts,
    runs,
    rebatch_by_key,
)
from snaptrail.llm.linking import find_linked_groups
from snaptrail.llm.staging import stage
from snaptrail.operators.joins import union_all

NUM_HASHES = 64
PART_ROWS = 200_000
# Approximate number of probes or entries per task. A task processes one `part` at a time.
_TASK_PROBES = 12 * PART_ROWS
_TASK_ENTRIES = 3 * PART_ROWS
# Approximate disk budget per probe sent. Entries are shuffled in multiple passes so that they and
# their probes stay within it.
_DISK_BYTES_PER_PROBE = 12
# A signature block (`sheet`) holds the lines of one LSH config whose ids differ only in this many
# low bits. Those bits are the line's `row` in the block.
_ROW_BITS = 16
_LENGTH_BINS_PER_DOUBLING = 24
# Small enough for a chunk of shingles to stay in the CPU cache while all seeds are applied.
_SHINGLE_CHUNK_SIZE = 1 << 16
_HASH_MULTIPLIERS = (
    mix64(np.arange(1, NUM_HASHES + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
# Each multiplier divided by the previous one, modulo 2^32, so that hashes can be updated in place.
_MULTIPLIER_RATIOS = _HASH_MULTIPLIERS * np.uint32(
    [pow(prev, -1, 1 << 32) for prev in [1, *_HASH_MULTIPLIERS[:-1].tolist()]]
)
# A line in a bucket. `marks` holds four bits of each MinHash value, one in each word. Buckets whose
# keys collide within a `part` are searched together, which loses no pairs.
_ENTRY_DTYPE = np.dtype(
    [("key", "u4"), ("length", "u4"), ("wording", "u8"), ("marks", "u8", 4)]
)
# `spot` is the bucket key plus the line's length bin.
_PROBE_DTYPE = np.dtype([("spot", "u4"), ("row", "u2")])
_PROBE_SCHEMA = "part BIGINT, sheet BIGINT, probes BINARY, entries BINARY"


class _LshConfig(NamedTuple):
    """LSH parameters for lines of up to `longest` characters. Longer lines need longer shingles."""

    longest: float
    piece_chars: int
    bands: np.ndarray
    min_agreeing: int


_PAIR_BANDS = np.arange(NUM_HASHES).reshape(-1, 2)
_TRIPLE_BANDS = (np.arange(NUM_HASHES)[:, None] + [0, 1, 3]) % NUM_HASHES
_LSH_CONFIGS = (
    _LshConfig(14, 2, _TRIPLE_BANDS, 20),
    _LshConfig(40, 3, _TRIPLE_BANDS, 20),
    _LshConfig(100, 5, _PAIR_BANDS, 18),
    _LshConfig(np.inf, 8, _PAIR_BANDS, 16),
)


def compute_signatures(lines: list[str], min_ratio: float) -> dict[str, pa.Array]:
    """Return each line's `length` and MinHash `signature`, concatenated across its LSH configs."""
    lengths = np.fromiter(map(len, lines), np.int32, len(lines))
    line_indices, config_ids = _assign_lsh_configs(lengths, min_ratio)
    minhashes = np.empty((len(line_indices), NUM_HASHES), np.uint16)
    for config_id, config in enumerate(_LSH_CONFIGS):
        if rows := line_indices[config_ids == config_id].tolist():
            config_lines = [lines[row] for row in rows]
            minhashes[config_ids == config_id] = _compute_minhashes(
                config_lines, lengths[rows], config.piece_chars
            )
    signature = binary_array(minhashes, np.bincount(line_indices, minlength=len(lines)))
    return {"length": pa.array(lengths), "signature": signature}


def find_minhash_clusters(signatures: DataFrame, min_ratio: float) -> DataFrame:
    """Return the cluster id (`hood`) and line id (`wording`) of lines that match within a bucket.

    `signatures` must be staged, with the columns from `compute_signatures` and the id of each
    distinct line as `wording`. The search is fastest if the ids increase with few gaps. A line can
    belong to several clusters, at most one per band of its LSH configs.
    """
    parallelism = signatures.sparkSession.sparkContext.defaultParallelism
    n_probes = max(signatures.count(), 1) * len(_PAIR_BANDS)
    n_parts, n_tasks = (
        max(n_probes // n_rows, parallelism) for n_rows in (PART_ROWS, _TASK_PROBES)
    )
    partition_id = expr(f"int(part DIV {len(_LSH_CONFIGS)})")
    candidates = stage(
        signatures.select("wording", "length", "signature")
        .coalesce(n_tasks)
        .mapInArrow(
            partial(_build_probes, parts=n_parts, min_ratio=min_ratio), _PROBE_SCHEMA
        )
        .repartitionById(n_tasks, partition_id)
        .sortWithinPartitions("part")
        .mapInArrow(partial(_drop_isolated_probes, min_ratio=min_ratio), _PROBE_SCHEMA),
        "snappy",
    )
    probes = candidates.drop("entries")
    blocks = candidates.select("sheet", "entries").dropna()
    n_entries = (
        probes.selectExpr("ifnull(sum(length(probes)), 0)").first()[0]
        // _PROBE_DTYPE.itemsize
    )
    disk_budget = (
        n_probes * _DISK_BYTES_PER_PROBE
        - min(n_entries, n_probes) * _PROBE_DTYPE.itemsize
    )
    n_passes = (
        n_entries
        * _ENTRY_DTYPE.itemsize
        // max(disk_budget, _TASK_ENTRIES * _ENTRY_DTYPE.itemsize)
        + 1
    )
    n_tasks = max(n_entries // (n_passes * _TASK_ENTRIES), parallelism)
    clusters_per_pass = [
        stage(
            probes.filter(floor(partition_id * n_passes / n_parts) == pass_index)
            .repartition(n_tasks, "sheet")
            .groupBy("sheet")
            .cogroup(blocks.repartition(n_tasks, "sheet").groupBy("sheet"))
            .applyInArrow(_resolve_probes, "part BIGINT, entries BINARY")
            .repartitionById(n_tasks, partition_id)
            .sortWithinPartitions("part")
            .mapInArrow(
                lambda batches: map(_clusters_to_batch, _hoods(batches, min_ratio)),
                "hood BIGINT, wordings ARRAY<BIGINT>",
            )
        )
        for pass_index in range(n_passes)
    ]
    return (
        union_all(clusters_per_pass)
        .distinct()
        .select("hood", explode("wordings").alias("wording"))
    )


def _assign_lsh_configs(
    lengths: np.ndarray, min_ratio: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of line indices and their LSH config ids. Empty lines get no config.

    The length ranges overlap, so two lines share a config if their length ratio is at least
    `min_ratio`.
    """
    max_lengths = [config.longest for config in _LSH_CONFIGS]
    min_lengths = [
        max(int((prev_max + 1) * min_ratio), 1) for prev_max in [0, *max_lengths[:-1]]
    ]
    return np.nonzero(
        (lengths[:, None] >= min_lengths) & (lengths[:, None] <= max_lengths)
    )


def _compute_minhashes(lines: list[str], lengths: np.ndarray, width: int) -> np.ndarray:
    padding = "\n" * (width - 1)
    code_points = np.frombuffer(
        padding.join(["", *lines, ""]).encode("utf-32-le"), np.uint32
    )
    shingle_counts = lengths + width - 1
    offsets = lengths_to_offsets(shingle_counts)
    minhashes = np.empty((NUM_HASHES, len(lines)), np.uint32)
    for rows in slice_by_weight(shingle_counts, _SHINGLE_CHUNK_SIZE):
        hashes = _hash_shingles(
            code_points[offsets[rows.start] : offsets[rows.stop] + width - 1], width
        )
        starts = offsets[rows] - offsets[rows.start]
        for ratio, seed_minhashes in zip(_MULTIPLIER_RATIOS, minhashes[:, rows]):
            hashes *= ratio
            np.minimum.reduceat(hashes, starts, out=seed_minhashes)
    return mix64(minhashes.astype(np.uint64)).astype(np.uint16).T


def _hash_shingles(code_points: np.ndarray, width: int) -> np.ndarray:
    """Hash every shingle of `width` code points into a cache-line-aligned array."""
    n_shingles = len(code_points) - width + 1
    buffer = np.empty(len(code_points) + 16, np.uint32)
    hashes = buffer[-buffer.ctypes.data % 64 // buffer.itemsize :][:n_shingles]
    hashes[:] = _polynomial_hashes(code_points, width)
    for multiplier in _HASH_MULTIPLIERS[1:3]:
        hashes *= multiplier
        hashes ^= hashes >> 15
    return hashes


def _polynomial_hashes(code_points: np.ndarray, width: int) -> np.ndarray:
    """Compute the polynomial hash of every window of `width` code points from narrower windows."""
    if width == 1:
        return code_points
    suffix_width = 1 if width % 2 else width // 2
    prefix_hashes = _polynomial_hashes(code_points, width - suffix_width)
    hashes = prefix_hashes[:-suffix_width] * pow(
        int(_HASH_MULTIPLIERS[0]), suffix_width, 1 << 32
    )
    hashes += (code_points if width % 2 else prefix_hashes)[width - suffix_width :]
    return hashes


def _iter_signature_blocks(
    batches: Batches, min_ratio: float
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each signature block's id with the ids, lengths and MinHash values of its lines."""
    keyed_batches = (
        b.append_column("span", pc.shift_right(b["wording"], _ROW_BITS))
        for b in batches
    )
    for span_id, span in _iter_groups(keyed_batches, "span"):
        line_ids = span["wording"].to_numpy()
        lengths = span["length"].to_numpy()
        minhashes = (
            flatten_bytes(span["signature"])[0].view(np.uint16).reshape(-1, NUM_HASHES)
        )
        line_indices, config_ids = _assign_lsh_configs(lengths, min_ratio)
        for config_id in np.flatnonzero(np.bincount(config_ids)).tolist():
            block_id = span_id * len(_LSH_CONFIGS) + config_id
            rows = np.flatnonzero(config_ids == config_id)
            yield block_id, line_ids[line_indices[rows]], lengths[
                line_indices[rows]
            ], minhashes.take(rows, axis=0)


def _iter_groups(batches: Batches, key: str) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in rebatch_by_key(batches, key):
        keys = batch[key].to_numpy()
        for start, size in zip(*runs(keys)):
            yield int(keys[start]), batch[start : start + size]


def _length_bins(lengths: np.ndarray | float) -> np.ndarray:
    return (_LENGTH_BINS_PER_DOUBLING * np.log2(lengths)).astype(np.uint32)


def _build_probes(batches: Batches, parts: int, min_ratio: float) -> Batches:
    """Build a probe per line and band, packed by `part`: a set of whole buckets of one LSH config.

    One output row per block also carries the block's `entries`, so signatures are read only once.
    """
    for block_id, line_ids, lengths, minhashes in _iter_signature_blocks(
        batches, min_ratio
    ):
        config_id = block_id % len(_LSH_CONFIGS)
        partition_ids, keys = _buckets(minhashes, _LSH_CONFIGS[config_id].bands, parts)
        order = np.argsort(partition_ids, axis=None, kind="stable")
        probes = np.empty(len(order), _PROBE_DTYPE)
        probes["spot"] = (keys + _length_bins(lengths)[:, None]).take(order)
        probes["row"] = line_ids.astype(np.uint16).take(order // keys.shape[1])
        starts, sizes = runs(partition_ids.take(order))
        entries = [None] * len(starts)
        entries[int(keys[0, 0]) % len(starts)] = _entries(
            line_ids, lengths, minhashes
        ).tobytes()
        yield pa.record_batch(
            {
                "part": partition_ids.take(order[starts]).astype(np.int64)
                * len(_LSH_CONFIGS)
                + config_id,
                "sheet": np.full(len(starts), block_id),
                "probes": binary_array(probes, sizes),
                "entries": entries,
            }
        )


def _buckets(
    minhashes: np.ndarray, bands: np.ndarray, parts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the partition id (below `parts`) and 31-bit bucket key for each line and band."""
    keys = np.empty((len(minhashes), len(bands)), np.uint32)
    partition_ids = np.empty(keys.shape, np.min_scalar_type(parts))
    for rows in slice_by_weight(
        np.full(len(minhashes), 2 * NUM_HASHES), _SHINGLE_CHUNK_SIZE
    ):
        hashes = bands[:, 0].astype(np.uint64)
        for seeds in bands.T:
            hashes = hashes << 16 | minhashes[rows].take(seeds, axis=1)
        hashes = mix64(hashes)
        partition_ids[rows], keys[rows] = (hashes >> 32) * parts >> 32, hashes.astype(
            np.uint32
        ) >> 1
    return partition_ids, keys


def _entries(
    wordings: np.ndarray, lengths: np.ndarray, minhashes: np.ndarray
) -> np.ndarray:
    """Build an entry for each line, leaving the bucket key unset."""
    entries = np.zeros(len(minhashes), _ENTRY_DTYPE)
    entries["wording"], entries["length"] = wordings, lengths
    low_bytes = minhashes.astype(np.uint8)
    for bit, bit_plane in enumerate(entries["marks"].T):
        bit_plane[:] = np.packbits(low_bytes & 1 << bit).view(np.uint64)
    return entries


def _drop_isolated_probes(batches: Batches, min_ratio: float) -> Batches:
    """Drop probes whose bucket has no other line of similar length."""
    # The extra margin allows for rounding.
    max_bin_distance = _length_bins(1.001 / np.clip(min_ratio, 2.0**-32, 1)) + 1
    for _, part in _iter_groups(batches, "part"):
        data, offsets = flatten_bytes(part["probes"])
        probes = data.view(_PROBE_DTYPE)
        order, sorted_keys = sort_hashes(probes["spot"])
        close_pairs = np.flatnonzero(np.diff(sorted_keys) <= max_bin_distance)
        selected = np.zeros(len(probes), bool)
        selected[order[close_pairs]] = selected[order[close_pairs + 1]] = True
        selected = np.flatnonzero(selected)
        sizes = np.diff(np.searchsorted(selected, offsets // _PROBE_DTYPE.itemsize))
        packed = binary_array(probes.take(selected), sizes)
        yield part.set_column(part.schema.get_field_index("probes"), "probes", packed)


def _resolve_probes(asked: pa.Table, sheet: pa.Table) -> pa.Table:
    """Replace each of a signature block's `probes` with its line's entry, keeping the `part`."""
    block_entries = flatten_bytes(sheet["entries"].combine_chunks())[0].view(
        _ENTRY_DTYPE
    )
    data, offsets = flatten_bytes(asked["probes"].combine_chunks())
    probes = data.view(_PROBE_DTYPE)
    row_to_entry = np.zeros(1 << _ROW_BITS, np.uint16)
    row_to_entry[block_entries["wording"].astype(np.uint16)] = np.arange(
        len(block_entries)
    )
    entry_indices = row_to_entry.take(probes["row"])
    entries = block_entries.take(entry_indices)
    entries["key"] = probes["spot"] - _length_bins(block_entries["length"]).take(
        entry_indices
    )
    sizes = np.diff(offsets) // _PROBE_DTYPE.itemsize
    packed = binary_array(entries, sizes[sizes > 0])
    return pa.table({"part": asked["part"].to_numpy()[sizes > 0], "entries": packed})


def _hoods(batches: Batches, min_ratio: float) -> Batches:
    """Yield the cluster id (`hood`) and line id (`wording`) of the matching lines in each `part`.

    A cluster's id is a hash of its members, so a cluster found by several bands counts once. The
    upper 32 bits come from a single member, so overlapping clusters tend to share them.
    """
    for part_id, part in _iter_groups(batches, "part"):
        entries = flatten_bytes(part["entries"])[0].view(_ENTRY_DTYPE)
        order, keys = sort_hashes(entries["key"])
        sort_keys = keys << 32 | entries["length"][order]
        entries = entries.take(order.take(np.argsort(sort_keys, kind="stable")))
        roots = _find_cluster_roots(
            entries, _LSH_CONFIGS[part_id % len(_LSH_CONFIGS)], min_ratio
        )
        clustered = np.flatnonzero(np.bincount(roots)[roots] > 1)
        roots = roots[clustered]
        line_ids = entries["wording"][clustered]
        hashes, (hash_sums, max_hashes) = mix64(line_ids + GOLDEN_RATIO_64), np.zeros(
            (2, len(entries)), np.uint64
        )
        np.add.at(hash_sums, roots, hashes)
        np.maximum.at(max_hashes, roots, hashes)
        columns = max_hashes[roots] << 32 | hash_sums[roots] >> 32, line_ids
        yield pa.record_batch([c.view(np.int64) for c in columns], ["hood", "wording"])


def _clusters_to_batch(hoods: pa.RecordBatch) -> pa.RecordBatch:
    """Return one row per cluster with its sorted line ids, a form that is cheap to deduplicate."""
    hoods = hoods.sort_by([("hood", "ascending"), ("wording", "ascending")])
    cluster_ids = hoods["hood"].to_numpy()
    line_ids = hoods["wording"].to_numpy()
    is_new = np.zeros(len(hoods), bool)
    is_new[run_starts(cluster_ids)] = is_new[run_starts(line_ids)] = True
    cluster_ids = cluster_ids[is_new]
    line_ids = line_ids[is_new]
    starts, sizes = runs(cluster_ids)
    return pa.record_batch(
        {"hood": cluster_ids[starts], "wordings": list_array(line_ids, sizes)}
    )


def _find_cluster_roots(
    entries: np.ndarray, config: _LshConfig, min_ratio: float
) -> np.ndarray:
    """Return, for each entry, the index of the first entry in its connected component.

    `entries` must be sorted by bucket and length.
    """
    lengths = entries["length"].astype(np.int64)
    bit_planes = entries["marks"].T.copy()
    min_lengths = np.ceil(lengths * min_ratio - 1e-6).astype(np.int64)

    def is_similar(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        mismatches = bit_planes[0].take(a) ^ bit_planes[0].take(b)
        for bit_plane in bit_planes[1:]:
            mismatches |= bit_plane.take(a) ^ bit_plane.take(b)
        return np.bitwise_count(mismatches) <= NUM_HASHES - config.min_agreeing

    return find_linked_groups(
        entries["key"], lengths, min_lengths, is_similar, may_link=is_similar
    )
