"""Connected components within buckets of lines, using vectorised pairwise comparisons.

A pair is skipped only if its lengths differ too much or it is already connected. The latter keeps
the cost linear for large sets of near duplicates.
"""

from collections.abc import Callable

import numpy as np

from snaptrail.llm.batches import segment_ids, slice_by_weight, concat_ranges, runs
from snaptrail.llm.hamming import PairBatches, union_roots

_SMALL_BUCKET_SIZE = 128
_LARGE_GROUP_SIZE = 64
_PAIR_BATCH_SIZE = 150_000
_TILE_ROWS = 64, 256
_TILE_COLUMNS = 512
# In a large bucket, this many neighbours per line are enough to detect large sets of duplicates.
_NUM_NEIGHBOURS = 3

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


def find_linked_groups(
    buckets: np.ndarray,
    lengths: np.ndarray,
    min_lengths: np.ndarray,
    are_linked: PairPredicate,
    may_link: PairPredicate,
    initial_roots: np.ndarray | None = None,
) -> np.ndarray:
    """Return the first line in each line's connected component, for lines sorted by bucket and length.

    `min_lengths` is the minimum length of a line's matches and must be non-decreasing in `lengths`.
    `are_linked` tests pairs, with the shorter line first. `may_link` is a cheap prefilter that
    broadcasts a column of lines against a row of lines and must accept every true match.
    `initial_roots` is an earlier result to start from.
    """
    indices = np.arange(len(buckets))
    starts, sizes = runs(buckets)
    bucket_offsets = segment_ids(sizes) << 32
    ends = np.searchsorted(
        bucket_offsets + np.maximum(min_lengths, 0), bucket_offsets + lengths, "right"
    )
    candidate_counts = ends - indices - 1
    is_large = sizes > _SMALL_BUCKET_SIZE
    in_large_bucket = np.repeat(is_large, sizes)
    roots = indices.copy() if initial_roots is None else initial_roots.copy()

    def skip_connected(pairs: PairBatches) -> PairBatches:
        for a, b in pairs:
            disconnected = roots[a] != roots[b]
            yield a[disconnected], b[disconnected]

    def iter_strided_pairs() -> PairBatches:
        """Yield pairs at exponentially growing offsets, to connect duplicates separated by other lines."""
        lines = np.flatnonzero(in_large_bucket & (np.bincount(roots)[roots] > 1))
        step = _NUM_NEIGHBOURS + 1
        while len(lines := lines[candidate_counts[lines] >= step]):
            yield lines, lines + step
            step = 2 * step + 1

    def iter_distant_pairs() -> PairBatches:
        yield from _neighbour_pairs(
            np.where(in_large_bucket, 0, candidate_counts), _NUM_NEIGHBOURS + 1
        )
        for start, size in zip(starts[is_large], sizes[is_large]):
            bucket = slice(start, start + size)
            for rows, columns in _unresolved_tiles(
                indices[bucket], roots[bucket], ends
            ):
                passed = np.flatnonzero(may_link(rows[:, None], columns))
                a = rows[passed // len(columns)]
                b = columns[passed % len(columns)]
                in_range = (a + _NUM_NEIGHBOURS < b) & (b < ends[a])
                yield a[in_range], b[in_range]

    near_pairs = _neighbour_pairs(candidate_counts.clip(0, 1), 1), _neighbour_pairs(
        candidate_counts.clip(0, _NUM_NEIGHBOURS), 2
    )
    for pairs in [*near_pairs, iter_strided_pairs(), iter_distant_pairs()]:
        for a, b in _coalesce_pairs(
            skip_connected(pairs), max(_PAIR_BATCH_SIZE, len(roots))
        ):
            linked = are_linked(a, b)
            roots = union_roots(roots, np.stack([a[linked], b[linked]]))
    return roots


def _coalesce_pairs(pairs: PairBatches, batch_size: int) -> PairBatches:
    buffer, num_buffered = [], 0
    for pair in pairs:
        buffer.append(pair)
        if (num_buffered := num_buffered + len(pair[0])) >= batch_size:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, num_buffered = [], 0
    if num_buffered:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _neighbour_pairs(candidate_counts: np.ndarray, min_offset: int) -> PairBatches:
    """Pair each line with the lines from `min_offset` to `candidate_counts` positions after it."""
    lines = np.flatnonzero(candidate_counts >= min_offset)
    counts = candidate_counts[lines] - min_offset + 1
    for chunk in slice_by_weight(counts, _PAIR_BATCH_SIZE // 4):
        yield np.repeat(lines[chunk], counts[chunk]), concat_ranges(
            lines[chunk] + min_offset, counts[chunk]
        )


def _unresolved_tiles(
    lines: np.ndarray, roots: np.ndarray, ends: np.ndarray
) -> PairBatches:
    """Yield tiles covering all pairs of `lines`, except pairs within the same large component."""
    labels, sizes = np.unique(roots, return_counts=True)
    for label in labels[sizes > _LARGE_GROUP_SIZE]:
        in_component = roots == label
        component = lines[in_component]
        lines = lines[~in_component]
        roots = roots[~in_component]
        yield from _iter_tiles(component, lines, ends)
        yield from _iter_tiles(lines, component, ends)
    yield from _iter_tiles(lines, lines, ends)


def _iter_tiles(rows: np.ndarray, columns: np.ndarray, ends: np.ndarray) -> PairBatches:
    """Yield chunks of `rows` with the `columns` after the first row and before the last row's end."""
    height = np.clip(len(rows) // 16, *_TILE_ROWS)
    for top in range(0, len(rows), height):
        tile_rows = rows[top : top + height]
        low, high = np.searchsorted(columns, [tile_rows[0] + 1, ends[tile_rows[-1]]])
        for left in range(low, high, _TILE_COLUMNS):
            yield tile_rows, columns[left : min(left + _TILE_COLUMNS, high)]
