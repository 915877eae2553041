"""The Burrows-Wheeler transform, suffix array and LCP array of a collection of strings.

They are built column by column: pass j inserts the suffix of length j of every string. A suffix's
position and its longest common prefix (LCP) with its neighbours are derived from the symbols and
LCP values of the previous pass, so no two suffixes are ever compared (Bauer, Cox, Rosone and
Sciortino, "Lightweight LCP construction for next-generation sequencing datasets", 2012).

The arrays are stored in a file, partitioned into *buckets* by ranges of the first symbol. Each pass
reads the previous file and writes the next one, both sequentially and one bucket at a time.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count, repeat
from typing import NamedTuple
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs

from snaptrail.llm.batches import lengths_to_offsets, slice_by_weight

BLOCK_SUFFIXES = 1 << 18


class SuffixBlock(NamedTuple):
    """Consecutive suffixes in sorted order, with ties broken by the order of their strings."""

    # The 1-based rank of the byte preceding each suffix; 0 at the start of a string.
    bwt: np.ndarray
    # The length of each suffix's longest common prefix with the previous suffix.
    lcp: np.ndarray
    # Each suffix's start offset in the data. An empty suffix starts at the end of its string.
    suffix: np.ndarray


def sort_suffixes(
    data: np.ndarray,
    offsets: np.ndarray,
    folder: str,
    bucket_size: int = BLOCK_SUFFIXES,
) -> Iterator[SuffixBlock]:
    """Yield sorted suffix buckets for the strings at `offsets` in `data`, spilling to `folder`."""
    frequencies = np.bincount(data, minlength=256)
    byte_ranks = np.cumsum(frequencies > 0)
    text = np.append(
        byte_ranks.astype(np.min_scalar_type(byte_ranks[-1]))[data], np.uint8(0)
    )
    n_strings = len(offsets) - 1
    n_symbols = int(byte_ranks[-1]) + 1
    bucket_ranges = list(
        slice_by_weight(np.append(n_strings, frequencies[frequencies > 0]), bucket_size)
    )
    bucket_counts = np.zeros((len(bucket_ranges), n_symbols), np.int64)
    dtypes = (
        text.dtype,
        np.min_scalar_type(np.diff(offsets).max()),
        np.min_scalar_type(len(data)),
    )
    empty_block = SuffixBlock(*(np.empty(0, dtype) for dtype in dtypes))

    # The suffixes to insert, in sorted order: their first symbol, their position among all
    # suffixes, and their LCP with the previous and next suffix.
    suffix, string_start = offsets[1:], offsets[:-1]
    first_symbol = np.zeros(n_strings, text.dtype)
    position = np.arange(n_strings)
    prev_lcp = next_lcp = np.zeros(n_strings, empty_block.lcp.dtype)

    with _task_temp_dir(folder) as files:
        stored_buckets = repeat(empty_block, len(bucket_ranges))
        for column in count():
            symbol = np.where(suffix > string_start, text[suffix - 1], 0).astype(
                text.dtype
            )
            total_counts, bucket_offset, results = np.zeros(n_symbols, np.int64), 0, []
            bounds = lengths_to_offsets(np.bincount(first_symbol, minlength=n_symbols))
            with _open_block_writer(files, str(column), empty_block) as write:
                for old, symbol_range, counts in zip(
                    stored_buckets, bucket_ranges, bucket_counts
                ):
                    new = slice(bounds[symbol_range.start], bounds[symbol_range.stop])
                    indices = position[new] - bucket_offset
                    bucket = _insert_suffixes(
                        old,
                        indices,
                        SuffixBlock(symbol[new], prev_lcp[new], suffix[new]),
                        next_lcp[new],
                    )
                    write(bucket)
                    counts += np.bincount(symbol[new], minlength=n_symbols)
                    rank, *lcps = _compute_ranks_and_lcps(bucket, indices, counts)
                    results.append((rank + total_counts[symbol[new]], *lcps))
                    total_counts, bucket_offset = (
                        total_counts + counts,
                        bucket_offset + len(bucket.bwt),
                    )
            stored_buckets = _read_and_delete_blocks(files, str(column))

            active = np.argsort(symbol, kind="stable")[np.count_nonzero(symbol == 0) :]
            if not len(active):
                break
            rank, prev_lcp, next_lcp = (
                np.concatenate(parts)[active] for parts in zip(*results)
            )
            suffix, string_start, first_symbol = (
                suffix[active] - 1,
                string_start[active],
                symbol[active],
            )
            position = (
                n_strings
                + lengths_to_offsets(total_counts[1:])[first_symbol - 1]
                + rank
            )
            prev_lcp, next_lcp = (prev_lcp + 1) * (rank > 0), (next_lcp + 1) * (
                rank + 1 < total_counts[first_symbol]
            )
        yield from stored_buckets


def _insert_suffixes(
    old: SuffixBlock, indices: np.ndarray, new: SuffixBlock, next_lcp: np.ndarray
) -> SuffixBlock:
    size = len(old.bwt) + len(indices)
    is_old = np.ones(size, bool)
    is_old[indices] = False
    merged = SuffixBlock(*(np.empty(size + 1, array.dtype) for array in old))
    for array, old_array in zip(merged, old):
        array[:size][is_old] = old_array
    merged.lcp[indices + 1] = next_lcp
    for array, new_array in zip(merged, new):
        array[indices] = new_array
    return SuffixBlock(*(array[:size] for array in merged))


def _compute_ranks_and_lcps(
    bucket: SuffixBlock, indices: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Rank the suffixes at `indices` among those in the bucket with the same BWT symbol.

    Returns each suffix's rank and its LCP with the previous and next such suffix. The LCP is 0 if
    there is none, because suffixes in other buckets start with a different symbol.
    """
    if not len(indices):
        return indices, bucket.lcp[:0], bucket.lcp[:0]
    by_symbol = np.argsort(bucket.bwt, kind="stable")
    symbol = bucket.bwt[indices]
    is_new = np.zeros(len(by_symbol), bool)
    is_new[indices] = True
    sorted_pos = np.empty_like(indices)
    sorted_pos[np.argsort(symbol, kind="stable")] = np.flatnonzero(is_new[by_symbol])
    rank = sorted_pos - lengths_to_offsets(counts)[symbol]
    has_prev = rank > 0
    has_next = rank + 1 < counts[symbol]
    prev_indices = np.where(has_prev, by_symbol[sorted_pos - 1], indices)
    next_indices = np.where(
        has_next, by_symbol.take(sorted_pos + 1, mode="clip"), indices
    )
    # Reverse the order so that reduceat does not scan the gaps between consecutive suffixes' ranges.
    bounds = np.column_stack([prev_indices, indices, next_indices])[::-1].ravel() + 1
    min_lcp = np.minimum.reduceat(
        np.append(bucket.lcp, bucket.lcp[:1]), bounds
    ).reshape(-1, 3)[::-1]
    return rank, min_lcp[:, 0] * has_prev, min_lcp[:, 1] * has_next


@contextmanager
def _task_temp_dir(parent: str) -> Iterator[fs.FileSystem]:
    """Create a temporary directory for one task attempt and delete it on exit."""
    uri = quote(f"{parent}/{uuid4().hex}", safe=":/@").replace("s3a://", "s3://", 1)
    filesystem, path = fs.FileSystem.from_uri(uri)
    filesystem.create_dir(path)
    try:
        yield fs.SubTreeFileSystem(path, filesystem)
    finally:
        filesystem.delete_dir(path)


@contextmanager
def _open_block_writer(files: fs.FileSystem, name: str, like: SuffixBlock):
    schema = pa.record_batch(like._asdict()).schema
    with files.open_output_stream(name) as file, pa.ipc.new_stream(
        file, schema
    ) as stream:
        yield lambda block: stream.write_batch(
            pa.record_batch(list(block), schema=schema)
        )


def _read_and_delete_blocks(files: fs.FileSystem, name: str) -> Iterator[SuffixBlock]:
    with files.open_input_stream(name) as file:
        for batch in pa.ipc.open_stream(file):
            yield SuffixBlock(*(column.to_numpy() for column in batch.columns))
    files.delete_file(name)
