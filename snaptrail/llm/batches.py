"""Array helpers for executor-side code that processes Arrow batches of bounded size."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

SLICE_BYTES = 1 << 20
# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def split_batches(
    batches: Batches, column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches to at most `limit` bytes of the non-null `column`.

    A value larger than the limit gets its own batch.
    """
    for batch in batches:
        for row_slice in slice_by_weight(
            pc.binary_length(batch[column]).to_numpy() + 1, limit
        ):
            yield batch[row_slice]


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most `limit`, or with a single element."""
    offsets = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def rebatch_by_key(
    batches: Batches, key: str, min_rows: int = 1
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no numeric key spans two batches. Equal keys must be adjacent."""
    buffer, buffered_rows, current_key = [], 0, None
    for batch in batches:
        keys = batch[key].to_numpy()
        last_run_start = int(run_starts(keys)[-1])
        if (
            keys[last_run_start] != current_key
            and buffered_rows + last_run_start >= min_rows
        ):
            yield pa.concat_batches([*buffer, batch[:last_run_start]])
            buffer = []
            buffered_rows = 0
            batch = batch[last_run_start:]
        buffer.append(batch)
        buffered_rows = buffered_rows + len(batch)
        current_key = keys[last_run_start]
    if buffer:
        yield pa.concat_batches(buffer)


def coalesce_batches(batches: Batches, min_bytes: int) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach `min_bytes`."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(part.nbytes for part in buffer) >= min_bytes:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and their boundary offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def list_array(values: np.ndarray | pa.Array, lengths: Iterable[int]) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def binary_array(values: np.ndarray, lengths: Iterable[int]) -> pa.BinaryArray:
    """Return a zero-copy binary array over contiguous `values`, in groups of `lengths` rows."""
    offsets = lengths_to_offsets(lengths) * values[:1].nbytes
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(values.reshape(-1).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_run_start = np.ones(len(keys), bool)
    is_run_start[1:] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_run_start)


def runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal keys."""
    starts = run_starts(keys)
    return starts, np.diff(starts, append=len(keys))


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort indices and sorted values of 32-bit `hashes`, faster than `argsort`."""
    sort_keys = hashes.astype(np.uint64) << 32 | np.arange(len(hashes), dtype=np.uint64)
    sort_keys.sort()
    return (sort_keys & 0xFFFFFFFF).view(np.int64), sort_keys >> 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


class HashIndex:
    """Index over sorted, uniformly distributed 64-bit hashes, with about one probe per lookup."""

    def __init__(self, hashes: np.ndarray):
        prefix_bits = len(hashes).bit_length() + 1
        self._shift = 64 - prefix_bits
        self._entry = np.searchsorted(
            hashes, np.arange(1 << prefix_bits, dtype=np.uint64) << self._shift
        )
        self._hashes = np.append(hashes, ~np.uint64(0))

    def find(self, targets: np.ndarray) -> np.ndarray:
        """Return the position of each target hash, or -1 if it is not found."""
        positions = self._entry[(targets >> self._shift).view(np.int64)]
        pending = np.flatnonzero(self._hashes[positions] < targets)
        while len(pending):
            positions[pending] += 1
            pending = pending[self._hashes[positions[pending]] < targets[pending]]
        return np.where(
            (self._hashes[positions] == targets) & (positions < len(self._hashes) - 1),
            positions,
            -1,
        )
