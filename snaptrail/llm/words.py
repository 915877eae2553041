"""Vectorised word tokenisation and normalisation for batches of texts.

A word is a lower-cased run of letters, digits and combining marks. Chinese and Japanese are written
without spaces, so each of their characters is treated as a word.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from snaptrail.llm.batches import (
    GOLDEN_RATIO_64,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

_UNSPACED_OR_SEPARATOR = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\p{L}\p{N}\p{M}\x00-\x7f]"
)
_KEEP_DIGITS_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
)
_NORMALIZE_DIGITS_TABLE = _KEEP_DIGITS_TABLE.replace(b"123456789", b"0" * 9)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _normalize_separators(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, _UNSPACED_OR_SEPARATOR, r" \1 ")


def _build_plain_char_table() -> np.ndarray:
    """Flag the code points that `_normalize_separators` leaves unchanged.

    Characters longer than two UTF-8 bytes are never flagged as plain.
    """
    characters = pa.array(map(chr, range(1 << 11)))
    is_plain = pc.equal(_normalize_separators(characters), characters).to_numpy(
        zero_copy_only=False
    )
    return np.pad(is_plain, (0, len(is_plain)))


_IS_PLAIN_CHAR = _build_plain_char_table()


def _normalize_separators_fast(texts: pa.Array) -> pa.Array:
    """Apply `_normalize_separators`, skipping its slow regex for ASCII or lightly accented texts."""
    data, byte_offsets = flatten_bytes(texts)
    lead_bytes = data >= 0xC0
    if np.count_nonzero(lead_bytes) > len(data) // 4:
        return _normalize_separators(texts)
    lead_bytes = np.flatnonzero(lead_bytes)
    codes = (data.take(lead_bytes) & 63).astype(np.uint16) << 6 | data.take(
        lead_bytes + 1, mode="clip"
    ) & 63
    needs_regex = (
        np.diff(np.searchsorted(lead_bytes[~_IS_PLAIN_CHAR.take(codes)], byte_offsets))
        > 0
    )
    if not needs_regex.any():
        return texts
    return pc.replace_with_mask(
        texts, pa.array(needs_regex), _normalize_separators(texts.filter(needs_regex))
    )


class TokenizedTexts:
    """The word tokens of non-null `texts`. With `fold_digits`, digits are normalised to zero."""

    def __init__(self, texts: pa.Array, fold_digits: bool = False):
        normalized = _normalize_separators_fast(pc.utf8_lower(texts))
        data, self._bounds = flatten_bytes(
            pc.binary_replace_slice(normalized, 0, 0, " ")
        )
        self._data = data.tobytes().translate(
            _NORMALIZE_DIGITS_TABLE if fold_digits else _KEEP_DIGITS_TABLE
        )
        self._data += b" " * 8
        is_word_byte = np.frombuffer(self._data, np.uint8) != 32
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        self.offsets = np.searchsorted(self._starts, self._bounds)
        self.counts = np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word. Text i spans `offsets[i]` to `offsets[i + 1]`."""
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=1)
        lengths = self._ends - self._starts
        sums = uint64_view[self._starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        long_words = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_words] - 1) // 8
        chunk_idx = concat_ranges(1, n_tail_chunks)
        chunk_starts = (
            np.repeat(self._starts[long_words], n_tail_chunks) + 8 * chunk_idx
        )
        tails = (
            uint64_view[chunk_starts]
            & _LOW_BYTE_MASKS[
                np.minimum(
                    np.repeat(self._ends[long_words], n_tail_chunks) - chunk_starts, 8
                )
            ]
        )
        tails = mix64(tails + chunk_idx.view(np.uint64) * GOLDEN_RATIO_64)
        sums[long_words] += np.add.reduceat(
            tails, lengths_to_offsets(n_tail_chunks)[:-1]
        )
        return mix64(sums)

    def sequence_hashes(self) -> np.ndarray:
        """Return an order-sensitive 64-bit hash of each text's words."""
        positional_hashes = mix64(
            self.hashes
            + concat_ranges(1, self.counts).view(np.uint64) * GOLDEN_RATIO_64
        )
        return np.diff(
            np.cumulative_sum(positional_hashes, include_initial=True)[self.offsets]
        )

    def joined(self) -> list[str]:
        """Return each text's words joined by single spaces."""
        data = np.frombuffer(self._data, np.uint8).copy()
        keep_mask = data != 32
        keep_mask[self._ends] = True
        keep_mask[self._ends[self.offsets[1:][self.counts > 0] - 1]] = False
        data[self._bounds[:-1]], keep_mask[self._bounds[:-1]] = ord("\n"), True
        return data[keep_mask].tobytes().decode().split("\n")[1:]
