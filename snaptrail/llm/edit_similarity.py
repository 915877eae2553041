"""Compare and cluster lines by character-level edit similarity."""

from functools import cached_property, reduce
from os.path import commonprefix

import numpy as np

from snaptrail.llm.batches import (
    lengths_to_offsets,
    segment_ids,
    slice_by_weight,
    concat_ranges,
    runs,
)
from snaptrail.llm.linking import find_linked_groups

_ANCHOR_CHARS = 12
_STRIP_CHARS = 64
# Batched comparisons advance this many characters per step. Must be a multiple of 8 (whole bytes).
_STEP = 16
_PARALLEL_PAIRS = 8_192
_MAX_BUFFERED_WORDS = 500_000
# With at most this many pairs of one band height, a single big integer is faster than NumPy arrays.
_FEW_PAIRS = 400
# A pair with a taller band than this is expensive enough to be compared individually.
_MAX_BAND_WORDS = 8
_DIGIT_BITS = 6
_TRIGRAM_BITS = 11
_TRIGRAM_MULTIPLIER = np.uint32(0x9E3779B1)
# Trigram positions are quantized into this many equal zones per line.
_NUM_ZONES = 8
_CACHE_BYTES = 1 << 18


def is_similar(a: str, b: str, min_similarity: float) -> bool:
    """Return whether 1 - Levenshtein distance / longer length is at least `min_similarity`."""
    max_edits = int((1 - min_similarity) * max(len(a), len(b)) + 1e-9)
    if abs(len(a) - len(b)) > max_edits:
        return False
    return (
        _distance_upper_bound(a, b) <= max_edits
        or edit_distance(a, b, max_edits) <= max_edits
    )


def cluster_similar_lines(
    lines: list[str],
    cells: np.ndarray,
    groups: np.ndarray,
    sides: np.ndarray,
    min_similarity: float,
) -> np.ndarray:
    """Label each line with the lowest index in its connected component of similar lines per cell.

    Lines in a cell with the same `groups` value are treated as already connected. Lines with the
    same `sides` value are not compared. Comparisons of identical pairs are shared across cells.
    """
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    order = np.lexsort([lengths, cells])
    cells, groups, sides = cells[order], groups[order], sides[order]
    by_group = np.lexsort([groups, cells])
    is_boundary = (np.diff(cells[by_group]) != 0) | (np.diff(groups[by_group]) != 0)
    starts, sizes = runs(lengths_to_offsets(is_boundary)[: len(lines)])
    initial_roots = np.empty_like(order)
    initial_roots[by_group] = np.repeat(by_group[starts], sizes)

    text_to_id = {}
    text_ids = np.fromiter(
        (text_to_id.setdefault(lines[n], len(text_to_id)) for n in order.tolist()), int
    )
    packed = _PackedLines(list(text_to_id), min_similarity)

    def are_linked(short: np.ndarray, long: np.ndarray) -> np.ndarray:
        linked = sides[short] != sides[long]
        candidates = np.flatnonzero(linked)
        pairs, inverse = np.unique_inverse(
            text_ids[short[candidates]] * len(text_to_id) + text_ids[long[candidates]]
        )
        linked[candidates] = packed.are_similar(*np.divmod(pairs, len(text_to_id)))[
            inverse
        ]
        return linked

    def may_link(short: np.ndarray, long: np.ndarray) -> np.ndarray:
        return packed.may_be_similar(text_ids[short], text_ids[long])

    min_lengths = (packed.lengths - packed.allowed)[text_ids]
    roots = find_linked_groups(
        cells, lengths[order], min_lengths, are_linked, may_link, initial_roots
    )
    min_indices = order.copy()
    np.minimum.at(min_indices, roots, order)
    return min_indices[roots][np.argsort(order)]


class _PackedLines:
    """Concatenated lines with a position bitmask per character, for comparing pairs in bulk.

    This vectorizes `edit_distance`, replacing integers with arrays of 64-bit words, one element per
    pair. All lines get the same padding, since a common suffix does not change the distance. A
    large alphabet is indexed by splitting its character ids into digits.
    """

    def __init__(self, lines: list[str], min_similarity: float):
        self._lines = lines
        self._min_similarity = min_similarity
        self.lengths = np.fromiter(map(len, lines), np.int64, len(lines))
        self.allowed = ((1 - min_similarity) * self.lengths + 1e-9).astype(np.int64)
        padded_lengths = (self.lengths + _STEP + 7) // 8 * 8
        margin = " " * (self.allowed.max(initial=0) // 8 * 8 + 128)
        self._starts = lengths_to_offsets(padded_lengths)[:-1] + len(margin)
        text = "".join(
            [margin, *map(str.ljust, lines, padded_lengths.tolist()), margin]
        )
        self._codes = codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        is_used = np.zeros(codes.max() + 1, bool)
        is_used[codes] = True
        char_ids = np.cumsum(is_used) - 1
        self._digits, self._eights = [], []
        for shift in range(0, int(char_ids[-1] | 1).bit_length(), _DIGIT_BITS):
            digits = (
                (char_ids >> shift & _ones_mask(_DIGIT_BITS))
                .astype(np.uint8)
                .take(codes)
            )
            masks = _build_position_masks(digits)
            windows = np.lib.stride_tricks.sliding_window_view(digits, _STEP)
            self._digits.append(
                (windows, np.ndarray(masks.size - 7, "<u8", masks, strides=1))
            )
            self._eights.append(np.ndarray(len(digits) - 7, "<u8", digits, strides=1))
        self._row_bytes = len(codes) // 8

    def may_be_similar(self, short: np.ndarray, long: np.ndarray) -> np.ndarray:
        """Prefilter pairs by shared trigram count, given a column of lines and a row of longer ones.

        An edit changes at most three trigrams (Ukkonen, 1992), and the others can shift only
        slightly, so only nearby zones are searched. The filter has no false negatives.
        """
        trigram_table = self._offered(short.ravel())
        n_trigrams = self.lengths[long] + 2
        shared_counts = np.zeros((len(long), trigram_table.shape[1]), np.int32)
        chunk_size = max(_CACHE_BYTES // shared_counts.size, 1)
        # Process 255 trigrams at a time so that the counts fit in uint8.
        for start in range(0, n_trigrams.max(), 255):
            positions = np.minimum(
                np.arange(start, min(start + 255, n_trigrams.max()))[:, None],
                n_trigrams,
            )
            zones = (positions * _NUM_ZONES / n_trigrams).astype(np.int64)
            keys = zones << _TRIGRAM_BITS | self._trigrams.take(
                positions + (self._starts[long] - 2)
            )
            counts = np.zeros(
                (min(chunk_size, len(keys)), *shared_counts.shape), np.uint8
            )
            for offset in range(0, len(keys), chunk_size):
                matches = trigram_table.take(keys[offset : offset + chunk_size], axis=0)
                counts[: len(matches)] += matches
            shared_counts += counts.sum(axis=0, dtype=np.uint8)
        return shared_counts.T[: short.size] >= n_trigrams - 3 * self.allowed[long]

    def _offered(self, lines: np.ndarray) -> np.ndarray:
        """Build a lookup table of which `lines` could match each (zone, trigram) of a longer line.

        When two similar lines are centre-aligned, no trigram shifts by more than half the allowed
        edits. An extra zone past the end is left empty.
        """
        n_trigrams = self.lengths[lines] + 2
        line_ids = segment_ids(n_trigrams)
        positions = concat_ranges(0, n_trigrams)
        offsets = (positions / n_trigrams[line_ids] - 0.5).astype(np.float32)
        scaled = offsets * self._min_similarity
        max_shift = (1.001 - self._min_similarity) / 2
        min_zone, max_zone = (
            (_NUM_ZONES * (bound + 0.5)).clip(0, _NUM_ZONES - 1).astype(np.int32)
            for bound in (
                np.fmin(offsets, scaled) - max_shift,
                np.fmax(offsets, scaled) + max_shift,
            )
        )
        table = np.zeros((_NUM_ZONES + 1 << _TRIGRAM_BITS, len(lines)), np.uint8)
        trigrams = self._trigrams.take(
            concat_ranges(self._starts[lines] - 2, n_trigrams)
        )
        flat_indices = trigrams.astype(np.int64) * len(lines) + line_ids
        for zone_offset in range((max_zone - min_zone).max() + 1):
            zones = np.minimum(min_zone + zone_offset, max_zone)
            table.ravel()[flat_indices + zones * (len(lines) << _TRIGRAM_BITS)] = 1
        return table

    @cached_property
    def _trigrams(self) -> np.ndarray:
        hashes = np.zeros(len(self._codes) - 2, np.uint32)
        for offset in range(3):
            hashes += self._codes[offset : offset + len(hashes)]
            hashes *= _TRIGRAM_MULTIPLIER
        hashes >>= 32 - _TRIGRAM_BITS
        return hashes.astype(np.uint16)

    def are_similar(self, short: np.ndarray, long: np.ndarray) -> np.ndarray:
        """Vectorized `is_similar` for pairs of line indices that already pass the length filter."""
        length_diffs = self.lengths[long] - self.lengths[short]
        radius = (self.allowed[long] - length_diffs) // 2
        pad_rows = (radius + 7) // 8 * 8
        heights = (pad_rows + length_diffs + radius + _STEP) // 64 + 1
        order = np.argsort(heights, kind="stable")
        batched, oversized = np.split(
            order, [np.count_nonzero(heights <= _MAX_BAND_WORDS)]
        )
        starts, stops = self._middles(short[batched], long[batched])
        similar = np.zeros(len(short), bool)
        similar[batched] = within_limit = (
            stops - starts + length_diffs[batched] <= self.allowed[long[batched]]
        )
        batched = batched[~within_limit]
        starts = starts[~within_limit]
        stops = stops[~within_limit]
        for chunk in slice_by_weight(heights[batched], _MAX_BUFFERED_WORDS):
            pairs = batched[chunk]
            similar[pairs] = self._in_bands(
                short[pairs],
                long[pairs],
                pad_rows[pairs],
                heights[pairs],
                starts[chunk],
                stops[chunk],
            )
        for pair, a, b in zip(
            oversized.tolist(), short[oversized].tolist(), long[oversized].tolist()
        ):
            similar[pair] = is_similar(
                self._lines[a], self._lines[b], self._min_similarity
            )
        return similar

    def _middles(
        self, short: np.ndarray, long: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each pair, a span of the shorter line outside of which the two are equal."""
        lengths = self.lengths[short]
        a = self._starts[short]
        b = self._starts[long]
        prefix_lengths = self._equal_letters(a, b, lengths, 8)
        tail_starts = a + lengths - 8, b + self.lengths[long] - 8
        return prefix_lengths, lengths - self._equal_letters(
            *tail_starts, lengths - prefix_lengths, -8
        )

    def _equal_letters(
        self, a: np.ndarray, b: np.ndarray, limits: np.ndarray, step: int
    ) -> np.ndarray:
        """Count equal characters from `a` and `b`, up to `limits`, in blocks of 8 moving by `step`."""
        counts = np.zeros_like(limits)
        active = np.arange(len(limits))
        offset = 0
        while len(active := active[limits[active] >= abs(offset + step)]):
            for blocks in self._eights:
                active = active[
                    blocks[a[active] + offset] == blocks[b[active] + offset]
                ]
            offset += step
            counts[active] = abs(offset)
        return counts

    def _in_bands(
        self,
        short: np.ndarray,
        long: np.ndarray,
        pad_rows: np.ndarray,
        heights: np.ndarray,
        positions: np.ndarray,
        stops: np.ndarray,
    ) -> np.ndarray:
        """Compare pairs by banded edit distance, given band `heights` in words, sorted ascending.

        Each band starts `pad_rows` rows above the DP table. Those rows count down to zero, so no
        path is cheaper for starting in them. The last bit of a band is a guard bit. Only the
        characters from `positions` to `stops` of the shorter line can differ.
        """
        similar, active = np.zeros(len(short), bool), np.arange(len(short))
        diagonal_mask = _low_bit_masks(
            pad_rows + self.lengths[long] - self.lengths[short], heights
        )
        vn = _low_bit_masks(pad_rows, heights)
        top_value, vp = pad_rows, ~vn
        outgoing_mask = np.uint64(_ones_mask(_STEP))
        incoming_mask = ~np.uint64(_ones_mask(63 - _STEP))
        while len(active):
            rows = (self._starts[long] - pad_rows + positions) // 8
            columns = self._starts[short] + positions
            self._advance(rows, columns, heights, vp, vn)
            positions = positions + _STEP
            last_words = np.cumsum(heights) - 1
            first_words = last_words + 1 - heights
            top_value = (
                top_value
                + _STEP
                + _sum_deltas(vp[first_words], vn[first_words], outgoing_mask)
            )
            for deltas in (vp, vn):
                carry = deltas[1:] << 64 - _STEP
                deltas >>= _STEP
                deltas[:-1] |= carry
            vp[last_words] |= incoming_mask
            vn[last_words] &= ~incoming_mask
            lower_bound = top_value + np.add.reduceat(
                _sum_deltas(vp, vn, diagonal_mask), first_words
            )
            edits_left = self.allowed[long] - lower_bound
            within_limit = edits_left >= 0
            finished = stops - positions <= edits_left
            similar[active[within_limit & finished]] = True
            undecided = within_limit & ~finished
            pairs, words = np.flatnonzero(undecided), np.flatnonzero(
                undecided.repeat(heights)
            )
            diagonal_mask = diagonal_mask[words]
            vp = vp[words]
            vn = vn[words]
            active, short, long, pad_rows, heights, top_value, positions, stops = (
                values[pairs]
                for values in (
                    active,
                    short,
                    long,
                    pad_rows,
                    heights,
                    top_value,
                    positions,
                    stops,
                )
            )
        return similar

    def _advance(
        self,
        rows: np.ndarray,
        columns: np.ndarray,
        heights: np.ndarray,
        vp: np.ndarray,
        vn: np.ndarray,
    ) -> None:
        """Advance `vp` and `vn` over the characters at `columns`, for bands at byte offsets `rows`."""
        bounds, (starts, sizes) = lengths_to_offsets(heights), runs(heights)
        is_large_run = sizes > _FEW_PAIRS
        for run_start, run_stop in zip(
            starts[is_large_run].tolist(), (starts + sizes)[is_large_run].tolist()
        ):
            for start in range(run_start, run_stop, _PARALLEL_PAIRS):
                stop = min(start + _PARALLEL_PAIRS, run_stop)
                words = slice(bounds[start], bounds[stop])
                bands = (bits[words].reshape(stop - start, -1).T for bits in (vp, vn))
                self._side_by_side(rows[start:stop], columns[start:stop], *bands)
        if len(remaining := concat_ranges(starts[~is_large_run], sizes[~is_large_run])):
            words = concat_ranges(bounds[remaining], heights[remaining])
            vp[words], vn[words] = self._end_to_end(
                rows[remaining],
                columns[remaining],
                heights[remaining],
                vp[words],
                vn[words],
            )

    def _end_to_end(
        self,
        rows: np.ndarray,
        columns: np.ndarray,
        heights: np.ndarray,
        vp: np.ndarray,
        vn: np.ndarray,
    ) -> list[np.ndarray]:
        """Return the bands advanced as one big integer, with guard bits stopping the carries."""
        pairs = segment_ids(heights)
        words = concat_ranges(0, heights)
        first_bits = (words == 0).astype(np.uint64)
        eq_masks = data_bits = ~((words == heights[pairs] - 1).astype(np.uint64) << 63)
        for windows, position_masks in self._digits:
            offsets = (
                windows[columns].T.astype(np.int64, order="C") * self._row_bytes + rows
            )
            eq_masks = (
                eq_masks & position_masks[offsets.take(pairs, axis=1) + 8 * words]
            )
        band_mask, first_bits, vp_int, vn_int, *eq_masks = (
            int.from_bytes(bits.tobytes(), "little")
            for bits in (
                data_bits,
                first_bits,
                vp & data_bits,
                vn & data_bits,
                *eq_masks,
            )
        )
        for eq in eq_masks:
            d0 = (((eq & vp_int) + vp_int) ^ vp_int) | eq | vn_int
            hp = (vn_int | (band_mask ^ (d0 | vp_int))) << 1 | first_bits
            vp_int = ((vp_int & d0) << 1 | (band_mask ^ (d0 | hp))) & band_mask
            vn_int = hp & d0 & band_mask
        return [
            np.frombuffer(bits.to_bytes(vp.nbytes, "little"), "<u8")
            for bits in (vp_int, vn_int)
        ]

    def _matches(
        self, rows: np.ndarray, columns: np.ndarray, height: int
    ) -> np.ndarray:
        """Return a bitmask of the matching band rows for each character of a step and each pair."""
        digit_masks = []
        for windows, position_masks in self._digits:
            offsets = (
                windows[columns].T.astype(np.int64, order="C") * self._row_bytes + rows
            )
            bits = position_masks.base
            bands = np.ndarray(
                bits.size - 8 * height + 1, f"V{8 * height}", bits, strides=1
            )
            digit_masks.append(bands[offsets].view("<u8").reshape(_STEP, -1, height))
        return reduce(np.bitwise_and, digit_masks)

    def _side_by_side(
        self, rows: np.ndarray, columns: np.ndarray, vp: np.ndarray, vn: np.ndarray
    ) -> None:
        """Advance bands of equal height in place, vectorized across pairs with one array per word."""
        eq_masks = self._matches(rows, columns, len(vp))
        carries = [(np.uint64(1), np.uint64(0))] * _STEP
        for word, (vp_word, vn_word) in enumerate(zip(vp, vn)):
            for char_index, (hp_carry, hn_carry) in enumerate(carries):
                eq = eq_masks[char_index, :, word] | hn_carry
                d0 = eq & vp_word
                d0 += vp_word
                d0 ^= vp_word
                d0 |= eq
                d0 |= vn_word
                hp, hn = vn_word | ~(d0 | vp_word), vp_word & d0
                if word + 1 < len(vp):
                    carries[char_index] = hp >> 63, hn >> 63
                hp += hp
                hp |= hp_carry
                hn += hn
                hn |= hn_carry
                hn |= ~(d0 | hp)
                d0 &= hp
                vp_word, vn_word = hn, d0
            vp[word], vn[word] = vp_word, vn_word


def _build_position_masks(digits: np.ndarray) -> np.ndarray:
    """Return a bitmask of the positions of each value from 0 to the maximum of `digits`."""
    masks = np.empty((digits.max() + 1, len(digits) // 8), np.uint8)
    masks[0], n_filled = 255, 1
    while n_filled < len(masks):
        has_bit = np.packbits(digits & n_filled, bitorder="little")
        upper = masks[n_filled : 2 * n_filled]
        np.bitwise_and(masks[: len(upper)], has_bit, out=upper)
        masks[:n_filled] &= ~has_bit
        n_filled *= 2
    return masks


def _low_bit_masks(counts: np.ndarray, heights: np.ndarray) -> np.ndarray:
    """Return concatenated bands of `heights` words, each with its lowest `counts` bits set."""
    bits_per_word = np.clip(
        counts.repeat(heights) - 64 * concat_ranges(0, heights), 0, 64
    )
    return ~(~np.uint64(0) << bits_per_word.astype(np.uint64))


def _sum_deltas(vp: np.ndarray, vn: np.ndarray, row_mask: np.ndarray) -> np.ndarray:
    """Sum the vertical deltas of each word over the rows selected by `row_mask`."""
    return np.bitwise_count(vp & row_mask).astype(np.int64) - np.bitwise_count(
        vn & row_mask
    )


def edit_distance(a: str, b: str, limit: int) -> int:
    """Return the Levenshtein distance if it is at most `limit`, otherwise some value above `limit`.

    Uses the bit-parallel algorithm of Myers (1999). A column of the DP table is encoded as two bit
    vectors, `vp` and `vn`, marking its positive and negative vertical deltas. `hp` and `hn` denote
    horizontal deltas and `d0` zero diagonal deltas. A column spans only the band reachable by a
    path within the limit, which moves down once per strip of columns (Ukkonen, 1985).
    """
    short, long = sorted(_strip_common_affixes(a, b), key=len)
    codes = np.frombuffer(long.encode("utf-32-le"), np.uint32)
    length_diff = len(long) - len(short)
    radius = max(limit - length_diff, 0) // 2
    strip_width = max(limit // 8, _STRIP_CHARS)
    low, high, top_value, vp, vn = 0, length_diff, 0, _ones_mask(length_diff), 0

    def distance_at(row: int) -> int:
        return (
            top_value
            + (vp & _ones_mask(row - low)).bit_count()
            - (vn & _ones_mask(row - low)).bit_count()
        )

    for column in range(0, len(short), strip_width):
        # Values never decrease along the diagonal that ends in the result, so we can exit early.
        if (lower_bound := distance_at(column + length_diff)) > limit:
            return lower_bound
        strip = short[column : column + strip_width]
        start = max(column - radius, 0)
        stop = min(column + strip_width + length_diff + radius, len(long))
        vp |= _ones_mask(stop - high) << (high - low)
        top_value, vp, vn = distance_at(start), vp >> (start - low), vn >> (start - low)
        low, high, band_mask = start, stop, _ones_mask(stop - start)
        eq_masks = {
            char: _to_bitmask(codes[low:high] == ord(char)) for char in set(strip)
        }
        for eq in map(eq_masks.get, strip):
            d0 = (((eq & vp) + vp) ^ vp) | eq | vn
            hp = (vn | (band_mask ^ (d0 | vp))) << 1 | 1
            vp = ((vp & d0) << 1 | (band_mask ^ (d0 | hp))) & band_mask
            vn = hp & d0 & band_mask
        top_value += len(strip)
    return distance_at(len(long))


def _ones_mask(n_bits: int) -> int:
    return (1 << n_bits) - 1


def _to_bitmask(flags: np.ndarray) -> int:
    return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")


def _distance_upper_bound(a: str, b: str) -> int:
    """Bound the edit distance by aligning on shared substrings. Near-duplicates get a close bound."""
    a, b = _strip_common_affixes(a, b)
    if len(a) > 3 * _ANCHOR_CHARS:
        max_shift = abs(len(a) - len(b)) + 4 * _ANCHOR_CHARS + len(a) // 32
        for split in (
            len(a) // 2,
            len(a) // 3,
            2 * len(a) // 3,
            len(a) // 6,
            5 * len(a) // 6,
        ):
            anchor = a[split : split + _ANCHOR_CHARS + min(len(a) // 64, _ANCHOR_CHARS)]
            if (
                match := b.find(
                    anchor, max(0, split - max_shift), split + max_shift + len(anchor)
                )
            ) >= 0:
                return _distance_upper_bound(
                    a[:split], b[:match]
                ) + _distance_upper_bound(a[split:], b[match:])
    return max(len(a), len(b))


def _strip_common_affixes(a: str, b: str) -> tuple[str, str]:
    prefix_length = len(commonprefix([a, b]))
    suffix_length = len(
        commonprefix([a[prefix_length:][::-1], b[prefix_length:][::-1]])
    )
    return (
        a[prefix_length : len(a) - suffix_length],
        b[prefix_length : len(b) - suffix_length],
    )
