"""A BM25 inverted index with batched block-max WAND search.

BM25 scores are normalised by the item's score against itself, so one threshold suits items of all
lengths: 1 means that a query contains all of an item's words.

Items are grouped into blocks by id, and the index stores each term's maximum weight per block. A
block whose maxima sum to less than the threshold is skipped without reading any postings. In the
remaining blocks, WAND pivoting advances the cursors. Every step is vectorised across all queries
(Ding and Suel, "Faster top-k document retrieval using block-max indexes", 2011).

The long posting lists of common terms are never traversed in full. These non-leading terms cannot
reach the threshold alone, so their cursors seek directly to the candidate blocks selected by the
rarer, *leading* terms.
"""

from collections.abc import Iterator

import numpy as np

from snaptrail.llm.batches import (
    HashIndex,
    lengths_to_offsets,
    segment_ids,
    slice_by_weight,
    concat_ranges,
    run_starts,
    runs,
)

K1 = 1.2
B = 0.75
BLOCK_ITEMS = 8
# An item's most common terms are non-leading, up to this fraction of the threshold in total weight.
_FOLLOWING_SHARE = 0.5
_STEP_ENTRIES = 1 << 18
# Bounds and scores are summed in different orders, so allow for floating-point rounding error.
_EPSILON = 1e-9

Hits = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]


class BlockMaxIndex:
    """An index over items given as concatenated word hashes, with `lengths` words per item.

    `idf` has one value per element of `words`. Both `idf` and `mean_length` are statistics of the
    whole collection, so sharding it across several indexes does not change any score.
    """

    def __init__(
        self,
        words: np.ndarray,
        lengths: np.ndarray,
        idf: np.ndarray,
        mean_length: float,
        threshold: float,
    ):
        self._threshold = threshold - _EPSILON
        vocabulary, term_ids = np.unique(words, return_inverse=True)
        self.terms = HashIndex(vocabulary)
        self._n_terms = len(vocabulary)
        self._n_items = len(lengths)
        self._n_blocks = -(-self._n_items // BLOCK_ITEMS)

        self._postings, first_idx, term_freq = np.unique(
            term_ids * self._n_items + segment_ids(lengths),
            return_index=True,
            return_counts=True,
        )
        term_ids, self._items = np.divmod(self._postings, self._n_items)
        length_norm = K1 * (1 - B + B * lengths[self._items] / mean_length)
        weights = idf[first_idx] * term_freq * (K1 + 1) / (term_freq + length_norm)
        self._weights = weights / np.bincount(self._items, weights)[self._items]

        # An entry is the slice of one term's posting list that falls within one block.
        keys = term_ids * self._n_blocks + self._items // BLOCK_ITEMS
        starts, sizes = runs(keys)
        self._entry_keys = keys[starts]
        self._entry_offsets = lengths_to_offsets(sizes)
        self._entry_maxima = np.maximum.reduceat(self._weights, starts)

        # Each item's weights sum to 1, so its id equals the total weight of all preceding items.
        idf_order = np.lexsort((idf[first_idx], self._items))
        cum_weights = np.empty_like(self._weights)
        cum_weights[idf_order] = (
            np.cumsum(self._weights[idf_order]) - self._items[idf_order]
        )
        is_non_leading = cum_weights <= _FOLLOWING_SHARE * threshold
        self._following_bound = np.bincount(
            self._items, self._weights * is_non_leading
        ).max()
        lead_maxima = np.maximum.reduceat(self._weights * ~is_non_leading, starts)
        lead_terms, self._lead_blocks = np.divmod(
            self._entry_keys[lead_maxima > 0], self._n_blocks
        )
        self._lead_maxima = lead_maxima[lead_maxima > 0]
        self._lead_counts = np.bincount(lead_terms, minlength=self._n_terms)
        self._lead_offsets = lengths_to_offsets(self._lead_counts)

    def search(self, queries: np.ndarray, terms: np.ndarray) -> Hits:
        """Yield batches of (query, item, score) hits for the given (query, term) pairs."""
        pairs = np.sort(queries * self._n_terms + terms)
        queries, terms = np.divmod(pairs[run_starts(pairs)], self._n_terms)
        starts, sizes = runs(queries)
        for query_idx, blocks in self._led_to(terms, sizes):
            # A scan is one (query, block) pair. Look up each query term's entry in that block.
            scans = segment_ids(sizes[query_idx])
            keys = (
                terms[concat_ranges(starts[query_idx], sizes[query_idx])]
                * self._n_blocks
                + blocks[scans]
            )
            entries = np.searchsorted(self._entry_keys[:-1], keys)
            has_entry = self._entry_keys[entries] == keys
            bounds = np.bincount(scans, self._entry_maxima[entries] * has_entry)
            is_candidate = has_entry & (bounds >= self._threshold)[scans]
            for hit_scans, items, scores in self._pivot(
                scans[is_candidate], entries[is_candidate]
            ):
                yield queries[starts[query_idx[hit_scans]]], items, scores

    def scores(
        self, queries: np.ndarray, terms: np.ndarray, items: np.ndarray
    ) -> np.ndarray:
        """Score query i against `items[i]` from (query, term) pairs, ignoring the threshold."""
        queries, terms = np.divmod(
            np.unique(queries * self._n_terms + terms), self._n_terms
        )
        keys = terms * self._n_items + items[queries]
        positions = np.searchsorted(self._postings[:-1], keys)
        return np.bincount(
            queries,
            self._weights[positions] * (self._postings[positions] == keys),
            len(items),
        )

    def _led_to(
        self, terms: np.ndarray, sizes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield candidate (query, block) pairs whose leading-term upper bound allows a hit."""
        offsets = lengths_to_offsets(sizes)
        counts = self._lead_counts[terms]
        costs = np.add.reduceat(counts, offsets[:-1]) + self._n_blocks
        for query_slice in slice_by_weight(costs, _STEP_ENTRIES):
            term_slice = slice(offsets[query_slice.start], offsets[query_slice.stop])
            lead_entries = concat_ranges(
                self._lead_offsets[terms[term_slice]], counts[term_slice]
            )
            query_offsets = np.repeat(
                segment_ids(sizes[query_slice]) * self._n_blocks, counts[term_slice]
            )
            bounds = np.bincount(
                query_offsets + self._lead_blocks[lead_entries],
                self._lead_maxima[lead_entries],
            )
            candidates = np.flatnonzero(
                bounds >= self._threshold - self._following_bound
            )
            query_idx = query_slice.start + candidates // self._n_blocks
            blocks = candidates % self._n_blocks
            for chunk in slice_by_weight(sizes[query_idx], _STEP_ENTRIES):
                yield query_idx[chunk], blocks[chunk]

    def _pivot(self, scans: np.ndarray, entries: np.ndarray) -> Hits:
        """Run WAND in each scan, with one cursor per entry."""
        cursors = self._entry_offsets[entries]
        while len(cursors):
            order = np.argsort(scans * BLOCK_ITEMS + self._items[cursors] % BLOCK_ITEMS)
            scans = scans[order]
            entries = entries[order]
            cursors = cursors[order]
            items = self._items[cursors]
            maxima = self._entry_maxima[entries]
            starts, sizes = runs(scans)

            # The pivot is the first item at which the cumulative upper bound reaches the threshold.
            bounds = np.cumsum(maxima)
            bounds -= np.repeat(bounds[starts] - maxima[starts], sizes)
            pivot_candidates = np.where(bounds >= self._threshold, items, self._n_items)
            pivots = np.minimum.reduceat(pivot_candidates, starts)

            is_aligned = items[starts] == pivots
            on_pivot = items == np.repeat(pivots, sizes)
            scores = np.add.reduceat(self._weights[cursors] * on_pivot, starts)
            hits = np.flatnonzero(is_aligned & (scores >= self._threshold))
            if len(hits):
                yield scans[starts[hits]], pivots[hits], scores[hits]

            active = np.flatnonzero(np.repeat(pivots < self._n_items, sizes))
            skips = np.maximum(np.repeat(pivots + is_aligned, sizes) - items, 0)[active]
            cursors = np.searchsorted(
                self._postings, self._postings[cursors[active]] + skips
            )
            in_block = cursors < self._entry_offsets[entries[active] + 1]
            scans = scans[active][in_block]
            entries = entries[active][in_block]
            cursors = cursors[in_block]
