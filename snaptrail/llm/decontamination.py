"""Detect training documents that are contaminated with benchmark test items.

The items are indexed for BM25, and every passage of every document is used as a query. All items
above a score threshold are retrieved, then verified by the fraction of their question and answer
that appears verbatim in the passage. Case, punctuation and whitespace are ignored.

A short excerpt of a long item scores low even if it is quoted exactly. Every 13-gram of an item is
therefore indexed too, and a passage containing one is a hit regardless of its score and overlap.

Passages overlap by half and are twice as long as the items they are compared with, so a quotation
is always fully contained in one of them. The corpus is only scanned, never shuffled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    log1p,
    make_valid_utf8,
    pmod,
    regexp_extract,
    size,
    struct,
    when,
    xxhash64,
)

from snaptrail.llm.batches import (
    GOLDEN_RATIO_64,
    Batches,
    HashIndex,
    list_array,
    lengths_to_offsets,
    segment_ids,
    slice_by_weight,
    concat_ranges,
    split_batches,
)
from snaptrail.llm.columns import DOC_KEY_TYPE, doc_key, doc_text, pack_with_doc_key
from snaptrail.llm.staging import limit_arrow_batch_size, share, stage, stage_result
from snaptrail.llm.wand import BlockMaxIndex
from snaptrail.llm.words import TokenizedTexts
from snaptrail.operators.joins import broadcast_if_small, union_all

MIN_SCORE = 0.5
MIN_OVERLAP = 0.5
SHINGLE_WORDS = 5
# A shorter question may be a common phrase, so it is only matched together with its answer.
MIN_STANDALONE_QUESTION_WORDS = 13
NGRAM_WORDS = 13
SHARD_WORDS = 1_000_000
_STEP_WORDS = 1 << 20
_MIN_STRIDE = 64
_LAST_SENTENCE_PATTERN = r"(?s)^(.*[.?!])\s+(\S.*)$"
_METRIC_COLUMNS = ("score", "overlap", "question_overlap", "answer_overlap")
_HIT_SCHEMA = ", ".join(
    [
        f"doc {DOC_KEY_TYPE}, item_id BIGINT, by_share BOOLEAN",
        *(f"{n} DOUBLE" for n in _METRIC_COLUMNS),
    ]
)


def split_items(items: DataFrame) -> DataFrame:
    """Split each item's `text` into `question` and `answer`, taking the last sentence as answer."""
    question, answer = (
        regexp_extract("text", _LAST_SENTENCE_PATTERN, group) for group in (1, 2)
    )
    question = when(answer != "", question).otherwise(col("text"))
    return items.select("item_id", question.alias("question"), answer.alias("answer"))


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    min_score: float = MIN_SCORE,
    min_overlap: float = MIN_OVERLAP,
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """Return one row per matching `doc` key and `item_id`, with the metrics of the best passage.

    `items` has `item_id`, `question` and `answer`. Null parts are treated as empty, and an item
    without words matches nothing. An item is retrieved if its relative BM25 `score` reaches
    `min_score`. A word of the item is matched if the passage contains a 5-word shingle of the item
    covering it, or the whole item if that is shorter. `question_overlap`, `answer_overlap` and
    `overlap` are the matched fractions of the question, the answer and both, and `overlap` must
    reach `min_overlap`. Duplicate rows count once.

    Neither threshold applies to a passage that contains 13 consecutive words of the item.

    A long answer would mask a question that leaked without it, so a question of at least 13 words
    that is under two thirds of its item is also indexed on its own. If only that entry reaches
    the thresholds, `score` and `overlap` describe the question, and `answer_overlap` is null.

    Only about `shard_words` words of items are broadcast at a time. A larger benchmark requires
    several scans of the corpus and gives the same result.
    """
    if not 0 < min_score <= 1:
        raise ValueError("min_score must be above 0 and at most 1")
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    texts = docs.select(doc_key(), doc_text())

    def find_best_passages() -> DataFrame:
        shard_hits = []
        for shard in _build_index_shards(items, shard_words, min_score):
            broadcast_shard = share(spark, shard)
            search = partial(
                _search_shard, shard=broadcast_shard, min_overlap=min_overlap
            )
            shard_hits.append(stage(texts.mapInArrow(search, _HIT_SCHEMA)))
            broadcast_shard.unpersist()
        is_whole = isnotnull("answer_overlap").alias("is_whole")
        metric_columns = "overlap", "score", "question_overlap", "answer_overlap"
        best_hit = F.max(struct("by_share", is_whole, *metric_columns))
        leaks = (
            union_all(shard_hits).groupBy("doc", "item_id").agg(best_hit.alias("best"))
        )
        return leaks.select("doc", "item_id", "best.*").drop("by_share", "is_whole")

    return stage_result(spark, find_best_passages)


def flag_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag and the matched item count `n_items` for every row.

    `options` are passed to `find_leaks`. Its other columns describe the item with the highest
    overlap (ties go to the greatest id). They are null for clean rows, such as those with null text.
    """
    detail_columns = [
        "overlap",
        "item_id",
        "score",
        "question_overlap",
        "answer_overlap",
    ]
    worst_leaks = (
        find_leaks(docs, items, **options)
        .groupBy("doc")
        .agg(count("*").alias("n_items"), F.max(struct(*detail_columns)).alias("worst"))
    )
    return (
        docs.select(doc_key())
        .join(worst_leaks, "doc", "left")
        .selectExpr(
            "doc.doc_id",
            "worst IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "worst.item_id",
            *(f"round(worst.{name}, 6) AS {name}" for name in _METRIC_COLUMNS),
        )
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Return the rows of `docs` with no `find_leaks` match, preserving duplicates and null ids."""
    contaminated_keys = broadcast_if_small(
        find_leaks(docs, items, **options).select("doc")
    )
    return (
        pack_with_doc_key(docs)
        .join(contaminated_keys, "doc", "left_anti")
        .select("row.*")
    )


class _ItemIndex:
    """An index of items that use the same passage length and shingle width."""

    def __init__(
        self, items: pa.Table, idf: pa.Table, mean_length: float, min_score: float
    ):
        words = items["words"].combine_chunks().flatten()
        hashes = words.to_numpy().view(np.uint64)
        self._lengths = items["length"].to_numpy()
        self._ids = items["item_id"].combine_chunks()
        self._question_lengths = items["question_length"].to_numpy()
        self._offsets = lengths_to_offsets(self._lengths)
        self._stride, self._width = _strides_and_widths(self._lengths)[0].tolist()
        word_idf = idf["idf"].take(pc.index_in(words, idf["word"])).to_numpy()
        self._index = BlockMaxIndex(
            hashes, self._lengths, word_idf, mean_length, min_score
        )
        shingles, self._shingle_at = np.unique(
            _hash_shingles(hashes, self._width), return_inverse=True
        )
        self._shingle_numbers = HashIndex(shingles)
        self._runs = _NgramIndex(hashes, self._lengths)

    def quoted_in(
        self, words: TokenizedTexts, min_overlap: float
    ) -> Iterator[tuple[np.ndarray, dict]]:
        """Yield batches of verified hits as (text indices, result columns)."""
        passages_per_text = np.maximum(-(-words.counts // self._stride) - 1, 1)
        text_ids = segment_ids(passages_per_text)
        starts = words.offsets[text_ids] + self._stride * concat_ranges(
            0, passages_per_text
        )
        stops = np.minimum(starts + 2 * self._stride, words.offsets[text_ids + 1])

        terms = self._index.terms.find(words.hashes)
        term_positions = np.flatnonzero(terms >= 0)
        term_starts = np.searchsorted(term_positions, starts)
        term_counts = np.searchsorted(term_positions, stops) - term_starts
        hits = self._index.search(
            segment_ids(term_counts),
            terms[term_positions][concat_ranges(term_starts, term_counts)],
        )

        # Occurrences of item shingles in the texts, packed as (shingle id, position) sort keys.
        shingle_ids = self._shingle_numbers.find(
            _hash_shingles(words.hashes, self._width)
        )
        positions = np.flatnonzero(shingle_ids >= 0)
        occurrences = np.append(
            np.sort(shingle_ids[positions] << 32 | positions), np.iinfo(np.int64).max
        )

        def verify_hits(
            passages: np.ndarray, items: np.ndarray, scores: np.ndarray, by_share: bool
        ):
            overlaps = self._overlaps(
                items, starts[passages], stops[passages], occurrences
            )
            is_match = overlaps[0] >= (min_overlap if by_share else 0)
            metrics = (
                pa.array(x[is_match], mask=np.isnan(x[is_match]))
                for x in (scores, *overlaps)
            )
            columns = {
                "item_id": self._ids.take(items[is_match]),
                "by_share": [by_share] * is_match.sum(),
            }
            return text_ids[passages[is_match]], columns | dict(
                zip(_METRIC_COLUMNS, metrics)
            )

        for hit in hits:
            yield verify_hits(*hit, by_share=True)
        for passages, items in self._runs.search(words.hashes, starts, stops):
            for chunk in slice_by_weight(
                stops[passages] - starts[passages] + self._stride, _STEP_WORDS
            ):
                query_sizes = term_counts[passages[chunk]]
                query_terms = terms[
                    term_positions[
                        concat_ranges(term_starts[passages[chunk]], query_sizes)
                    ]
                ]
                scores = self._index.scores(
                    segment_ids(query_sizes), query_terms, items[chunk]
                )
                yield verify_hits(passages[chunk], items[chunk], scores, by_share=False)

    def _overlaps(
        self,
        items: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        occurrences: np.ndarray,
    ) -> list[np.ndarray]:
        """Return the fraction of each item, question and answer in its passage (NaN if empty)."""
        lengths = self._lengths[items]
        hit_ids = segment_ids(lengths)
        word_pos = concat_ranges(0, lengths)
        shingle_keys = (
            self._shingle_at.take(self._offsets[items][hit_ids] + word_pos, mode="clip")
            << 32
        )
        next_pos = (
            occurrences[np.searchsorted(occurrences, shingle_keys + starts[hit_ids])]
            - shingle_keys
        )
        is_match_start = (word_pos + self._width <= lengths[hit_ids]) & (
            next_pos <= stops[hit_ids] - self._width
        )
        is_matched = (
            np.convolve(is_match_start, np.ones(self._width))[: len(hit_ids)] > 0
        )
        in_question = word_pos < self._question_lengths[items][hit_ids]
        masks = np.ones_like(in_question), in_question, ~in_question
        with np.errstate(invalid="ignore"):
            return [
                np.bincount(hit_ids, is_matched & mask) / np.bincount(hit_ids, mask)
                for mask in masks
            ]


class _NgramIndex:
    """An inverted index from `NGRAM_WORDS`-grams to items, built from concatenated word hashes."""

    def __init__(self, words: np.ndarray, lengths: np.ndarray):
        ngrams_per_item = np.maximum(lengths - NGRAM_WORDS + 1, 0)
        hashes = _hash_shingles(words, NGRAM_WORDS)[
            concat_ranges(lengths_to_offsets(lengths)[:-1], ngrams_per_item)
        ]
        unique_hashes, ngram_ids = np.unique(hashes, return_inverse=True)
        self._numbers = HashIndex(unique_hashes)
        ngram_ids, self._items = _distinct_pairs(
            ngram_ids, segment_ids(ngrams_per_item)
        )
        self._counts = np.bincount(ngram_ids)
        self._offsets = lengths_to_offsets(self._counts)

    def search(
        self, words: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all (passage, item) pairs sharing an n-gram. Pairs may repeat across batches."""
        ngram_ids = self._numbers.find(_hash_shingles(words, NGRAM_WORDS))
        positions = np.flatnonzero(ngram_ids >= 0)
        match_starts = np.searchsorted(positions, starts)
        counts = np.maximum(
            np.searchsorted(positions, stops - NGRAM_WORDS, "right") - match_starts, 0
        )
        passages, matched_ids = _distinct_pairs(
            segment_ids(counts),
            ngram_ids[positions[concat_ranges(match_starts, counts)]],
        )
        for chunk in slice_by_weight(self._counts[matched_ids], _STEP_WORDS):
            item_counts = self._counts[matched_ids[chunk]]
            items = self._items[
                concat_ranges(self._offsets[matched_ids[chunk]], item_counts)
            ]
            yield _distinct_pairs(np.repeat(passages[chunk], item_counts), items)


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left << 32 | right), 1 << 32)


def _hash_shingles(words: np.ndarray, width: int) -> np.ndarray:
    hashes = words
    for offset in range(1, width):
        hashes = hashes[:-1] * GOLDEN_RATIO_64 + words[offset:]
    return hashes


def _strides_and_widths(lengths: np.ndarray) -> np.ndarray:
    """Return the passage stride and shingle width, in words, for each item length."""
    strides = 2 ** np.ceil(np.log2(np.maximum(lengths, _MIN_STRIDE))).astype(np.int64)
    return np.column_stack([strides, np.minimum(lengths, SHINGLE_WORDS)])


def _build_index_shards(
    items: DataFrame, shard_words: int, min_score: float
) -> Iterator[list[_ItemIndex]]:
    """Yield the benchmark in shards of bounded size, each with one index per item length bucket."""
    text_columns = [
        make_valid_utf8(coalesce(n, lit(""))).alias(n) for n in ("question", "answer")
    ]
    is_standalone = f"size(question) >= {MIN_STANDALONE_QUESTION_WORDS} AND size(question) < 2 * size(answer)"
    entries = f"array(question || answer, if({is_standalone}, question, array()))"
    hashed_items = stage(
        items.select(col("item_id").cast("bigint"), *text_columns)
        .distinct()
        .mapInArrow(
            _hash_items, "item_id BIGINT, question ARRAY<BIGINT>, answer ARRAY<BIGINT>"
        )
        .selectExpr(
            "item_id",
            "size(question) AS question_length",
            f"explode({entries}) AS words",
        )
        .withColumn("length", size("words"))
        .filter("length > 0")
    )
    n_items, n_words = hashed_items.selectExpr(
        "count(*)", "coalesce(sum(length), 0)"
    ).first()
    terms = explode(array_distinct("words")).alias("word")
    idf_expr = log1p((n_items - count("*") + 0.5) / (count("*") + 0.5)).alias("idf")
    n_shards = n_words // shard_words + 1
    for shard_id in range(n_shards):
        in_shard = pmod(xxhash64("item_id", "words"), lit(n_shards)) == shard_id
        idf = (
            hashed_items.select(terms, in_shard.alias("wanted"))
            .groupBy("word")
            .agg(idf_expr, F.max("wanted").alias("wanted"))
            .filter("wanted")
            .toArrow()
        )
        # Items of similar length have similar weights, which keeps the block maxima tight.
        shard = hashed_items.filter(in_shard).toArrow().sort_by("length")
        item_params = _strides_and_widths(shard["length"].to_numpy())
        yield [
            _ItemIndex(
                shard.filter((item_params == params).all(axis=1)),
                idf,
                n_words / n_items,
                min_score,
            )
            for params in np.unique(item_params, axis=0)
        ]


def _hash_items(batches: Batches) -> Batches:
    for batch in batches:
        tokenized = {
            name: TokenizedTexts(batch[name]) for name in ("question", "answer")
        }
        hash_lists = {
            name: list_array(w.hashes.view(np.int64), w.counts)
            for name, w in tokenized.items()
        }
        yield pa.record_batch({"item_id": batch["item_id"], **hash_lists})


def _search_shard(batches: Batches, shard: Broadcast, min_overlap: float) -> Batches:
    for batch in split_batches(batches, "text"):
        words = TokenizedTexts(batch["text"])
        hit_batches = [
            pa.record_batch({"doc": batch["doc"].take(rows), **columns})
            for index in shard.value
            for rows, columns in index.quoted_in(words, min_overlap)
            if len(rows)
        ]
        if hit_batches:
            yield pa.concat_batches(hit_batches)
