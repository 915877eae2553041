"""Byte-level BPE encoding and decoding, using divide and conquer for long texts.

A long text is recursively bisected into short chunks, regardless of token boundaries. The chunks
are encoded by separate tasks, and their token lists are merged pairwise, bottom-up.
"""

import json
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    collect_list,
    count,
    explode,
    length,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
)

from snaptrail.llm.batches import (
    Batches,
    list_array,
    lengths_to_offsets,
    slice_by_weight,
    split_batches,
)
from snaptrail.llm.columns import DOC_KEY_TYPE, doc_id, doc_key, doc_text
from snaptrail.llm.staging import limit_arrow_batch_size, share

MAX_CHUNK_CHARS = 32_768
_BATCH_TOKENS = 1 << 19
# Byte-level pre-tokenization into contractions, words, numbers, punctuation and whitespace. The
# {256} group does not affect matches; it prevents a regex stack overflow on long whitespace runs.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
    r"|(?:\s{256}(?=\s\s))*\s+(?!\S)|\s+"
)
# Whether the pattern splits at a position depends on fewer than this many bytes of context.
_PRETOKENIZE_CONTEXT = 32


class Tokenizer:
    """A byte-level BPE tokenizer, loaded from a JSON file in the `tokenizers` format."""

    def __init__(self, path: str | Path):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(spec)
        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        char_to_byte = _byte_alphabet()
        ranks = {
            bytes(char_to_byte[char] for char in token): token_id
            for token, token_id in spec["model"]["vocab"].items()
            if token not in special_tokens
        }
        self._merger = tiktoken.Encoding(
            "byte-level",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        vocab = ranks | {
            text.encode(): token_id for text, token_id in special_tokens.items()
        }
        self._sizes = np.zeros(self._merger.n_vocab, np.int64)
        self._mid_character = np.zeros(self._merger.n_vocab, bool)
        for token, token_id in vocab.items():
            self._sizes[token_id], self._mid_character[token_id] = (
                len(token),
                token[0] >> 6 == 2,
            )
        self._margin = _PRETOKENIZE_CONTEXT + max(
            (len(text.encode()) for text in special_tokens), default=0
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode `text` as token ids. Special tokens in the text are recognized; none are added."""
        return self._merger.encode_to_numpy(text, allowed_special="all").view(np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """Decode `ids` to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        ids = ids[(ids >= 0) & (ids < len(self._sizes))]
        ids = ids[self._sizes[ids] > 0]
        chunks = (
            ids[start : start + _BATCH_TOKENS].tolist()
            for start in range(0, len(ids), _BATCH_TOKENS)
        )
        return b"".join(map(self._merger.decode_bytes, chunks)).decode(errors="replace")

    def concatenate(self, parts: Sequence[np.ndarray]) -> np.ndarray:
        """Merge the token ids of consecutive chunks into the encoding of the full text."""
        if len(parts) == 1:
            return parts[0]
        mid = len(parts) // 2
        return self._join(self.concatenate(parts[:mid]), self.concatenate(parts[mid:]))

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Re-encode an expanding window around the chunk boundary until it aligns with both sides.

        A token list is the BPE encoding of its text if and only if each adjacent pair is the
        encoding of its own text. Two encodings can therefore be spliced at a token they share at
        the same byte offset, provided it is far enough from the ends of both that they do not
        affect pre-tokenization.
        """
        combined_ids = np.concatenate([left, right])
        radius = self._margin
        while True:
            low = max(len(left) - 2 * radius, 0)
            high = min(len(left) + 2 * radius, len(combined_ids))
            while low > 0 and self._mid_character[combined_ids[low]]:
                low -= 1
            while high < len(combined_ids) and self._mid_character[combined_ids[high]]:
                high += 1
            old_ids = combined_ids[low:high]
            new_ids = self.encode(self.decode(old_ids))
            splice_start = len(left) - radius if low > 0 else 0
            splice_stop = len(left) + radius if high < len(combined_ids) else high
            new_start = (
                self._same_token(old_ids, splice_start - low, new_ids) if low > 0 else 0
            )
            new_stop = (
                self._same_token(old_ids, splice_stop - low, new_ids)
                if high < len(combined_ids)
                else len(new_ids)
            )
            if new_start is not None and new_stop is not None:
                return np.concatenate(
                    [
                        combined_ids[:splice_start],
                        new_ids[new_start:new_stop],
                        combined_ids[splice_stop:],
                    ]
                )
            radius *= 2

    def _same_token(
        self, old_ids: np.ndarray, index: int, new_ids: np.ndarray
    ) -> int | None:
        """Return the position of `old_ids[index]` in `new_ids` at the same byte offset, or None."""
        is_aligned = (
            lengths_to_offsets(self._sizes[new_ids])[:-1]
            == self._sizes[old_ids[:index]].sum()
        )
        matches = np.flatnonzero(is_aligned & (new_ids == old_ids[index]))
        return int(matches[0]) if len(matches) else None


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    leaf_chars: int = MAX_CHUNK_CHARS,
    round_trip: bool = False,
) -> DataFrame:
    """Return the `doc_id` and token `ids` of every row, including null ids and duplicate rows.

    Null or empty text produces no token ids. Texts longer than `leaf_chars` characters are chunked
    and distributed across tasks, which does not affect the result; shorter ones are not shuffled.
    With `round_trip`, a `decoded` column is added, avoiding the JVM serialization overhead of a
    separate `decode` call.
    """
    if leaf_chars < 1:
        raise ValueError("leaf_chars must be positive")
    limit_arrow_batch_size(docs.sparkSession)
    tokenizer_bc = share(docs.sparkSession, tokenizer)
    output_schema = "doc_id BIGINT, ids ARRAY<INT>" + (
        ", decoded STRING" if round_trip else ""
    )

    def build_output_columns(
        doc_ids: pa.Array, ids: list[np.ndarray]
    ) -> dict[str, pa.Array]:
        result = {"doc_id": doc_ids, "ids": _to_id_list_array(ids)}
        if round_trip:
            result["decoded"] = pa.array(
                [tokenizer_bc.value.decode(row) for row in ids], pa.string()
            )
        return result

    def encode_texts(batch: pa.RecordBatch) -> list[np.ndarray]:
        return [tokenizer_bc.value.encode(text) for text in batch["text"].to_pylist()]

    def encode_short_docs(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text"):
            yield pa.record_batch(
                build_output_columns(batch["doc_id"], encode_texts(batch))
            )

    def split_into_chunks(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text"):
            chunks = [
                list(_bisect_text(text, leaf_chars))
                for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch({"doc": batch["doc"], "texts": pa.array(chunks)})

    def encode_chunks(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text"):
            yield batch.drop_columns("text").append_column(
                "ids", _to_id_list_array(encode_texts(batch))
            )

    def merge_chunks(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in slice_by_weight(batch["tokens"].to_numpy(), _BATCH_TOKENS):
                doc_chunks = (
                    [chunk.values.to_numpy() for chunk in row]
                    for row in batch["leaves"][row_slice]
                )
                merged = build_output_columns(
                    batch["doc_id"][row_slice],
                    list(map(tokenizer_bc.value.concatenate, doc_chunks)),
                )
                yield pa.record_batch({**merged, "copies": batch["copies"][row_slice]})

    is_long = coalesce(length("text") > leaf_chars, lit(False))
    short_df = (
        docs.filter(~is_long)
        .select(doc_id(), doc_text())
        .mapInArrow(encode_short_docs, output_schema)
    )
    long_df = (
        docs.filter(is_long)
        .select(doc_key(), doc_text())
        .mapInArrow(split_into_chunks, f"doc {DOC_KEY_TYPE}, texts ARRAY<STRING>")
        .select("doc", posexplode("texts").alias("leaf", "text"))
        .groupBy("doc", "leaf", "text")
        .agg(count("*").alias("copies"))
        .mapInArrow(
            encode_chunks,
            f"doc {DOC_KEY_TYPE}, leaf INT, copies BIGINT, ids ARRAY<INT>",
        )
        .groupBy("doc", "copies")
        .agg(
            sort_array(collect_list(struct("leaf", "ids")))["ids"].alias("leaves"),
            F.sum(size("ids")).alias("tokens"),
        )
        .select("doc.doc_id", "leaves", "tokens", "copies")
        .mapInArrow(merge_chunks, f"{output_schema}, copies BIGINT")
        .withColumn("copies", explode(sequence(lit(1), "copies")))
        .drop("copies")
    )
    return short_df.unionByName(long_df)


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode each row's `ids`, returning `doc_id` and `text`. Null arrays and ids yield no text."""
    limit_arrow_batch_size(encoded.sparkSession)
    tokenizer_bc = share(encoded.sparkSession, tokenizer)

    def decode_rows(batches: Batches) -> Batches:
        for batch in batches:
            texts = [
                tokenizer_bc.value.decode(ids.values.to_numpy()) for ids in batch["ids"]
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": pa.array(texts, pa.string())}
            )

    ids = array_compact(coalesce("ids", array()).try_cast("array<int>")).alias("ids")
    return encoded.select(doc_id(), ids).mapInArrow(
        decode_rows, "doc_id BIGINT, text STRING"
    )


def _bisect_text(text: str, max_chars: int) -> Iterator[str]:
    if len(text) <= max_chars:
        yield text
    else:
        yield from _bisect_text(text[: len(text) // 2], max_chars)
        yield from _bisect_text(text[len(text) // 2 :], max_chars)


def _to_id_list_array(ids: list[np.ndarray]) -> pa.ListArray:
    return list_array(np.concatenate(ids), [len(row) for row in ids])


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes: visible Latin-1 unchanged, the rest starting at U+0100."""
    visible_bytes = [
        code for code in range(256) if chr(code).isprintable() and code != 32
    ]
    remapped_bytes = [code for code in range(256) if code not in visible_bytes]
    return {chr(code): code for code in visible_bytes} | {
        chr(256 + index): code for index, code in enumerate(remapped_bytes)
    }


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    is_supported = (
        model.get("type") == "BPE"
        and not spec.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            token.get(option)
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        )
    )
    if not is_supported:
        raise ValueError("Only plain byte-level BPE without normalisation is supported")
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merged_ids != sorted(set(merged_ids)):
        raise ValueError("Token ids must rise in the order of the merges")
