"""Tests that BPE matches the `tokenizers` library regardless of how the text is chunked."""

import os
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from snaptrail.llm import bpe
from snaptrail.llm.queries import (
    TOKENIZER_FILE,
    load_tokenizer,
    read_table,
    token_round_trip,
)
from tests.llm.corpus import EDGE_CASE_DOCS, make_docs_df
from tests.support import to_multiset, table

# Fragments whose encoding depends on the adjacent text.
TEXT_FRAGMENTS = [
    "a",
    "ab",
    " ",
    "\n",
    "'",
    "'ll",
    "s",
    "1",
    "!",
    "é",
    "😀",
    "　",
    "<|endoftext|>",
    "<|",
]
REPEATED_FRAGMENTS = st.builds(
    str.__mul__,
    st.sampled_from(TEXT_FRAGMENTS),
    st.sampled_from([1, 1, 2, 3, 90, 333, 900]),
)


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)))


def encode_with_reference(reference_tokenizer, text):
    return reference_tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    fragments=st.lists(REPEATED_FRAGMENTS, min_size=1, max_size=12),
    num_chunks=st.integers(2, 9),
)
def test_concatenated_chunks_match_full_text_encoding(
    tokenizer, library, fragments, num_chunks
):
    text = "".join(fragments)
    chunk_size = -(-len(text) // num_chunks)
    chunks = [
        tokenizer.encode(text[start : start + chunk_size])
        for start in range(0, len(text), chunk_size)
    ]
    assert tokenizer.concatenate(chunks).tolist() == encode_with_reference(
        library, text
    )


def test_every_vocab_entry_encodes_to_single_token(library):
    """Merging by the merged token's rank is equivalent to using the merge list only if this holds."""
    tokens = [token for token in library.get_vocab() if token != "<|endoftext|>"]
    assert all(len(library.model.tokenize(token)) == 1 for token in tokens)


def test_encodes_long_whitespace_run(tokenizer, library):
    text = "\n" * 1_100_001 + "x"
    assert np.array_equal(tokenizer.encode(text), encode_with_reference(library, text))


@pytest.mark.parametrize("docs", [EDGE_CASE_DOCS, []], ids=["odd", "empty"])
def test_encode_round_trips_every_row(spark, tokenizer, library, docs):
    encoded_df = bpe.encode(
        make_docs_df(spark, docs), tokenizer, leaf_chars=200, round_trip=True
    )
    actual = [(row.doc_id, tuple(row.ids), row.decoded) for row in encoded_df.collect()]
    assert to_multiset(actual) == to_multiset(
        (n, tuple(encode_with_reference(library, text)), text or "") for n, text in docs
    )


def test_decode_replaces_invalid_utf8_and_skips_unknown_ids(spark, tokenizer, library):
    truncated_emoji_ids = encode_with_reference(library, "a😀")[:-1] + [50256]
    rows = [(1, truncated_emoji_ids), (2, None), (3, [64, None, -1, 99_999, 65])]
    decoded_df = bpe.decode(
        table(spark, "doc_id BIGINT, ids ARRAY<INT>", rows), tokenizer
    )
    expected = library.decode(truncated_emoji_ids, skip_special_tokens=False)
    assert dict(decoded_df.collect()) == {1: expected, 2: "", 3: "ab"}


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Tokenizer(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_sample_document_digests_match_reference(spark, data_root, library):
    data_dir = str(data_root / "sf0.001")
    expected = []
    for doc in read_table(spark, data_dir, "documents").collect():
        ids = encode_with_reference(library, doc.text)
        digests = [
            sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), doc.text)
        ]
        expected.append((doc.doc_id, len(ids), *digests))
    assert to_multiset(token_round_trip(spark, data_dir)) == to_multiset(expected)
