"""Tests for the column-wise BWT and duplicate span removal, checked against naive references."""

import re
from hashlib import sha256
from os.path import commonprefix
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from snaptrail.llm.batches import flatten_bytes
from snaptrail.llm.collection_bwt import sort_suffixes
from snaptrail.llm.queries import read_table, repeated_passages
from snaptrail.llm.suffix_dedup import COLLECTION_FRAGMENTS, remove_duplicate_spans
from tests.llm.corpus import EDGE_CASE_DOCS, make_docs_df, generate_text
from tests.support import to_multiset, losing_shuffle_files


def compute_expected_removals(docs, window):
    """Yield the ID, size in bytes, removed spans and remaining bytes of each document."""
    docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    first_doc_by_window = {}
    for doc_id, text in sorted(doc for doc in docs if doc[0] is not None):
        for pos in range(len(text) - window + 1):
            first_doc_by_window.setdefault(text[pos : pos + window], doc_id)
    for doc_id, text in docs:
        removal_mask = bytearray(len(text))
        for pos in range(len(text) - window + 1):
            if (
                doc_id is not None
                and first_doc_by_window[text[pos : pos + window]] < doc_id
            ):
                removal_mask[pos : pos + window] = b"x" * window
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


@pytest.mark.parametrize(
    "alphabet", [b"a", b"ab", b"\0abcdefg", bytes(range(256))], ids=len
)
@pytest.mark.parametrize("pile_suffixes", [1, 400, 100_000])
def test_bwt_matches_naive_suffix_sort(tmp_path, alphabet, pile_suffixes):
    rng = Random(0)
    strings = [bytes(rng.choices(alphabet, k=rng.randrange(25))) for _ in range(60)] * 2
    strings += [alphabet[pos : pos + 16] for pos in range(0, len(alphabet), 16)]
    data, offsets = flatten_bytes(pa.array(strings))
    buckets = list(sort_suffixes(data, offsets, tmp_path.as_uri(), pile_suffixes))
    bwt, lcp, suffix_array = (np.concatenate(parts).tolist() for parts in zip(*buckets))

    sorted_suffixes = sorted(
        (s[pos:], i, pos) for i, s in enumerate(strings) for pos in range(len(s) + 1)
    )
    assert suffix_array == [offsets[i] + pos for _, i, pos in sorted_suffixes]
    assert bwt == [
        alphabet.index(strings[i][pos - 1]) + 1 if pos else 0
        for _, i, pos in sorted_suffixes
    ]
    assert lcp == [0] + [
        len(commonprefix([a[0], b[0]]))
        for a, b in zip(sorted_suffixes, sorted_suffixes[1:])
    ]
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "window, collection",
    [(50, COLLECTION_FRAGMENTS), (50, 12), (7, 300)],
    ids=["usual", "crowded anchors", "short window"],
)
def test_removes_exactly_the_windows_seen_in_earlier_documents(
    spark, monkeypatch, window, collection
):
    monkeypatch.setattr("snaptrail.llm.anchors.BUCKET_TEXT_BYTES", 10_000)
    monkeypatch.setattr("snaptrail.llm.anchors.MAX_FAN_OUT", 4)
    rng = Random(0)
    shared = "".join(rng.choices("abcdefgh ", k=300))
    docs = [
        *(doc for doc in EDGE_CASE_DOCS if window == 50 or doc[0] != 910),
        (1, f"{generate_text(1, 20)} {generate_text(1, 20)}"),
        (2, shared),
        (3, f"<{shared[:49]}>{shared[100:150]}{shared[200:250]}<{shared[10:61]}"),
        (4, shared[:30]),
        (5, shared[30:60]),
        (6, "x" * 60),
        (7, "xy" * 200),
        (8, "yx" * 40),
        *(
            (
                10 + n,
                f"{generate_text(n, 3)}{shared[n % 4 : 52]}{generate_text(50 + n, 4)}",
            )
            for n in range(40)
        ),
    ]
    actual = remove_duplicate_spans(
        make_docs_df(spark, docs), window, collection
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), row.kept)
        for row in actual
    ]
    assert to_multiset(actual) == to_multiset(compute_expected_removals(docs, window))


def test_empty_input_returns_empty_result(spark):
    assert remove_duplicate_spans(make_docs_df(spark, [])).isEmpty()


def test_sample_data_matches_reference_despite_shuffle_file_loss(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    with losing_shuffle_files(spark):
        actual = to_multiset(repeated_passages(spark, data_dir))
    assert actual == to_multiset(
        (doc_id, size, size - len(remaining), len(spans), sha256(remaining).hexdigest())
        for doc_id, size, spans, remaining in compute_expected_removals(docs, 50)
    )
