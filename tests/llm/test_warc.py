"""Tests for WARC round trips and segmented or corrupt records. All pages are synthetic."""

import gzip
from hashlib import sha1

import pytest

from snaptrail.llm import warc
from snaptrail.llm.queries import archive_round_trip
from snaptrail.llm.warc_format import extract_http_payload, serialize_record
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import to_multiset, table

ADVERSARIAL_HTML = "\r\n\r\nWARC/1.1\r\n0\r\n\r\n\x00é" * 60
PAGES = [
    (1, "http://a.example/", "é" * 500),
    (2, "http://a.example/two words\r\nWARC-Type: forged", "é" * 500),
    (None, None, "é" * 500),
    (3, "u", "x" * 999),
    (4, "u", "x" * 999),
    (5, None, None),
    (6, "", ""),
    (7, "u", ADVERSARIAL_HTML),
    (8, "u", generate_text(8, 30_000)),
    (8, "u", generate_text(8, 30_000)),
    (-9, "u", generate_text(8, 30_000)),
]
CHUNKED_RESPONSE_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def create_pages_df(spark, pages):
    return with_conflicting_columns(
        table(spark, "page_id BIGINT, url STRING, html STRING", pages)
    )


@pytest.mark.parametrize("pages", [PAGES, []], ids=["odd", "empty"])
def test_large_duplicate_payloads_become_revisits_of_highest_page_id(
    spark, tmp_path, pages
):
    create_pages_df(spark, pages).write.parquet(str(tmp_path / "pages.parquet"))
    revisit_targets = {1: 2, None: 2, -9: 8}
    expected = []
    for page_id, _, html in set(pages):
        payload = (html or "").encode()
        record_type = "revisit" if page_id in revisit_targets else "response"
        digest = sha1(payload).hexdigest()
        expected.append(
            (
                page_id,
                len(payload),
                digest,
                record_type,
                revisit_targets.get(page_id),
                None,
            )
        )
    assert to_multiset(archive_round_trip(spark, str(tmp_path))) == to_multiset(
        expected
    )


def test_reassembles_payload_from_segments_across_files(spark, tmp_path):
    archive_dir = tmp_path / "archives"
    warc.write_archives(
        create_pages_df(spark, PAGES[7:8]),
        str(archive_dir),
        segment_bytes=97,
        file_bytes=200,
    )
    file_contents = [
        gzip.decompress(path.read_bytes()) for path in archive_dir.glob("*.warc.gz")
    ]
    assert (
        sum(
            content.startswith(b"WARC/1.1\r\nWARC-Type: continuation\r\n")
            for content in file_contents
        )
        > 4
    )
    [record] = warc.read_archives(spark, str(archive_dir)).collect()
    assert (record.page_id, record.payload, record.fault) == (
        7,
        ADVERSARIAL_HTML.encode(),
        None,
    )


def test_reports_corrupt_records_and_still_reads_valid_ones(spark, tmp_path):
    block = (
        CHUNKED_RESPONSE_HEADERS
        + b"3;name=value\r\nabc\r\nA\r\n0123456789\r\n0\r\nTrailer: yes\r\n\r\n"
    )

    def make_response(record_id, content, **extra_headers):
        headers = {
            "WARC-Type": "response",
            "Content-Type": "application/http; msgtype=response",
        }
        return serialize_record(
            {"WARC-Record-ID": record_id, **headers, **extra_headers}, content
        )

    def make_segments(record_id, total=len(block), middle=block[40:55]):
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Segment-Origin-ID": record_id,
        }
        last_segment_headers = {
            "WARC-Segment-Number": 3,
            "WARC-Segment-Total-Length": total,
        }
        return [
            serialize_record(continuation_headers | last_segment_headers, block[55:]),
            make_response(record_id, block[:40], **{"WARC-Segment-Number": 1}),
            serialize_record(continuation_headers | {"WARC-Segment-Number": 2}, middle),
        ]

    # These records are deliberately corrupted.
    records = [
        *make_segments("sound") * 2,
        *make_segments("gap")[:2],
        *make_segments("endless")[1:],
        *make_segments("short", total=7),
        *make_segments("twice"),
        *make_segments("twice", middle=b"other"),
        make_response("unframed", block[:-22]),
        make_response("altered", block, **{"WARC-Payload-Digest": "sha1:AAAA"}),
        serialize_record({"WARC-Type": "continuation", "WARC-Record-ID": "stray"}, b""),
    ]
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(records[::2]) + make_response("cut", block)[:20]
    )
    (tmp_path / "b.warc").write_bytes(
        b"noise\n" + gzip.decompress(b"".join(records[1::2]))
    )
    result_df = warc.read_archives(spark, str(tmp_path)).select(
        "record_id", "fault", "payload"
    )
    assert to_multiset(result_df) == to_multiset(
        [
            ("sound", None, b"abc0123456789"),
            ("gap", "missing segment", None),
            ("endless", "missing segment", None),
            ("short", "wrong total length", None),
            ("twice", "conflicting segments", None),
            ("unframed", "broken HTTP framing", None),
            ("altered", "wrong digest", None),
            ("stray", "stray segment", None),
            *[(None, "unreadable record", None)] * 2,
        ]
    )


@pytest.mark.parametrize(
    "message, payload",
    [
        (b"HTTP/1.1 200 OK\r\n\r\n1\r\nplain", b"1\r\nplain"),
        (CHUNKED_RESPONSE_HEADERS + b"0\r\n\r\n", b""),
        (CHUNKED_RESPONSE_HEADERS + b"2\r\nabc\r\n0\r\n\r\n", None),
        (CHUNKED_RESPONSE_HEADERS + b"f" * 40 + b"\r\nabc", None),
        (b"no end of the head", None),
    ],
)
def test_http_framing(message, payload):
    assert extract_http_payload(message) == payload
