"""Write web pages to WARC archives, and read archives back with segmented records reassembled.

A large record is stored as a first segment plus continuation records, which may appear in any file
and order. The reader groups them by origin id, sorts them by segment number and validates the
declared total length. It decodes HTTP chunked framing only after that, since segment boundaries can
fall anywhere. All I/O uses Spark's own readers and writers, so any Hadoop file system is supported.
"""

import hashlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import islice
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    length,
    md5,
    sha1,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from snaptrail.files import FileStore
from snaptrail.llm.batches import Batches, split_batches
from snaptrail.llm.staging import freeing_shuffles, limit_arrow_batch_size, stage
from snaptrail.llm.warc_format import (
    encode_chunked,
    extract_http_payload,
    number,
    serialize_record,
    parse_records,
)
from snaptrail.operators.joins import broadcast_if_small, join_skewed_lookup

SEGMENT_BYTES = 16_384
CHUNK_BYTES = 4_096
MIN_REVISIT_BYTES = 1_000
FILE_BYTES = 64 << 20
# A Spark row must be smaller than 2 GB.
MAX_RECORD_BYTES = 1 << 30
_BATCH_RECORDS = 256
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
# Reader output columns that map directly to WARC header fields.
_HEADER_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "refers_to": "warc-refers-to",
    "declared_digest": "warc-payload-digest",
}
_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(_HEADER_FIELDS, pa.string())
    | {"page_id": pa.int64(), "payload": pa.binary(), "fault": pa.string()}
)
_SEGMENT_SCHEMA = pa.schema(
    [
        *_RECORD_SCHEMA,
        ("origin", pa.string()),
        ("number", pa.int64()),
        ("total_length", pa.int64()),
    ]
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    segment_bytes: int = SEGMENT_BYTES,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Write a record for each row of `page_id`, `url` and `html` into a new `folder`.

    The payload is the UTF-8 encoded html, or empty if that is null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the largest id is written as a response and
    the others as revisits; null ids sort lowest. A null url is written as `about:blank`, and
    characters that are invalid in a URI are percent-encoded. Duplicate rows produce duplicate
    records with the same id. Other columns are ignored. Each record is a gzip member, and a file
    holds at most `file_bytes` of content blocks.
    """
    spark = pages.sparkSession
    limit_arrow_batch_size(spark)
    keyed_pages = (
        pages.selectExpr(
            "bigint(page_id) AS page_id", "url", "binary(ifnull(html, '')) AS payload"
        )
        .withColumn("digest", sha2("payload", 256))
        .withColumn("key", unhex(md5(to_json(struct("page_id", "url", "digest")))))
    )
    large_pages = keyed_pages.where(length("payload") >= min_revisit_bytes)
    revisits = _find_revisits(
        stage(large_pages.select("page_id", "key", unhex("digest").alias("digest")))
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    gzip_members = (
        keyed_pages.drop("digest")
        .join(broadcast_if_small(revisits), "key", "left")
        .mapInArrow(
            partial(_serialize_pages, date=date, segment_bytes=segment_bytes),
            "value BINARY",
        )
    )
    # The text writer copies bytes verbatim, and its separator restores each member's final zero byte.
    with freeing_shuffles(spark):
        gzip_members.selectExpr("string(value)").write.options(
            lineSep="\0",
            compression="none",
            maxRecordsPerFile=max(file_bytes // segment_bytes, 1),
        ).text(folder)
    file_store = FileStore(spark, folder)
    for path in file_store.glob(f"{folder}/part-*.txt"):
        file_store.rename(path, f"{path.removesuffix('.txt')}.warc.gz")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped archives at `path`, returning one row per logical record.

    The columns are `record_id`, `record_type`, `url`, `date`, `content_type`, `refers_to`,
    `declared_digest`, `page_id`, `payload` and `fault`. The payload is null for revisits and for
    corrupt records, where `fault` describes the error. Segmented records are deduplicated. Each
    file must fit in a task's memory, and only segments are shuffled.
    """
    limit_arrow_batch_size(spark)
    archives = spark.read.format("binaryFile").load(path).select("content")
    unsegmented = archives.mapInArrow(
        partial(_parse_archives, segments=False), from_arrow_schema(_RECORD_SCHEMA)
    )
    segments = archives.mapInArrow(
        partial(_parse_archives, segments=True), from_arrow_schema(_SEGMENT_SCHEMA)
    )
    return unsegmented.unionByName(_reassemble_segments(stage(segments.distinct())))


def describe_payloads(records: DataFrame) -> DataFrame:
    """Summarise the distinct responses and revisits, resolving each revisit to its response.

    The columns are `page_id`, `payload_bytes`, the hex SHA-1 as `payload_digest`, `record_type`,
    the response's page id as `refers_to`, and `fault`.
    """
    metadata = stage(
        records.where("record_type IN ('response', 'revisit')")
        .withColumns(
            {"size": length("payload").cast("bigint"), "digest": sha1("payload")}
        )
        .select(
            "record_id",
            "record_type",
            "refers_to",
            "page_id",
            "size",
            "digest",
            "fault",
        )
        .distinct()
    )
    responses = metadata.where("record_type = 'response'")
    revisits = metadata.where("record_type = 'revisit'").withColumn(
        "link", md5("refers_to")
    )
    originals = (
        responses.where("fault IS NULL")
        .groupBy(md5("record_id").alias("link"))
        .agg(F.max(struct("page_id", "size", "digest")).alias("original"))
        .join(revisits.select("link").distinct(), "link")
    )
    resolved = join_skewed_lookup(
        revisits, originals, "link", revisits.count(), "left"
    ).selectExpr(
        "page_id",
        "original.size AS payload_bytes",
        "original.digest AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
        "coalesce(fault, if(original IS NULL, 'missing response', NULL)) AS fault",
    )
    return resolved.union(
        responses.selectExpr(
            "page_id", "size", "digest", "record_type", "bigint(NULL)", "fault"
        )
    )


def _find_revisits(large_pages: DataFrame) -> DataFrame:
    """Return the `key` of each revisit page and the key of its `original`."""
    originals = stage(
        large_pages.groupBy("digest")
        .agg(
            F.max(struct("page_id", "key"))["key"].alias("original"),
            count("*").alias("n"),
        )
        .where("n > 1")
    )
    duplicates = join_skewed_lookup(large_pages, originals, "digest", originals.count())
    return stage(
        duplicates.where("key <> original").select("key", "original").distinct()
    )


def _serialize_pages(batches: Batches, date: str, segment_bytes: int) -> Batches:
    for batch in split_batches(batches, "payload"):
        gzip_members = [
            serialize_record(fields, block)
            for page in batch.to_pylist()
            for fields, block in _build_page_records(page, date, segment_bytes)
        ]
        # A gzip member ends with the high byte of its uncompressed size, which is zero below 16 MB.
        if any(member[-1] for member in gzip_members):
            raise ValueError("A segment and its header must be smaller than 16 MB")
        yield pa.record_batch(
            {"value": pa.array([member[:-1] for member in gzip_members])}
        )


def _build_page_records(
    page: dict, date: str, segment_bytes: int
) -> Iterator[tuple[dict, bytes]]:
    common_fields = {
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            page["url"] or "about:blank", safe="%:/?#[]@!$&'()*+,;="
        ),
    }
    first_fields = {
        "WARC-Type": "revisit" if page["original"] else "response",
        "WARC-Record-ID": _record_id(page["key"]),
        **common_fields,
        "WARC-Payload-Digest": _compute_digests(page["payload"])[0],
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if page["original"]:
        revisit_fields = {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(page["original"]),
        }
        yield first_fields | revisit_fields, _HTTP_HEADER
        return
    block = _HTTP_HEADER + encode_chunked(page["payload"], CHUNK_BYTES)
    segments = [
        block[start : start + segment_bytes]
        for start in range(0, len(block), segment_bytes)
    ]
    yield first_fields | {
        "WARC-Segment-Number": 1 if len(segments) > 1 else None
    }, segments[0]
    for segment_number, segment in enumerate(segments[1:], 2):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id(page["key"], segment_number),
            **common_fields,
            "WARC-Segment-Origin-ID": first_fields["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if segment_number == len(segments) else None
            ),
        }
        yield continuation_fields, segment


def _record_id(key: bytes, segment_number: int = 1) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{key.hex()}/{segment_number}').urn}>"


def _compute_digests(payload: bytes) -> tuple[str, str]:
    """Return the SHA-1 digest field in base32 (the convention) and hex (used by some writers)."""
    digest = hashlib.sha1(payload).digest()
    return f"sha1:{b32encode(digest).decode()}", f"sha1:{digest.hex()}"


def _parse_archives(batches: Batches, segments: bool) -> Batches:
    """Return the raw segments if `segments` is true, otherwise the decoded unsegmented records."""
    records = (
        _record_to_row(fields, block)
        for batch in batches
        for archive in batch["content"]
        for fields, block in parse_records(archive.as_py())
    )
    selected = (
        record for record in records if (record["origin"] is not None) == segments
    )
    return (
        _to_record_batches(selected, _SEGMENT_SCHEMA)
        if segments
        else _to_record_batches(map(_decode_record, selected), _RECORD_SCHEMA)
    )


def _record_to_row(fields: dict[str, str], block: bytes | None) -> dict:
    row = {column: fields.get(field) for column, field in _HEADER_FIELDS.items()}
    segment_number = number(fields.get("warc-segment-number"))
    origin = None
    fault = None
    if block is None:
        fault = "unreadable record"
    elif row["record_type"] == "continuation" or "warc-segment-number" in fields:
        declared_origin = (
            row["record_id"]
            if segment_number == 1
            else fields.get("warc-segment-origin-id")
        )
        origin, fault = (
            (declared_origin, None)
            if declared_origin and segment_number
            else (None, "stray segment")
        )
    return row | {
        "page_id": number(fields.get("page-id")),
        "payload": block,
        "fault": fault,
        "origin": origin,
        "number": segment_number,
        "total_length": number(fields.get("warc-segment-total-length")),
    }


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Validate each origin's segments using aggregates, and collect bytes only for valid records."""
    fault_expr = f"""CASE
        WHEN count(DISTINCT number) < count(*) THEN 'conflicting segments'
        WHEN min(number) <> 1 OR max(number) <> count(*)
            OR max_by(total_length, number) IS NULL THEN 'missing segment'
        WHEN max_by(total_length, number) <> sum(length(payload)) THEN 'wrong total length'
        WHEN sum(length(payload)) > {MAX_RECORD_BYTES} THEN 'too large for a row'
    END AS fault"""
    header = F.max(when(col("number") == 1, struct(*_HEADER_FIELDS, "page_id"))).alias(
        "header"
    )
    validated = stage(segments.groupBy("origin").agg(header, expr(fault_expr)))
    invalid_origins = validated.where("fault IS NOT NULL").select(
        md5("origin").alias("faulty")
    )
    blocks = (
        segments.join(
            broadcast_if_small(invalid_origins),
            md5("origin") == col("faulty"),
            "left_anti",
        )
        .groupBy("origin")
        .agg(
            sort_array(collect_list(struct("number", "payload")))["payload"].alias(
                "pieces"
            )
        )
    )
    return (
        validated.join(blocks, "origin", "left")
        .select("header.*", "origin", "pieces", "fault")
        .withColumn("record_id", col("origin"))
        .mapInArrow(_concat_segments, from_arrow_schema(_RECORD_SCHEMA))
    )


def _concat_segments(batches: Batches) -> Batches:
    rows = (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    reassembled = (row | {"payload": b"".join(row["pieces"] or ())} for row in rows)
    return _to_record_batches(map(_decode_record, reassembled), _RECORD_SCHEMA)


def _decode_record(record: dict) -> dict:
    """Replace the raw block in `payload` with the decoded payload, verified against its digest."""
    payload = record["payload"]
    fault = record["fault"]
    if fault or record["record_type"] == "revisit":
        return record | {"payload": None}
    if (record["content_type"] or "").lower().startswith("application/http"):
        payload = extract_http_payload(payload)
    declared_digest = (record["declared_digest"] or "").lower()
    if payload is None:
        fault = "broken HTTP framing"
    elif declared_digest.startswith("sha1:") and declared_digest not in map(
        str.lower, _compute_digests(payload)
    ):
        payload, fault = None, "wrong digest"
    return record | {"payload": payload, "fault": fault}


def _to_record_batches(rows: Iterator[dict], schema: pa.Schema) -> Batches:
    while batch_rows := list(islice(rows, _BATCH_RECORDS)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)
