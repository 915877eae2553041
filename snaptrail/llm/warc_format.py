"""Serialise and parse individual WARC 1.1 records and the HTTP responses they contain."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping

_RECORD_TERMINATOR = b"\r\n\r\n"
_HEADER_END = re.compile(rb"\r?\n\r?\n")
_CHUNKED_HEADER = re.compile(
    rb"^transfer-encoding:[^\r\n]*\bchunked", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a record as one gzip member, omitting fields that are None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return zlib.compress(
        header.encode() + _RECORD_TERMINATOR + block + _RECORD_TERMINATOR,
        level=1,
        wbits=31,
    )


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Yield the header fields and content block of each record in a plain or gzipped archive.

    Field names are lower-cased. The block is None for an unreadable record. Parsing resumes at the
    next record, unless the gzip stream itself is corrupt.
    """
    stream = io.BytesIO(archive)
    if archive.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    out_of_sync = False
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                fields = _read_header_fields(stream)
                length = number(fields.get("content-length"), below=1 << 31)
                block = None if length is None or length < 0 else stream.read(length)
                out_of_sync = (
                    block is None
                    or len(block) < length
                    or bool(stream.readline().strip())
                )
                yield fields, None if out_of_sync else block
            elif line.strip() and not out_of_sync:
                out_of_sync = True
                yield {}, None
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield {}, None


def number(field: str | None, below: int = 1 << 63) -> int | None:
    """Parse an integer field, returning None if it is missing, malformed or out of range."""
    if field and re.fullmatch(r"-?[0-9]{1,19}", field) and -below <= int(field) < below:
        return int(field)
    return None


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode `payload` with HTTP chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def extract_http_payload(message: bytes) -> bytes | None:
    """Return the HTTP message body without chunked framing, or None if the framing is malformed.

    Chunk extensions and trailers are skipped. Content encodings, such as gzip, are not decoded.
    """
    header_end = _HEADER_END.search(message)
    if not header_end:
        return None
    offset, chunks = header_end.end(), []
    if not _CHUNKED_HEADER.search(message, 0, offset):
        return message[offset:]
    while size_line := _CHUNK_SIZE.match(message, offset):
        start = size_line.end()
        size = int(size_line[1], 16)
        if size == 0:
            return b"".join(chunks)
        if size > len(message) or not (
            line_end := _LINE_END.match(message, start + size)
        ):
            break
        chunks.append(message[start : start + size])
        offset = line_end.end()
    return None


def _read_header_fields(stream: io.BufferedIOBase) -> dict[str, str]:
    fields, name = {}, None
    while (line := stream.readline().decode(errors="replace")).strip():
        if line[0] in " \t" and name:
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields
