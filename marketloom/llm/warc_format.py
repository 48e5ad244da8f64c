"""Read and write WARC 1.1 records (ISO 28500) as streams of chunks.

Each record is a separate gzip member, as archive tools expect. Payloads are never fully buffered in memory.
"""

import hashlib
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DIGEST_PREFIX = "sha256:"
HTML_CONTENT_TYPE = "text/html; charset=utf-8"
# Characters allowed in a URI in addition to the unreserved ones; all others are percent-encoded.
URI_SAFE_CHARACTERS = "%:/?#[]@!$&'()*+,;="
RECORD_END = b"\r\n\r\n"
GZIP_LEVEL, GZIP_FORMAT = 3, 16 + zlib.MAX_WBITS
MAX_HEADER_BYTES = 64 << 20


class Record(NamedTuple):
    """A record's header fields. A revisit has no payload, but declares the size and digest of the original."""

    record_id: str
    record_type: str
    target_uri: str | None
    date: str
    refers_to: str | None
    payload_bytes: int
    payload_digest: str | None


def write_record(stream: BinaryIO, record: Record, chunks: Iterable[bytes]) -> None:
    """Append a response or revisit record for an HTML page.

    Raises ``ValueError`` if the chunks do not match the declared payload.
    """
    http = _serialize_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": HTML_CONTENT_TYPE, "Content-Length": record.payload_bytes},
    )
    is_revisit = record.record_type == "revisit"
    stored_bytes = 0 if is_revisit else record.payload_bytes
    headers = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": f"<{record.record_id}>",
        "WARC-Date": record.date,
        "WARC-Target-URI": quote(
            record.target_uri or record.record_id, URI_SAFE_CHARACTERS
        ),
        "WARC-Payload-Digest": DIGEST_PREFIX + record.payload_digest,
        **(
            {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<{record.refers_to}>"}
            if is_revisit
            else {}
        ),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + stored_bytes,
    }
    compressor = zlib.compressobj(GZIP_LEVEL, wbits=GZIP_FORMAT)
    digest = hashlib.sha256()
    size = 0
    stream.write(compressor.compress(_serialize_header("WARC/1.1", headers) + http))
    for chunk in chunks:
        digest.update(chunk)
        size += len(chunk)
        stream.write(compressor.compress(chunk))
    if size != stored_bytes or not (
        is_revisit or digest.hexdigest() == record.payload_digest
    ):
        raise ValueError(
            f"the chunks of {record.record_id} are incomplete or out of order"
        )
    stream.write(compressor.compress(RECORD_END) + compressor.flush())


def read_chunks(
    stream: BinaryIO, chunk_bytes: int
) -> Iterator[tuple[Record, int, bytes, str, bool]]:
    """Yield ``(record, chunk_no, data, running_digest, is_last)`` from a buffered, decompressed stream.

    The payload is the record block without its HTTP header. An empty payload yields one empty chunk. Raises
    ``ValueError`` if the stream is truncated or a payload does not match its declared SHA-256 hex digest.
    """
    while stream.peek(1):
        version, headers, _ = _read_header(stream, MAX_HEADER_BYTES)
        if not version.startswith("WARC/") or "content-length" not in headers:
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        remaining = int(headers["content-length"])
        http_headers = {}
        if headers.get("content-type", "").startswith("application/http"):
            _, http_headers, header_bytes = _read_header(
                stream, min(remaining, MAX_HEADER_BYTES)
            )
            remaining -= header_bytes
        record = _parse_record(headers, http_headers, remaining)
        digest = hashlib.sha256()
        expected_digest = (
            None if record.record_type == "revisit" else record.payload_digest
        )
        for chunk_no in range(max(-(-remaining // chunk_bytes), 1)):
            if (
                len(data := stream.read(read_size := min(remaining, chunk_bytes)))
                < read_size
            ):
                raise ValueError(f"{record.record_id} is cut short")
            digest.update(data)
            remaining -= read_size
            if not remaining and expected_digest not in (None, digest.hexdigest()):
                raise ValueError(
                    f"the payload of {record.record_id} differs from its digest"
                )
            yield record, chunk_no, data, digest.hexdigest(), not remaining
        if stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError(f"{record.record_id} does not end where its length says")


def _serialize_header(start_line: str, fields: dict[str, object]) -> bytes:
    return "\r\n".join(
        [start_line, *(f"{name}: {value}" for name, value in fields.items()), "", ""]
    ).encode()


def _read_header(stream: BinaryIO, max_bytes: int) -> tuple[str, dict[str, str], int]:
    """Read up to a blank line or ``max_bytes``; return the start line, fields by lowercase name, and byte count."""
    lines, bytes_read = [], 0
    while line := stream.readline(max_bytes - bytes_read):
        bytes_read += len(line)
        if line.isspace():
            break
        lines.append(line.decode(errors="replace"))
    fields = (line.partition(":") for line in lines[1:])
    return (
        "".join(lines[:1]).strip(),
        {name.lower(): value.strip() for name, _, value in fields},
        bytes_read,
    )


def _parse_record(
    headers: dict[str, str], http_headers: dict[str, str], stored_bytes: int
) -> Record:
    kind, raw_digest, refers_to = (
        headers.get(f"warc-{name}", "")
        for name in ("type", "payload-digest", "refers-to")
    )
    content_length = http_headers.get("content-length", "")
    digest = raw_digest.removeprefix(DIGEST_PREFIX).lower()
    return Record(
        record_id=headers.get("warc-record-id", "").strip("<>"),
        record_type=kind,
        target_uri=headers.get("warc-target-uri"),
        date=headers.get("warc-date", ""),
        refers_to=refers_to.strip("<>") or None,
        payload_bytes=(
            int(content_length)
            if kind == "revisit" and content_length.isdecimal()
            else stored_bytes
        ),
        payload_digest=(
            digest
            if raw_digest.startswith(DIGEST_PREFIX) and len(digest) == 64
            else None
        ),
    )
