"""Encode and parse WARC 1.1 (ISO 28500) records of web pages. Each is a separate gzip member to allow random access."""

import base64
import gzip
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"
_READ_CHUNK_BYTES = 2**14
_GZIP_LEVEL = 3


class Page(NamedTuple):
    """The fields that identify a capture."""

    page_id: int | None
    url: str | None
    captured_at: datetime


class Capture(NamedTuple):
    """A parsed WARC record. A revisit has the size and digest of the full payload, but no `payload`."""

    page_id: int | None
    url: str
    captured_at: datetime
    record_type: str
    payload_bytes: int | None
    payload_digest: str | None
    refers_to: int | None
    offset: int
    length: int
    payload: bytes | None


def encode_record(page: Page, payload: bytes, original: Page | None) -> bytes:
    """Encode a response record, or a headers-only revisit of `original`. Page ids are stored in extension fields."""
    digest = _compute_digest(payload)
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http_header.encode() + _BLANK_LINE + (b"" if original else payload)
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _make_record_id(page, digest),
        "WARC-Date": _format_warc_date(page),
        "WARC-Target-URI": _encode_uri(page),
        "WARC-Page-ID": page.page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{_compute_digest(block)}",
    }
    if original:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _make_record_id(original, digest),
            "WARC-Refers-To-Date": _format_warc_date(original),
            "WARC-Refers-To-Target-URI": _encode_uri(original),
            "WARC-Refers-To-Page-ID": original.page_id,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return gzip.compress(
        header.encode() + _BLANK_LINE + block + _BLANK_LINE, _GZIP_LEVEL, mtime=0
    )


def read_captures(archive: BinaryIO) -> Iterator[Capture]:
    """Stream an archive's response and revisit records one at a time, raising an error on a corrupt record."""
    for offset, length, record in _iter_gzip_members(archive):
        header, _, body = record.partition(_BLANK_LINE)
        fields = _fields(header)
        content_length = int(fields.get("content-length", -1))
        if not header.startswith(b"WARC/") or body[content_length:] != _BLANK_LINE:
            raise ValueError(
                f"the gzip member at {offset} is not one whole WARC record"
            )
        if fields["warc-type"] in (RESPONSE, REVISIT):
            yield _parse_capture(fields, body[:content_length], offset, length)


def _parse_capture(
    fields: dict[str, str], block: bytes, offset: int, length: int
) -> Capture:
    http_header, _, payload = block.partition(_BLANK_LINE)
    algorithm, _, expected_digest = fields.get("warc-payload-digest", "").partition(":")
    digest = expected_digest if algorithm == "sha1" else None
    if fields["warc-type"] == REVISIT:
        payload = None
        payload_size = _parse_int(_fields(http_header).get("content-length"))
    elif digest in (None, actual_digest := _compute_digest(payload)):
        digest, payload_size = actual_digest, len(payload)
    else:
        raise ValueError(
            f"the payload of the record at {offset} does not match its digest"
        )
    page = (
        _parse_int(fields.get("warc-page-id")),
        fields["warc-target-uri"],
        datetime.fromisoformat(fields["warc-date"]),
    )
    refers_to = _parse_int(fields.get("warc-refers-to-page-id"))
    return Capture(
        *page,
        fields["warc-type"],
        payload_size,
        digest,
        refers_to,
        offset,
        length,
        payload,
    )


def _iter_gzip_members(archive: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, pending = 0, b""
    while pending := pending or archive.read(_READ_CHUNK_BYTES):
        decompressor = zlib.decompressobj(wbits=31)
        parts = []
        length = 0
        while not decompressor.eof:
            if not (chunk := pending or archive.read(_READ_CHUNK_BYTES)):
                raise ValueError(f"the archive ends inside the record at {offset}")
            parts.append(decompressor.decompress(chunk))
            pending = decompressor.unused_data
            length += len(chunk) - len(pending)
        yield offset, length, b"".join(parts)
        offset += length


def _fields(header: bytes) -> dict[str, str]:
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None


def _compute_digest(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _encode_uri(page: Page) -> str:
    """Percent-encode the page's URL to prevent header injection."""
    return quote(page.url or "about:blank", safe=string.punctuation)


def _format_warc_date(page: Page) -> str:
    return page.captured_at.astimezone(UTC).isoformat().replace("+00:00", "Z")


def _make_record_id(page: Page, digest: str) -> str:
    name = f"{_encode_uri(page)} {_format_warc_date(page)} {page.page_id} {digest}"
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"
