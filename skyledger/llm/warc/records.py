"""Serialisation and parsing of WARC 1.1 records."""

import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

PAGE_ID_HEADER = "WARC-Page-ID"

_DOUBLE_CRLF = b"\r\n\r\n"
_MAX_HEADER_BYTES = 2**24
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_HTTP_HEADER_END_PATTERN = re.compile(rb"\n\r?\n")
_CHUNKED_ENCODING_PATTERN = re.compile(
    rb"^transfer-encoding:[^\n]*chunked", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE_PATTERN = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]+)[ \t]*(?:;[^\n]*)?\r?\n")
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="


class MalformedRecord(ValueError):
    """Raised when the next record in a stream is invalid or truncated."""


class Record(NamedTuple):
    """A WARC record: raw header, header fields keyed by lower-case name, and content block."""

    header: bytes
    fields: dict[str, str]
    block: bytes

    def __bytes__(self) -> bytes:
        return self.header + self.block + _DOUBLE_CRLF

    def field(self, name: str) -> str | None:
        """Return the value of a header field, or None if it is missing."""
        return self.fields.get(name.lower())

    def payload(self) -> bytes:
        """Return the HTTP body with any chunked encoding removed, or the whole block if not HTTP.

        Accepts the bare LF line endings that some servers send. If the HTTP headers are
        unterminated, the body is empty.
        """
        if (
            not (self.field("Content-Type") or "")
            .lower()
            .startswith("application/http")
        ):
            return self.block
        headers, body, *_ = *_HTTP_HEADER_END_PATTERN.split(self.block, maxsplit=1), b""
        return (
            _decode_chunked_body(body)
            if _CHUNKED_ENCODING_PATTERN.search(headers)
            else body
        )


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked body, or return it as is if invalid, since crawlers often pre-decode it."""
    chunks, offset = [], 0
    while offset < len(body) and (
        size_match := _CHUNK_SIZE_PATTERN.match(body, offset)
    ):
        offset = size_match.end() + int(size_match[1], 16)
        if offset == size_match.end():
            return b"".join(chunks)
        chunks.append(body[size_match.end() : offset])
    return body


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}')}>"


def build_page_record(
    page_id: int | None,
    url: str | None,
    date: str,
    payload: bytes,
    digest: str,
    revisits: int | None,
) -> bytes:
    """Serialise a page as a response record, or as a payload-free revisit of page `revisits`."""
    block = (
        _HTTP_HEADER_TEMPLATE % len(payload)
        + _DOUBLE_CRLF
        + (payload if revisits is None else b"")
    )
    fields = {
        "WARC-Type": "response" if revisits is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", _URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if page_id is not None:
        fields[PAGE_ID_HEADER] = str(page_id)
    if revisits is not None:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(revisits, digest),
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + _DOUBLE_CRLF + block + _DOUBLE_CRLF


def _read_header(stream: BinaryIO, version_line: bytes) -> tuple[bytes, dict[str, str]]:
    header = bytearray(version_line)
    fields = {}
    name = None
    while True:
        line = stream.readline(_MAX_HEADER_BYTES - len(header))
        if not line.endswith(b"\n"):
            raise MalformedRecord("a header does not end")
        header += line
        text = line.decode(errors="replace")
        if not text.strip("\r\n"):
            return bytes(header), fields
        if text[0] in " \t" and name:
            fields[name] = f"{fields[name]} {text.strip()}".strip()
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from a decompressed stream, using Content-Length to find their boundaries."""
    while line := stream.readline(_MAX_HEADER_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise MalformedRecord(f"a record begins with {line[:20]!r}")
        header, fields = _read_header(stream, line)
        length = fields.get("content-length", "")
        if not length.isdecimal():
            raise MalformedRecord("a record states no length")
        yield Record(header, fields, _read_block(stream, int(length)))


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read a block in chunks so a corrupt length cannot allocate more than the stream holds."""
    chunks = []
    while length:
        chunks.append(stream.read(min(length, 2**24)))
        if not chunks[-1]:
            raise MalformedRecord("a block is cut off")
        length -= len(chunks[-1])
    return b"".join(chunks)
