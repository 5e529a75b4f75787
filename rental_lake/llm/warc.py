"""Encode and decode WARC 1.1 records of web pages, compressed individually for random access."""

import base64
import gzip
import hashlib
import re
import string
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_MAGIC = b"\x1f\x8b"
_URL_PATTERN = re.compile(
    r"[a-z]+://(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)(:\d+)?/?([^#]*)"
)


class Capture(NamedTuple):
    """Identifies a captured page, or the original page that a revisit record refers to."""

    page_id: int | None
    url: str | None

    @property
    def uri(self) -> str:
        """The URL, percent-encoded so that whitespace cannot terminate a header or index key."""
        return quote(self.url or "about:blank", safe=string.punctuation)

    def record_id(self, digest: str) -> str:
        return f"<{uuid5(NAMESPACE_URL, f'{self.uri} {self.page_id} {digest}').urn}>"


class WarcRecord(NamedTuple):
    """A parsed WARC record. Revisit records carry the payload size and digest, but no payload."""

    page_id: int | None
    url: str | None
    record_type: str
    refers_to: int | None
    payload_bytes: int | None
    payload_digest: str | None
    payload: bytes | None


def compute_labelled_digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def to_surt_key(uri: str) -> str:
    """Convert a URI to a SURT key, which sorts a domain's pages together in a CDXJ index."""
    if not (match := _URL_PATTERN.match(uri.lower())):
        return uri.lower()
    host, port, path_and_query = match.groups("")
    return f"{','.join(reversed(host.split('.')))}{port})/{path_and_query}"


def encode(
    page: Capture, payload: bytes, captured_at: str, original: Capture | None
) -> bytes:
    """Encode a response record, or a revisit if given an ``original`` with the same payload."""
    digest = compute_labelled_digest(payload)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page.record_id(digest),
        "WARC-Date": captured_at,
        "WARC-Target-URI": page.uri,
        "WARC-Payload-Digest": digest,
        "WARC-Block-Digest": compute_labelled_digest(block),
        "Page-ID": page.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id(digest),
            "WARC-Refers-To-Target-URI": original.uri,
            "WARC-Refers-To-Date": captured_at,
            "Refers-To-Page-ID": original.page_id,
        }
    return gzip.compress(
        _format_headers("WARC/1.1", headers) + block + b"\r\n\r\n", 4, mtime=0
    )


def decode(raw_record: bytes) -> WarcRecord:
    """Parse one gzipped or uncompressed WARC record. The payload is returned as it was sent."""
    content = (
        gzip.decompress(raw_record)
        if raw_record.startswith(_GZIP_MAGIC)
        else raw_record
    )
    headers, body = _parse_headers(content)
    size = _parse_int(headers.get("content-length"))
    if not content.startswith(b"WARC/") or size is None or size > len(body):
        raise ValueError("The bytes are not a whole WARC record.")
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        _parse_headers(body[:size]) if is_http else ({}, body[:size])
    )
    metadata = (
        _parse_int(headers.get("page-id")),
        headers.get("warc-target-uri"),
        headers["warc-type"],
    )
    if headers["warc-type"] != "revisit":
        return WarcRecord(
            *metadata, None, len(payload), hashlib.sha1(payload).hexdigest(), payload
        )
    original_id = _parse_int(headers.get("refers-to-page-id"))
    digest = _to_sha1_hex(headers.get("warc-payload-digest", ""))
    return WarcRecord(
        *metadata,
        original_id,
        _parse_int(http_headers.get("content-length")),
        digest,
        None,
    )


def _format_headers(first_line: str, headers: Mapping[str, object]) -> bytes:
    lines = (
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return f"{first_line}\r\n{''.join(lines)}\r\n".encode()


def _parse_headers(content: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = content.partition(b"\r\n\r\n")
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _parse_int(value: str | None) -> int | None:
    return int(value) if value and re.fullmatch(r"-?[0-9]+", value) else None


def _to_sha1_hex(labelled_digest: str) -> str | None:
    algorithm, _, value = labelled_digest.lower().partition(":")
    if algorithm != "sha1":
        return None
    return value if len(value) == 40 else base64.b32decode(value, casefold=True).hex()
