"""Serialize and parse records in the Web ARChive format (ISO 28500, WARC/1.1)."""

import base64
import gzip
import hashlib
import io
import re
import string
from collections.abc import Iterator
from urllib.parse import quote

PAGE_ID_FIELD = "Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")


def compute_digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _percent_encode_url(url: str | None) -> str:
    """Percent-encode spaces, line breaks and non-ASCII characters so the URL is safe in a header."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def format_record(
    record_id: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    date: str,
    original: dict | None,
) -> bytes:
    """Serialize a response record, or a revisit record if ``original`` (``record_id`` and ``url``) is given."""
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_header.encode() + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": _percent_encode_url(url),
        PAGE_ID_FIELD: page_id,
        "WARC-Payload-Digest": f"sha1:{compute_digest(payload)}",
        "WARC-Block-Digest": f"sha1:{compute_digest(block)}",
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": _percent_encode_url(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Truncated": "length",
        }
    fields |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    warc_header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{warc_header}\r\n".encode() + block + b"\r\n\r\n"


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its payload. The archive may be gzipped.

    Records are delimited by their ``Content-Length``, so a payload may safely look like a record.
    """
    stream = io.BytesIO(archive)
    if archive.startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    for line in stream:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"A record should start here, but there is {line[:40]!r}")
        fields, name = {}, ""
        while header_line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if header_line[0] in " \t" and name:
                fields[name] += " " + header_line.strip()
            else:
                name, _, value = header_line.partition(":")
                name = name.lower()
                fields[name] = value.strip()
        length = int(fields.get("content-length", -1))
        block = stream.read(max(length, 0))
        if len(block) != length:
            raise ValueError(f"The record {fields.get('warc-record-id')} is cut short")
        if fields.get("content-type", "").startswith("application/http"):
            separator = _BLANK_LINE.search(block)
            block = block[separator.end() :] if separator else b""
        yield fields, block
