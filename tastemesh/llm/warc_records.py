"""Serialize and parse individual WARC 1.1 records, and format their CDXJ index lines."""

import gzip
import json
import re
import uuid
import zlib
from datetime import datetime
from string import punctuation
from typing import NamedTuple
from urllib.parse import quote

from tastemesh.llm.zip_directory import ArchiveError

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


class Capture(NamedTuple):
    """A page to archive. If ``original`` is set, it is written as a revisit of that page id."""

    page_id: int
    url: str | None
    payload: bytes
    digest: str
    original: int | None

    @property
    def target(self) -> str:
        """The target URI, percent-encoded for safe use in headers and index lines."""
        return (
            quote(self.url, safe=punctuation)
            if self.url
            else f"urn:page:{self.page_id}"
        )


class Record(NamedTuple):
    """A parsed WARC record. ``page_id`` is null for archives written by other tools."""

    record_id: str
    record_type: str
    url: str | None
    page_id: int | None
    original_id: str | None
    payload: bytes | None


def format_record(capture: Capture, captured_at: datetime) -> bytes:
    """Serialize a response or revisit record as its own gzip member, to allow random access."""
    block = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": len(capture.payload),
        },
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_id(capture.page_id, capture.digest),
        "WARC-Date": f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": capture.target,
        "WARC-Payload-Digest": f"sha256:{capture.digest}",
        "Page-ID": capture.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if capture.original is None:
        block += capture.payload
    else:
        fields["WARC-Type"] = "revisit"
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = _make_record_id(capture.original, capture.digest)
    record = (
        _format_header("WARC/1.1", fields | {"Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )
    return gzip.compress(record, compresslevel=3, mtime=0)


def parse_record(data: bytes) -> Record:
    """Parse one gzipped or uncompressed record. The payload keeps its transfer encoding."""
    try:
        content = gzip.decompress(data) if data.startswith(_GZIP_MAGIC) else data
    except (OSError, EOFError, zlib.error) as error:
        raise ArchiveError(f"a record is damaged: {error}") from error
    header, _, body = content.partition(_BLANK_LINE)
    version, *lines = re.split(r"\r\n(?![ \t])", header.decode(errors="replace"))
    fields = {
        name.lower(): value.strip()
        for name, _, value in (x.partition(":") for x in lines)
    }
    content_length = int(fields.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= content_length <= len(body):
        raise ArchiveError("an index entry does not point to a whole WARC record")
    payload = body[:content_length]
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(_BLANK_LINE)[2]
    return Record(
        fields["warc-record-id"],
        fields["warc-type"],
        fields.get("warc-target-uri"),
        int(fields["page-id"]) if "page-id" in fields else None,
        fields.get("warc-refers-to"),
        None if fields["warc-type"] == "revisit" else payload,
    )


def format_index_line(
    capture: Capture, captured_at: datetime, **location: int | str
) -> str:
    """Format a CDXJ line: SURT-style URL key (host reversed), timestamp and record location."""
    host, _, path = capture.target.lower().split("://", 1)[-1].partition("/")
    url_key = f"{','.join(reversed(host.split('.')))})/{path}"
    entry = {"url": capture.target, "digest": f"sha256:{capture.digest}", **location}
    return f"{url_key} {captured_at:%Y%m%d%H%M%S} {json.dumps(entry)}\n"


def _make_record_id(page_id: int, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'urn:page:{page_id}:{digest}').urn}>"


def _format_header(start_line: str, fields: dict) -> bytes:
    lines = [start_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE
