"""Serialization and parsing of WARC 1.1 (ISO 28500) response and revisit records."""

import base64
import hashlib
import string
import uuid
from typing import NamedTuple
from urllib.parse import quote

from loanflow.errors import ReconciliationError

# Constants defined by the WARC standard.
_WARC_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEADER_TERMINATOR = b"\r\n\r\n"


class WarcRecord(NamedTuple):
    """An archived page. Revisit records omit the payload but keep its size and digest."""

    record_id: str
    page_id: int | None
    url: str
    record_type: str
    payload_bytes: int
    payload_digest: str
    refers_to: int | None
    response_id: str
    payload: bytes | None


def serialize_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
    date: str,
) -> tuple[str, bytes]:
    """Return a page's record ID and bytes: a revisit if ``refers_to`` is set, else a response."""
    content_hash = hashlib.sha256(payload).hexdigest()
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_header = _serialize_header("HTTP/1.1 200 OK", http_fields)
    block = http_header + payload if refers_to is None else http_header
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _make_record_id(page_id, content_hash),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{_payload_digest(payload)}",
        "Page-ID": page_id,
    }
    if refers_to is not None:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _make_record_id(refers_to, content_hash)
        fields["Refers-To-Page-ID"] = refers_to
    fields["Content-Type"] = "application/http; msgtype=response"
    fields["Content-Length"] = len(block)
    return (
        fields["WARC-Record-ID"],
        _serialize_header(_WARC_VERSION, fields) + block + _HEADER_TERMINATOR,
    )


def parse_record(content: bytes, offset: int) -> tuple[WarcRecord, int]:
    """Return the record at ``offset`` and its end offset, validating its length and digest."""
    version, fields, block_start = _parse_header(content, offset)
    block_end = block_start + int(fields["Content-Length"])
    if version != _WARC_VERSION or not content.startswith(
        _HEADER_TERMINATOR, block_end
    ):
        raise ReconciliationError(f"there is no whole WARC record at offset {offset}")
    _, http_fields, payload_start = _parse_header(content, block_start)
    record_id = fields["WARC-Record-ID"]
    is_response = fields["WARC-Type"] == "response"
    record = WarcRecord(
        record_id,
        _parse_optional_int(fields.get("Page-ID")),
        fields["WARC-Target-URI"],
        fields["WARC-Type"],
        int(http_fields["Content-Length"]),
        fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        _parse_optional_int(fields.get("Refers-To-Page-ID")),
        fields.get("WARC-Refers-To", record_id),
        content[payload_start:block_end] if is_response else None,
    )
    expected = record.payload_bytes, record.payload_digest
    if (
        is_response
        and (len(record.payload), _payload_digest(record.payload)) != expected
    ):
        raise ReconciliationError(
            f"the payload of {record_id} does not match its digest"
        )
    return record, block_end + len(_HEADER_TERMINATOR)


def _make_record_id(page_id: int | None, content_hash: str) -> str:
    """Build an ID that is stable across retries and lets a revisit derive its response's ID."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{content_hash}').urn}>"


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _serialize_header(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _HEADER_TERMINATOR


def _parse_header(content: bytes, offset: int) -> tuple[str, dict[str, str], int]:
    end = content.index(_HEADER_TERMINATOR, offset)
    first_line, *lines = content[offset:end].decode().split("\r\n")
    return (
        first_line,
        dict(line.split(": ", 1) for line in lines),
        end + len(_HEADER_TERMINATOR),
    )


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
