"""Build and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import gzip
import hashlib
import uuid
from dataclasses import dataclass
from urllib.parse import quote

# Identifiers defined by the WARC standard.
_VERSION = "WARC/1.1"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_BLANK_LINE = b"\r\n\r\n"
_GZIP_LEVEL = 4


@dataclass(frozen=True, slots=True)
class Page:
    """The target page of a record. Page IDs are stored in the ``*Page-ID`` extension fields."""

    page_id: int | None
    uri: str


def target_uri(page_id: int | None, url: str | None) -> str:
    """Percent-encode ``url`` for use in a header, or return a URN if it is null or empty."""
    return quote(url, safe=_URI_PUNCTUATION) if url else f"urn:x-page:{page_id}"


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest of ``payload`` in uppercase Base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of each archive."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        fields, b"software: tallyhouse\r\nformat: WARC File Format 1.1\r\n"
    )


def build_capture_record(
    page: Page, date: str, payload: bytes, original: Page | None
) -> bytes:
    """Build a response record, or a revisit without the payload if it duplicates ``original``."""
    digest = payload_digest(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page.page_id, page.uri, date, digest),
        "WARC-Date": date,
        "WARC-Target-URI": page.uri,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(original.page_id, original.uri, date, digest),
            "WARC-Refers-To-Target-URI": original.uri,
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    return _build_gzip_member(
        fields,
        _encode_headers("HTTP/1.1 200 OK", http_headers)
        + (b"" if original else payload),
    )


def parse_capture(gzip_member: bytes) -> dict:
    """Parse a response or revisit record, validating its length and, for responses, its digest."""
    fields, body = _parse_message(gzip.decompress(gzip_member))
    length = int(fields["Content-Length"])
    if body[length:] != _BLANK_LINE:
        raise ValueError(
            f"Record {fields['WARC-Record-ID']} has another length than it states."
        )
    http_headers, payload = _parse_message(body[:length])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and payload_digest(payload) != digest:
        raise ValueError(
            f"Record {fields['WARC-Record-ID']} has another digest than it states."
        )
    page_id, refers_to = (fields.get(name) for name in ("Page-ID", "Refers-To-Page-ID"))
    return {
        "page_id": page_id and int(page_id),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["Content-Length"])
        ),
        "payload_digest": digest,
        "refers_to": refers_to and int(refers_to),
        "refers_to_url": fields.get("WARC-Refers-To-Target-URI"),
        "payload": payload if is_response else None,
    }


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, key_parts))).urn}>"


def _encode_headers(start_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _build_gzip_member(fields: dict, block: bytes) -> bytes:
    record = (
        _encode_headers(_VERSION, fields | {"Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )
    return gzip.compress(record, _GZIP_LEVEL, mtime=0)
