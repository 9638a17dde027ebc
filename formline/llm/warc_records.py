"""Serialize and parse WARC 1.1 (ISO 28500) records."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# WARC requires a target URI and a date. These defaults apply when either is missing.
DEFAULT_URL = "about:blank"
DEFAULT_DATE = "1970-01-01T00:00:00Z"
# An extension field, which other readers ignore.
PAGE_ID_FIELD = "WARC-Page-ID"

_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")


class Capture(NamedTuple):
    page_id: int | None
    url: str | None
    date: str | None


def compute_warc_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def warc_digest_to_hex(digest: str) -> str:
    return base64.b32decode(digest.removeprefix("sha1:")).hex()


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, key_parts))).urn}>"


def _target_uri(capture: Capture) -> str:
    return _UNSAFE_IN_URL.sub(
        lambda match: f"%{ord(match[0]):02X}", capture.url or DEFAULT_URL
    )


def _serialize_record(fields: dict[str, object], block: bytes) -> bytes:
    fields = {
        **fields,
        "WARC-Block-Digest": compute_warc_digest(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return b"".join(
        ["\r\n".join([VERSION, *lines]).encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def build_warcinfo_record(name: str, date: str | None) -> bytes:
    """Build the ``warcinfo`` record written at the start of each file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(name),
        "WARC-Date": date or DEFAULT_DATE,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: formline\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    capture: Capture, payload: bytes, original: Capture | None = None
) -> bytes:
    """Build a ``response`` record, or a ``revisit`` record if ``original`` is given.

    Record ids are derived from the capture and payload, so a revisit can reference its response
    without a lookup.
    """
    digest = compute_warc_digest(payload)
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": _record_id(*capture, digest),
        "WARC-Date": capture.date or DEFAULT_DATE,
        "WARC-Target-URI": _target_uri(capture),
        PAGE_ID_FIELD: capture.page_id,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if original is None:
        return _serialize_record(fields, http_headers + payload)
    fields |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(*original, digest),
        "WARC-Refers-To-Target-URI": _target_uri(original),
        "WARC-Refers-To-Date": original.date or DEFAULT_DATE,
    }
    return _serialize_record(fields, http_headers)


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Yield each record's header fields, keyed by lowercase name, and payload (responses only).

    Raises ``ValueError`` if a record is truncated or fails digest verification.
    """
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"A record starts with {version[:40]!r}")
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.partition(b":")
            fields[name.lower().decode()] = value.strip().decode()
        block = stream.read(int(fields.get("content-length", 0)))
        digests = {"warc-block-digest": compute_warc_digest(block)}
        payload = None
        if fields.get("warc-type") == "response":
            payload = block.partition(_BLANK_LINE)[2]
            digests["warc-payload-digest"] = compute_warc_digest(payload)
        if stream.read(4) != _BLANK_LINE or not digests.items() <= fields.items():
            raise ValueError(f"The record {fields.get('warc-record-id')} is damaged")
        yield fields, payload
