"""Serialize and parse WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from io import BytesIO
from typing import BinaryIO, NamedTuple

_VERSION = b"WARC/1.1\r\n"
_PAGE_URN = "<urn:lodeworks:page:"
_NO_URL = "about:blank"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7F]")
_GZIP_FRAMING = 16 + zlib.MAX_WBITS


class Record(NamedTuple):
    """A parsed page record. A revisit has no ``payload``, but includes the payload's size and SHA-1."""

    page_id: int | None
    url: str | None
    record_type: str
    refers_to: int | None
    payload: bytes | None
    payload_bytes: int
    payload_digest: str


def build_info_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<urn:lodeworks:file:{file_name}>",
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: lodeworks\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
    date: str,
) -> bytes:
    """Build a ``response``, or a ``revisit`` of the ``page_id, url`` in ``original``. All headers are synthesized."""
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _format_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(url),
        "WARC-Payload-Digest": _digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return _build_gzip_member(headers, http_head.encode() + payload)
    revisit_headers = {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _format_record_id(original["page_id"]),
        "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return _build_gzip_member(headers | revisit_headers, http_head.encode())


def read_records(members: bytes) -> Iterator[Record]:
    """Yield the page records from complete gzip members. Raises ``ValueError`` on a length or digest mismatch."""
    with gzip.GzipFile(fileobj=BytesIO(members)) as stream:
        while version := stream.readline():
            if version != _VERSION:
                raise ValueError(f"a WARC record cannot start with {version[:40]!r}")
            headers = _read_headers(stream)
            block = stream.read(int(headers["Content-Length"]))
            if (
                stream.read(4) != b"\r\n\r\n"
                or _digest(block) != headers["WARC-Block-Digest"]
            ):
                raise ValueError(f"the record {headers['WARC-Record-ID']} is damaged")
            if headers["WARC-Type"] != "warcinfo":
                yield _parse_page_record(headers, BytesIO(block))


def _parse_page_record(headers: dict[str, str], block: BinaryIO) -> Record:
    block.readline()
    http_headers = _read_headers(block)
    url = headers["WARC-Target-URI"]
    is_revisit = headers["WARC-Type"] == "revisit"
    return Record(
        page_id=_parse_page_id(headers["WARC-Record-ID"]),
        url=None if url == _NO_URL else url,
        record_type=headers["WARC-Type"],
        refers_to=_parse_page_id(headers["WARC-Refers-To"]) if is_revisit else None,
        payload=None if is_revisit else block.read(),
        payload_bytes=int(http_headers["Content-Length"]),
        payload_digest=base64.b32decode(
            headers["WARC-Payload-Digest"].removeprefix("sha1:")
        ).hex(),
    )


def _build_gzip_member(headers: dict[str, str], block: bytes) -> bytes:
    """Serialize and gzip a record. zlib's gzip header has no timestamp, so the output is deterministic."""
    all_headers = headers | {
        "WARC-Block-Digest": _digest(block),
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in all_headers.items())
    compressor = zlib.compressobj(wbits=_GZIP_FRAMING)
    return (
        compressor.compress(
            b"".join([_VERSION, head.encode(), b"\r\n", block, b"\r\n\r\n"])
        )
        + compressor.flush()
    )


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(": ")
        headers[name] = value
    return headers


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _encode_target_uri(url: str | None) -> str:
    return _UNSAFE_IN_HEADER.sub(lambda match: f"%{ord(match[0]):02X}", url or _NO_URL)


def _format_record_id(page_id: int | None) -> str:
    return f"{_PAGE_URN}{'' if page_id is None else page_id}>"


def _parse_page_id(record_id: str) -> int | None:
    raw_id = record_id.removeprefix(_PAGE_URN).removesuffix(">")
    return int(raw_id) if raw_id else None
