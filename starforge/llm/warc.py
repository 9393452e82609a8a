"""Metadata and plain-text records derived from archived web responses.

Each WARC response record gives new records that refer to it: a ``metadata``
record with the facts of the response and, if the payload is text, a
``conversion`` record with it as plain text.
"""

from __future__ import annotations

import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from html import unescape
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame

from starforge.llm.batches import column, slices

FIELDS = ["warc_type", "record_id", "refers_to", "target_uri", "payload_digest", "block_digest", "text", "record"]
_HIDDEN = re.compile(r"<!--.*?-->|<(script|style|template|noscript|head)\b.*?</\1\s*>", re.S | re.I)
_BREAK = re.compile(r"<(?:/?(?:p|div|h[1-6]|li|ul|ol|tr|table|article|section|nav|header|footer|blockquote|pre)|br)\b[^>]*>", re.I)
_TAG = re.compile(r"</?[a-zA-Z!?][^>]*>")
_TEXT_TYPE = re.compile(r"text/.+|application/(?:.+\+)?(?:xml|json)|application/(?:x-)?javascript")
_CHUNK_SIZE = re.compile(rb"[0-9a-fA-F]+[ \t]*(?:;.*)?")
_CHARSET = re.compile(r"charset=[\"']?([\w.:-]+)", re.I)


def _headers(head: bytes) -> list[tuple[str, str]]:
    """Names, as written, and values of all header fields in their order; a folded line continues the one before."""
    lines = re.sub(r"\r?\n[ \t]+", " ", head.decode("utf-8", "replace")).splitlines()
    return [(name.strip(), value.strip()) for name, colon, value in (line.partition(":") for line in lines) if colon]


def _split(data: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """First line, header fields and body."""
    head, _, body = data.partition(b"\r\n\r\n")
    first, _, rest = head.partition(b"\r\n")
    return first.decode("latin-1"), _headers(rest), body


def _digest(data: bytes) -> str:
    return "sha1:" + b32encode(sha1(data).digest()).decode()


def page_text(html: str) -> str:
    """The visible text of a page, one line for each block with text."""
    text = unescape(_TAG.sub("", _BREAK.sub("\n", _HIDDEN.sub(" ", html))))
    return "\n".join(line for raw in text.split("\n") if (line := " ".join(raw.split())))


def _unchunked(body: bytes) -> bytes:
    """The joined chunks of a body, or the body itself if it does not consist of chunks."""
    parts, rest = [], body
    while rest:
        size, _, rest = rest.partition(b"\r\n")
        if not _CHUNK_SIZE.fullmatch(size):
            return body
        length = int(size.split(b";")[0], 16)
        if not length:
            break
        parts.append(rest[:length])
        rest = rest[length + 2 :]
    return b"".join(parts)


def _unpacked(body: bytes, encoding: str) -> bytes | None:
    """The body without a content encoding, as far as it goes; None if it can't be read."""
    if encoding in ("", "identity"):
        return body
    if encoding in ("gzip", "x-gzip"):
        if body[:2] != b"\x1f\x8b":
            return body  # archives often keep the header of a body that they store unpacked
        wrappers = [31]
    elif encoding == "deflate":
        wrappers = [15, -15]
    else:
        return None
    for wrapper in wrappers:
        out, rest = [], body
        try:
            while rest:
                member = zlib.decompressobj(wrapper)
                out.append(member.decompress(rest))
                rest = member.unused_data if wrapper == 31 else b""
            return b"".join(out)
        except zlib.error:
            if any(out):
                return b"".join(out)
    return None


def _payload_text(headers: dict[str, str], body: bytes) -> str | None:
    """A text payload as plain text; None for images and other data."""
    kind = headers.get("content-type", "").split(";")[0].strip().lower()
    if not (_TEXT_TYPE.fullmatch(kind) if kind else b"\0" not in body[:1024]):
        return None
    charset = _CHARSET.search(headers.get("content-type", "")) or _CHARSET.search(body[:1024].decode("latin-1"))
    try:
        text = body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        text = body.decode("utf-8", "replace")
    return page_text(text) if not kind or "html" in kind or "xml" in kind else text


def _record(kind: str, source: dict[str, str], content_type: str, block: bytes, digest: str) -> tuple[str, str, bytes]:
    """Id, block digest and bytes of a record that refers to ``source``, given by names in lower case."""
    refers_to, block_digest = source["warc-record-id"], _digest(block)
    record_id = f"<urn:uuid:{uuid5(NAMESPACE_URL, kind + refers_to)}>"
    fields = {
        "WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Date": source.get("warc-date", ""), "WARC-Refers-To": refers_to,
        "WARC-Target-URI": source.get("warc-target-uri", ""), "WARC-Block-Digest": block_digest, "WARC-Source-Payload-Digest": digest,
        "Content-Type": content_type, "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return record_id, block_digest, f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def derive(response: bytes | None) -> list[tuple]:
    """The values of ``FIELDS`` for the records made from one response.

    Every response record with an id gives a metadata record, also if its
    payload can't be decoded, and one whose payload is text a conversion record.
    Anything else gives one row of type ``invalid`` with the record's own id, if it
    has one, in ``refers_to``.
    """
    version, fields, block = _split(response or b"")
    source = {name.lower(): value for name, value in fields}
    refers_to, uri = source.get("warc-record-id"), source.get("warc-target-uri")
    if not version.startswith("WARC/") or source.get("warc-type", "").lower() != "response" or not refers_to:
        return [("invalid", None, refers_to, uri, *[None] * 4)]
    length = source.get("content-length", "")
    block = block[: int(length)] if length.isdecimal() else block.removesuffix(b"\r\n\r\n")
    status, written, sent = _split(block)
    headers = {name.lower(): value for name, value in written}
    body: bytes | None = _unchunked(sent) if "chunked" in headers.get("transfer-encoding", "").lower() else sent
    for encoding in reversed(headers.get("content-encoding", "").lower().split(",")):
        body = None if body is None else _unpacked(body, encoding.strip())
    text = None if body is None else _payload_text(headers, body)
    digest = source.get("warc-payload-digest") or _digest(sent)

    facts = {"http-status": status, "payload-digest": digest}
    facts |= {} if body is None else {"payload-bytes": len(body)}
    facts |= {} if text is None else {"text-characters": len(text)}
    lines = [f"{k}: {v}" for k, v in facts.items()] + [f"http-header-{k}: {v}" for k, v in written]
    made = [("metadata", "application/warc-fields", "\r\n".join(lines) + "\r\n", None)]
    if text is not None:
        made.append(("conversion", "text/plain; charset=utf-8", text, text))
    rows = []
    for kind, content_type, content, shown in made:
        record_id, block_digest, record = _record(kind, source, content_type, content.encode("utf-8", "replace"), digest)
        rows.append((kind, record_id, refers_to, uri, digest, block_digest, shown, record))
    return rows


def derive_records(responses: DataFrame, id_col: str, record_col: str = "record") -> DataFrame:
    """Up to two rows for every response record: its metadata and, for text, its plain text.

    Returns the id column, ``warc_type``, ``record_id``, ``refers_to`` (the
    response's id), ``target_uri``, ``payload_digest`` (as the response states
    it, or computed), ``block_digest``, ``text`` (null in metadata) and
    ``record``, the whole new record. Record ids follow from the response's id,
    so a second run gives the same ones. A null or other record gives one row of
    type ``invalid``; see ``derive``.
    """
    names = [id_col, *FIELDS]
    kinds = [pa.string()] * 7 + [pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                made = [derive(r) for r in part.column(1).to_pylist()]
                owner = pa.array([i for i, rows in enumerate(made) for _ in rows], pa.int64())
                columns = zip(*(row for rows in made for row in rows))
                yield pa.RecordBatch.from_arrays([part.column(0).take(owner), *(pa.array(c, k) for c, k in zip(columns, kinds))], names)

    schema = f"`{id_col}` {responses.schema[id_col].dataType.simpleString()}, " + ", ".join(f"{f} string" for f in FIELDS[:-1]) + ", record binary"
    return responses.select(column(id_col), column(record_col)).mapInArrow(run, schema)
