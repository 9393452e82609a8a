"""Derived web archive records, from responses made up for the tests."""

from __future__ import annotations

import gzip
import zlib

import pytest

from starforge.llm.warc import derive, derive_records, page_text

HTML = "<html><head><title>T</title></head><body><script>x<1</script><p>One &amp; <b>two</b></p><!-- no --><div>Übung<br>three</div></body></html>"


def response(body: bytes, *headers: str, kind: str = "response") -> bytes:
    http = "\r\n".join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", *headers]).encode() + b"\r\n\r\n" + body
    head = f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: http://example.org/\r\nWARC-Payload-Digest: sha1:ABC\r\nContent-Length: {len(http)}\r\n\r\n"
    return head.encode() + http + b"\r\n\r\n"


def test_page_text():
    assert page_text(HTML) == "One & two\nÜbung\nthree"


def test_records_refer_to_their_source():
    metadata, conversion = derive(response(HTML.encode(), "X-Server: a"))
    assert metadata[2:5] == conversion[2:5] == ("<urn:uuid:1>", "http://example.org/", "sha1:ABC")
    assert b"http-header-X-Server: a\r\n" in metadata[7] and b"WARC-Refers-To: <urn:uuid:1>\r\n" in conversion[7]
    head, body = conversion[7].split(b"\r\n\r\n", 1)
    size = int(dict(line.split(": ") for line in head.decode().splitlines()[1:])["Content-Length"])
    assert body[:size].decode() == conversion[6] == page_text(HTML) and body[size:] == b"\r\n\r\n"


def test_repeated_header_fields_are_all_kept():
    metadata = derive(response(HTML.encode(), "Set-Cookie: a=1", "Via: x", "Set-Cookie: b=2", "set-cookie: c=3"))[0][7]
    fields = [line for line in metadata.decode().split("\r\n") if line.lower().startswith(("http-header-set-cookie", "http-header-via"))]
    assert fields == ["http-header-Set-Cookie: a=1", "http-header-Via: x", "http-header-Set-Cookie: b=2", "http-header-set-cookie: c=3"]


def test_encoded_bodies_give_the_same_text():
    packed, data = gzip.compress(HTML.encode()), HTML.encode()
    chunks = b"%x\r\n%s\r\n%x;a=b\r\n%s\r\n0\r\n\r\n" % (20, data[:20], len(data) - 20, data[20:])
    for record in (response(packed, "Content-Encoding: gzip"), response(chunks, "Transfer-Encoding: chunked")):
        assert derive(record)[1][6] == page_text(HTML)


def test_table_with_invalid_records(spark):
    rows = [(1, response(HTML.encode())), (1, response(HTML.encode())), (None, None), (2, b""), (3, b"WARC/1.1\r\n"), (4, response(b"x", kind="request")),
            (5, b"WARC/1.1\r\nWARC-Type: response\r\n\r\nno id"), (6, response(b""))]
    result = derive_records(spark.createDataFrame([(*r, "x") for r in rows], "page_id long, record binary, text string"), "page_id").collect()
    kinds = sorted(((r.page_id, r.warc_type) for r in result), key=str)
    good = [(i, kind) for i in (1, 1, 6) for kind in ("metadata", "conversion")]
    assert kinds == sorted(good + [(i, "invalid") for i in (None, 2, 3, 4, 5)], key=str)


@pytest.mark.parametrize("body, header", [
    (HTML.encode(), "Transfer-Encoding: chunked"),  # stored without its chunks
    (HTML.encode(), "Content-Encoding: gzip"),  # stored unpacked
    (zlib.compress(HTML.encode()), "Content-Encoding: deflate"),
    (zlib.compress(HTML.encode())[2:-4], "Content-Encoding: deflate"),  # without the wrapper
    (gzip.compress(HTML[:50].encode()) + gzip.compress(HTML[50:].encode()), "content-encoding: GZIP"),
])
def test_bodies_as_archives_store_them(body, header):
    metadata, conversion = derive(response(body, header))
    assert metadata[0] == "metadata" and conversion[6] == page_text(HTML)


def test_field_names_in_any_case():
    record = response(HTML.encode())
    for name in (b"WARC-Type", b"WARC-Record-ID", b"WARC-Target-URI", b"Content-Length"):
        record = record.replace(name, name.lower())
    assert derive(record) == derive(response(HTML.encode()))


def test_other_payloads_give_only_metadata():
    image = response(b"\x89PNG\r\n\x1a\n\0\0").replace(b"Content-Type: text/html; charset=utf-8", b"Content-Type: image/png" + b" " * 15)
    packed = response(b"\x0b\x02\x80", "Content-Encoding: br")
    broken = response(gzip.compress(HTML.encode())[:12] + b"\xff" * 9, "Content-Encoding: gzip")
    for record in (image, packed, broken):
        (row,) = derive(record)
        assert row[0] == "metadata" and row[2] == "<urn:uuid:1>" and b"http-status: HTTP/1.1 200 OK" in row[7]


def test_invalid_records_keep_their_id():
    assert derive(response(b"x", kind="request")) == [("invalid", None, "<urn:uuid:1>", "http://example.org/", None, None, None, None)]


def test_page_table_gives_both_records_of_every_page(spark, sf_dir):
    """Digests and texts of all records against the pages, in plain loops."""
    pages = {r.page_id: r.html or "" for r in spark.read.parquet(f"{sf_dir}/pages.parquet").collect()}
    made = spark.createDataFrame([(i, response(html.encode())) for i, html in pages.items()], "page_id long, record binary")
    rows = derive_records(made, "page_id").collect()
    assert sorted((r.page_id, r.warc_type) for r in rows) == sorted((i, kind) for i in pages for kind in ("metadata", "conversion"))
    assert all(r.text == page_text(pages[r.page_id]) for r in rows if r.warc_type == "conversion")
