import gzip
import zlib
from pathlib import Path

import pyarrow as pa

from feedloom.llm.warc import derivatives, derive, digest, parse_record, plain_text, write_warc

PAGE = "<html><head><title>A &amp; B</title><script>x('</p>')</script></head><body><p>One <b>two</b>&nbsp;é</p><!-- no --><div>1 < 2</div></body></html>"


def response(body=PAGE.encode(), headers="Content-Type: text/html; charset=utf-8", kind="response"):
    block = f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + body
    head = (
        f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: http://a.example/x\r\n"
        f"WARC-Date: 2025-01-06T00:00:00Z\r\nWARC-Payload-Digest: {digest(body)}\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return head.encode() + block + b"\r\n\r\n"


def test_text_keeps_what_a_reader_sees():
    assert plain_text(PAGE) == "One two é\n1 < 2"
    assert plain_text("") == ""


def test_repeated_headers_are_all_kept():
    meta, _ = derive(response(headers="Via: one\r\nSet-Cookie: a=1\r\nset-cookie: b=2\r\nVia: two"))
    lines = bytes(meta["record"]).decode().split("\r\n")
    assert [x for x in lines if x.startswith(("http-via", "http-set-cookie"))] == [
        "http-via: one", "http-set-cookie: a=1", "http-set-cookie: b=2", "http-via: two"
    ]


def test_every_content_encoding_is_decoded_or_reported():
    page = PAGE.encode()
    packed = {name: pa.compress(page, codec, asbytes=True) for name, codec in (("br", "brotli"), ("zstd", "zstd"))}
    packed |= {"deflate": zlib.compress(page), "Deflate": zlib.compress(page, wbits=-15), "identity": page}
    packed |= {"x-gzip": gzip.compress(page[:50]) + gzip.compress(page[50:]), "gzip, br": pa.compress(gzip.compress(page), "brotli", asbytes=True)}
    for name, body in packed.items():
        _, text = derive(response(body, f"Content-Encoding: {name}"))
        assert parse_record(bytes(text["record"]))[1].decode() == "One two é\n1 < 2", name
    for name in ("compress", "br", "zstd", "gzip"):
        meta, row = derive(response(page, f"Content-Encoding: {name}"))
        assert f"http-content-encoding: {name}\r\n" in bytes(meta["record"]).decode()
        assert row["error"] and row["record"] is None, name
    _, text = derive(response(gzip.compress(page)[:-20], "Content-Encoding: gzip"))
    assert text["error"] and b"One" in text["record"]


def test_the_source_digest_is_that_of_the_body_as_sent():
    packed = gzip.compress(PAGE.encode())
    record = response(packed, "Content-Encoding: gzip")
    line = f"WARC-Payload-Digest: {digest(packed)}\r\n".encode()
    assert line in record
    for some in (record, record.replace(line, b"")):
        assert {r["source_digest"] for r in derive(some)} == {digest(packed)}


def test_no_records(spark):
    assert derivatives(spark.createDataFrame([], "record binary, x int")).count() == 0


def test_derivatives_refer_to_their_response(spark, tmp_path):
    chunked = b"5\r\n" + PAGE.encode()[:5] + b"\r\n" + f"{len(PAGE.encode()) - 5:x}".encode() + b"\r\n" + PAGE.encode()[5:] + b"\r\n0\r\n\r\n"
    rows = [response(), response(gzip.compress(PAGE.encode()), "Content-Encoding: gzip"), response(chunked, "Transfer-Encoding: chunked")]
    rows += [None, b"", b"junk", response()[:150], response(kind="request"), response(b""), response(b"\xff\xfe", "Content-Type: text/html; charset=nope")]
    made = derivatives(spark.createDataFrame([(i, r, "x") for i, r in enumerate(rows)], "page_id int, record binary, error string"))
    got = made.collect()
    for page in (0, 1, 2):
        meta, text = [r for r in got if r.row.page_id == page]
        for r, kind in ((meta, "metadata"), (text, "conversion")):
            fields, block = parse_record(bytes(r.record))
            assert (r.warc_type, fields["warc-type"], fields["warc-refers-to"]) == (kind, kind, "<urn:uuid:1>")
            assert fields["warc-target-uri"] == "http://a.example/x" and fields["warc-date"] == "2025-01-06T00:00:00Z"
            assert fields["warc-block-digest"] == digest(block) == r.block_digest
        assert block.decode() == "One two é\n1 < 2"
        assert f"source-payload-digest: {meta.source_digest}\r\n" in bytes(meta.record).decode()
        assert "title: A & B\r\n" in bytes(meta.record).decode()
    assert [len([r for r in got if r.row.page_id == i]) for i in range(3, 10)] == [1, 1, 1, 1, 1, 2, 2]
    assert all(r.error for r in got if 3 <= r.row.page_id <= 7)
    write_warc(made.coalesce(1), str(tmp_path / "out"))
    (file,) = Path(tmp_path / "out").glob("*.gz")
    assert gzip.decompress(file.read_bytes()) == b"".join(bytes(r.record) for r in got if r.record)
