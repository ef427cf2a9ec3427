"""Derivatives of web archive (WARC 1.1) responses: linked metadata and plain-text conversion records."""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HIDDEN = re.compile(r"(?is)<!--.*?-->|<(script|style|noscript|template|head)\b.*?</\1\s*>")
_BREAK = re.compile(r"(?i)</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|article|section|nav|header|footer|title|blockquote|pre)\b[^>]*>")
_TAG = re.compile(r"<[a-zA-Z/!?][^>]*>")
_BLANK = re.compile(r"[^\S\n]+")

COLUMNS = (
    "warc_type string, record_id string, refers_to string, target_uri string, warc_date string, "
    "source_digest string, block_digest string, record binary, error string"
)


def digest(data: bytes) -> str:
    """A labelled WARC digest."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """The named fields (lower-case names) and the block of one WARC record; ValueError if it isn't one."""
    head, found, rest = record.partition(b"\r\n\r\n")
    lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")
    if not found or not lines[0].startswith("WARC/"):
        raise ValueError("not a WARC record")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
    size = int(fields.get("content-length", "-1"))
    if not 0 <= size <= len(rest):
        raise ValueError("the block is cut short")
    return fields, rest[:size]


def _values(headers: list[tuple[str, str]], name: str) -> list[str]:
    """The comma-separated values of all headers of a name, in lower case."""
    return [v for k, some in headers if k == name for part in some.split(",") if (v := part.strip().lower())]


def _decoded(body: bytes, coding: str) -> tuple[bytes, str | None]:
    """``body`` without one content coding, and what is wrong if it ends early; ValueError if it can't be decoded."""
    if coding == "identity" or not body:
        return body, None
    if coding in ("gzip", "x-gzip", "deflate"):
        # Servers send deflate with and without the zlib header; gzip may have several members.
        bare = coding == "deflate" and (body[0] & 15 != 8 or int.from_bytes(body[:2]) % 31)
        out = []
        while body:
            member = zlib.decompressobj(-15 if bare else 47)
            out.append(member.decompress(body) + member.flush())
            if not member.eof:
                return b"".join(out), f"the {coding} body is cut short"
            body = member.unused_data if member.unused_data[:2] == b"\x1f\x8b" else b""
        return b"".join(out), None
    if coding in ("br", "zstd"):
        try:
            with pa.CompressedInputStream(pa.BufferReader(body), {"br": "brotli"}.get(coding, coding)) as stream:
                return stream.read(), None
        except OSError as problem:
            raise ValueError(f"the {coding} body can't be decoded: {problem}") from problem
    raise ValueError(f"unknown content encoding {coding}")


def http_body(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers (lower-case names, repeated ones too) and body of an HTTP response, content codings left on."""
    head, _, body = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    headers = [(k.strip().lower(), v.strip()) for k, _, v in (line.partition(":") for line in lines)]
    if "chunked" in _values(headers, "transfer-encoding"):
        parts = []
        while body:
            size, _, body = body.partition(b"\r\n")
            n = int(size.split(b";")[0] or b"0", 16)
            if not n:
                break
            parts.append(body[:n])
            body = body[n + 2 :]
        body = b"".join(parts)
    return status, headers, body


def plain_text(page: str) -> str:
    """The visible text of an HTML page, a line for each block element."""
    page = _TAG.sub("", _BREAK.sub("\n", _HIDDEN.sub(" ", page)))
    lines = (_BLANK.sub(" ", line).strip() for line in html.unescape(page).split("\n"))
    return "\n".join(line for line in lines if line)


def _record(kind: str, source: dict[str, str], mime: str, block: bytes) -> dict:
    """One derived record. Its id follows from the source's id, so a rerun gives the same record."""
    refers, uri, date = (source.get(k, "") for k in ("warc-record-id", "warc-target-uri", "warc-date"))
    name = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{refers} {kind}')}>"
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": name,
        "WARC-Refers-To": refers,
        "WARC-Target-URI": uri,
        "WARC-Date": date,
        "WARC-Block-Digest": digest(block),
        "Content-Type": mime,
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v) + "\r\n"
    return {
        "warc_type": kind, "record_id": name, "refers_to": refers or None, "target_uri": uri or None, "warc_date": date or None,
        "source_digest": source.get("warc-payload-digest"), "block_digest": fields["WARC-Block-Digest"],
        "record": head.encode() + block + b"\r\n\r\n", "error": None,
    }


def derive(record: bytes | None) -> list[dict]:
    """The metadata and the conversion record of a response; one row with ``error`` for anything else."""
    empty = dict.fromkeys(c.split()[0] for c in COLUMNS.split(", "))
    try:
        source, block = parse_record(bytes(record or b""))
        if source.get("warc-type") != "response":
            return [empty | {"refers_to": source.get("warc-record-id"), "error": f"a {source.get('warc-type')} record"}]
        status, headers, body = http_body(block)
    except ValueError as problem:
        return [empty | {"error": str(problem)}]
    payload = source.get("warc-payload-digest") or digest(body)  # as it was sent, codings included
    error, readable = None, True
    try:
        for coding in reversed(_values(headers, "content-encoding")):
            body, early = _decoded(body, coding)
            error = error or early
    except (ValueError, zlib.error) as problem:
        error, readable = str(problem), False
    charset = re.search(r"charset=[\"']?([\w-]+)", " ".join(_values(headers, "content-type")) + str(body[:1024]), re.I)
    try:
        page = body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        page = body.decode("utf-8", "replace")
    title = re.search(r"(?is)<title[^>]*>(.*?)</title\s*>", page) if readable else None
    about = [
        ("http-status", status),
        *((f"http-{k}", v) for k, v in headers),
        ("source-payload-digest", payload),
        ("source-ip-address", source.get("warc-ip-address")),
        ("title", " ".join(html.unescape(title[1]).split()) if title else None),
    ]
    lines = "".join(f"{k}: {json.dumps(v, ensure_ascii=False) if chr(10) in v else v}\r\n" for k, v in about if v)
    out = [_record("metadata", source, "application/warc-fields", lines.encode())]
    if readable:
        text = _record("conversion", source, "text/plain; charset=utf-8", plain_text(page).encode("utf-8", "replace"))
        out.append(text | {"error": error})
    else:
        out.append(empty | {k: out[0][k] for k in ("refers_to", "target_uri", "warc_date")} | {"error": error})
    return [r | {"source_digest": payload} for r in out]


def derivatives(records: DataFrame, column: str = "record") -> DataFrame:
    """Two rows for every response in ``records``: its metadata and its plain text, as WARC records.

    Input rows come as struct ``row`` (without the record). ``refers_to`` names the response,
    ``source_digest`` its payload; both are in the records too, with the response's URI, date and HTTP
    headers. A row that isn't a whole response record gives one row with the reason in ``error``. If only the
    body can't be decoded, such a row stands in place of the plain text; if the body ends early, the text so far has an ``error``.
    """
    rest = [F.col(c) for c in records.columns if c != column] or [F.lit(None).cast("string").alias("none")]
    rows = records.select(F.struct(*rest).alias("row"), F.col(column).alias("source"))
    names = [c.split()[0] for c in COLUMNS.split(", ")]

    @F.pandas_udf(f"array<struct<{COLUMNS.replace(' ', ':').replace(',:', ',')}>>")
    def derived(sources: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for some in sources:
            yield some.map(derive)

    return rows.select("row", F.explode(derived("source")).alias("made")).select("row", *(F.col("made")[n].alias(n) for n in names))


def write_warc(made: DataFrame, path: str) -> None:
    """Write derived records as WARC files, gzipped, one for each partition.

    Derived records are UTF-8 text that ends in two line breaks, which Spark's text writer adds.
    """
    whole = F.regexp_replace(F.decode("record", "UTF-8"), r"\r\n\r\n\z", "")
    writer = made.where("record IS NOT NULL").select(whole.alias("value")).write
    writer.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
