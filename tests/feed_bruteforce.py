"""Brute-force Python versions of the feed parsing rules, used as test oracles.

They follow the written rules with the standard library's XML parser, one page at
a time, and are only meant for small test tables.
"""

from __future__ import annotations

import datetime as dt
import re
import xml.etree.ElementTree as ET

ATOM = "{http://www.w3.org/2005/Atom}"
PX = "{https://feed.example.org/schemas/atom}"
OPENSEARCH = "{http://a9.com/-/spec/opensearch/1.1/}"
ISO = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})")


def clean(text):
    return " ".join((text or "").split())


def parse_instant(text):
    if text is None or not ISO.fullmatch(text):
        return None
    try:
        value = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    return value.astimezone(dt.timezone.utc).replace(tzinfo=None)


def page_status(status, body):
    """(usable, problem, root) of one page."""
    if status is None:
        return False, "transport", None
    if status != 200:
        return False, "http", None
    if body is None:
        return False, "not_xml", None
    try:
        root = ET.fromstring(body)
    except ET.ParseError:
        return False, "not_xml", None
    if root.tag != ATOM + "feed":
        return False, "not_feed", None
    return True, None, root


def split_id(id_text):
    tail = clean(id_text).split("/abs/")[-1]
    m = re.search(r"v(\d+)$", tail)
    return (tail[: m.start()], int(m.group(1))) if m else (tail, None)


def entries(pages):
    """Every entry of usable pages as dicts, with page coordinates and position."""
    out = []
    for p in pages:
        usable, _, root = page_status(p["status"], p["body"])
        if not usable:
            continue
        for pos, e in enumerate(root.findall(ATOM + "entry")):
            pid, ver = split_id(e.findtext(ATOM + "id"))
            pc = e.find(PX + "primary_category")
            out.append(
                dict(
                    page_id=p["page_id"],
                    category=p["category"],
                    start=p["start"],
                    fetched_at=p["fetched_at"],
                    position=pos,
                    paper_id=pid,
                    version=ver,
                    raw_title=e.findtext(ATOM + "title"),
                    raw_summary=e.findtext(ATOM + "summary"),
                    raw_published=e.findtext(ATOM + "published"),
                    raw_updated=e.findtext(ATOM + "updated"),
                    title=clean(e.findtext(ATOM + "title")),
                    abstract=clean(e.findtext(ATOM + "summary")),
                    published=parse_instant(e.findtext(ATOM + "published")),
                    updated=parse_instant(e.findtext(ATOM + "updated")),
                    authors=[clean(a.findtext(ATOM + "name")) for a in e.findall(ATOM + "author")],
                    categories=[c.get("term") for c in e.findall(ATOM + "category")],
                    primary_category=None if pc is None else pc.get("term"),
                )
            )
    return out


def papers(pages):
    best = {}
    for e in entries(pages):
        key = (
            e["updated"] is not None,
            e["updated"] or dt.datetime.min,
            e["fetched_at"],
            -e["page_id"],
            -e["position"],
        )
        cur = best.get(e["paper_id"])
        if cur is None or key > cur[0]:
            best[e["paper_id"]] = (key, e)
    cols = ["paper_id", "version", "title", "abstract", "published", "updated", "authors", "categories", "primary_category"]
    return [{c: e[c] for c in cols} for _, e in best.values()]
