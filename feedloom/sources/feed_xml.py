"""Parsing of the feed's Atom pages, JVM-side with ``from_xml``.

A page is one row holding a whole HTTP body. ``from_xml`` parses it against a
fixed schema in which dates stay text: one unparsable date must not null the
whole page, so dates are parsed per entry afterwards.

``from_xml`` does not check the root element and ignores namespaces, so two
regular-expression checks complete it:

* the root must be ``feed`` in the Atom namespace, with or without a prefix, and nothing
  but comments and instructions may follow it;
* the opensearch ``totalResults`` count is found through the opensearch namespace
  URI, declared on the root or on the element itself, not through a fixed prefix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.session import spread

ATOM_NS = "http://www.w3.org/2005/Atom"
OPENSEARCH_NS = "http://a9.com/-/spec/opensearch/1.1/"

# Fields read from each <entry>. Dates are strings on purpose; attributes carry a '_' prefix.
ENTRY_FIELDS = {
    "id": "string",
    "title": "string",
    "summary": "string",
    "published": "string",
    "updated": "string",
    "author": "array<struct<name:string>>",
    "category": "array<struct<_term:string>>",
    "`px:primary_category`": "struct<_term:string>",
}

XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    # Raw texts are kept as given; cleaning is an explicit step.
    "ignoreSurroundingSpaces": "false",
}

# Prolog: optional declaration, comments, processing instructions and a doctype, then the root tag.
_PROLOG = r"^\s*(?:<\?[^>]*\?>\s*|<!--(?s:.*?)-->\s*|<!DOCTYPE[^>\[]*(?:\[(?s:.*?)\]\s*)?>\s*)*"
# Attribute values may hold '>', so they are passed over as a whole.
_ROOT_TAG = _PROLOG + r"""(<[A-Za-z_][\w.:-]*(?:\s+[^\s=>]+\s*=\s*(?:"[^"]*"|'[^']*'))*\s*/?>)"""
# White space, comments and instructions at the end of a document.
_EPILOG = r"(?:\s++|<!--[^-]*+(?:-(?!->)[^-]*+)*+-->|<\?[^?]*+(?:\?(?!>)[^?]*+)*+\?>)++$"


def entry_schema(fields=None) -> str:
    fields = fields or list(ENTRY_FIELDS)
    wanted = ", ".join(f"{f}:{ENTRY_FIELDS[f]}" for f in fields)
    return f"entry array<struct<{wanted}>>, _corrupt_record string"


def _match(text: Column, pattern: Column, group: int) -> Column:
    """``regexp_extract`` with a pattern that differs from row to row."""
    return F.call_function("regexp_extract", text, pattern, F.lit(group))


def _prefix(root_tag: Column) -> Column:
    """The root's namespace prefix with its colon, or ''."""
    return F.regexp_extract(root_tag, r"^<([\w.-]+:)", 1)


def _root_is_atom_feed(root_tag: Column) -> Column:
    attribute = F.concat(F.lit("xmlns"), F.regexp_replace(_prefix(root_tag), "^(.+):$", ":$1"))
    namespace = _match(root_tag, F.concat(F.lit(r"\s\Q"), attribute, F.lit(r"""\E\s*=\s*["']([^"']*)["']""")), 1)
    return root_tag.rlike(r"^<(?:[\w.-]+:)?feed[\s/>]") & (namespace == F.lit(ATOM_NS))


def _text_after_root(text: Column, root_tag: Column) -> Column:
    """Whether anything but comments, instructions and white space follows the root element."""
    whole = F.regexp_replace(text, _EPILOG, "")
    closed = F.regexp_extract(whole, r"</([\w.:-]+)\s*>$", 1) == F.regexp_extract(root_tag, r"^<([\w.:-]+)", 1)
    return ~F.when(root_tag.endswith("/>"), F.regexp_extract(whole, _ROOT_TAG, 0) == whole).otherwise(closed)


def _total_results(text: Column, root_tag: Column) -> Column:
    uri = r"\s*=\s*[\"']" + OPENSEARCH_NS.replace(".", r"\.") + r"[\"']"
    number = r"[^>]*>\s*(\d+)\s*</"
    prefix = F.regexp_extract(root_tag, r"\sxmlns:([\w.-]+)" + uri, 1)
    pattern = F.concat(F.lit(r"<\Q"), prefix, F.lit(r"\E:totalResults(?:\s[^>]*)?>\s*(\d+)\s*</"))
    found = [
        F.when(prefix != "", _match(text, pattern, 1)),
        F.regexp_extract(text, r"<([\w.-]+):totalResults\s(?:[^>]*\s)?xmlns:\1" + uri + number, 2),
        F.regexp_extract(text, r"<totalResults\s(?:[^>]*\s)?xmlns" + uri + number, 1),
    ]
    return F.coalesce(*(F.when(value != "", value) for value in found)).try_cast("bigint")


def parse_pages(pages: DataFrame, fields=None) -> DataFrame:
    """Add the parse of each page to ``pages`` (which needs ``status`` and ``body``).

    New columns: ``usable`` (status 200 and an Atom feed), ``problem`` (null when
    usable, else ``transport``, ``http``, ``not_xml`` or ``not_feed``),
    ``total_results``, ``n_entries`` (usable pages only) and ``entries``, the
    array of parsed entries (null unless usable).
    Only pages with status 200 are parsed at all.
    """
    pages = spread(pages)
    text = F.regexp_replace(F.col("body").cast("string"), "^\uFEFF", "")
    root_tag = F.regexp_extract(text, _ROOT_TAG, 1)
    # ``from_xml`` knows elements by name, prefix included, so the feed's own prefix is taken off.
    own = F.concat(F.lit(r"(</?)\Q"), _prefix(root_tag), F.lit(r"\E"))
    plain = F.when(_prefix(root_tag) == "", text).otherwise(F.regexp_replace(text, own, F.lit("$1")))
    ok_status = F.col("status") == 200
    parsed = F.when(ok_status & F.col("body").isNotNull(), F.from_xml(plain, entry_schema(fields), XML_OPTIONS))
    df = pages.withColumn("_xml", parsed).withColumn("_root", F.when(ok_status, root_tag))
    problem = (
        F.when(F.col("status").isNull(), F.lit("transport"))
        .when(F.col("status") != 200, F.lit("http"))
        .when(F.col("body").isNull() | F.col("_xml._corrupt_record").isNotNull() | (F.col("_root") == "") | _text_after_root(text, F.col("_root")), F.lit("not_xml"))
        .when(~_root_is_atom_feed(F.col("_root")), F.lit("not_feed"))
    )
    df = df.withColumn("problem", problem).withColumn("usable", F.col("problem").isNull())
    return (
        df.withColumn("entries", F.when(F.col("usable"), F.coalesce(F.col("_xml.entry"), F.array())))
        .withColumn("n_entries", F.size("entries"))
        .withColumn("n_entries", F.when(F.col("usable"), F.col("n_entries")))
        .withColumn("total_results", F.when(F.col("usable"), _total_results(text, F.col("_root"))))
        .drop("_xml", "_root")
    )


def _id_tail(id_text) -> Column:
    """The entry id after its last '/abs/' (the whole id when there is none)."""
    from feedloom.functions.text import clean_text

    return F.substring_index(clean_text(id_text), "/abs/", -1)


def paper_id_of(id_text) -> Column:
    """Paper id without its version: the id tail less a trailing 'v' plus digits."""
    return F.regexp_replace(_id_tail(id_text), r"v\d+$", "")


def version_of(id_text) -> Column:
    """The version number at the end of the id tail, or null when there is none."""
    digits = F.regexp_extract(_id_tail(id_text), r"v(\d+)$", 1)
    return F.when(digits != "", digits.try_cast("int"))


def feed_parse(raw_pages: DataFrame) -> DataFrame:
    """Each raw page with its parse and usability flags (all entry fields); see :func:`parse_pages`."""
    return parse_pages(raw_pages)
