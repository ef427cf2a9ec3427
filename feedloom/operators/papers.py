"""The harvest (feed entries to one clean papers table) and jobs over papers.

Papers are ordered for the feed's "newest first" by ``published`` descending with
nulls last, then ``paper_id`` ascending, so pages neither overlap nor skip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions import clean_text, parse_instant, seconds_between, utc_date
from feedloom.sources.feed_xml import paper_id_of, parse_pages, version_of

PAPER_COLUMNS = [
    "paper_id",
    "version",
    "title",
    "abstract",
    "published",
    "updated",
    "authors",
    "categories",
    "primary_category",
]

PAPERS_SCHEMA = (
    "paper_id string, version int, title string, abstract string, published timestamp, "
    "updated timestamp, authors array<string>, categories array<string>, primary_category string"
)

def newest_first():
    """The feed's order: published descending with nulls last, then paper_id ascending."""
    return [F.col("published").desc_nulls_last(), F.col("paper_id").asc()]


# Names of the raw entry fields in feed_entries (the page's own category keeps its name).
ENTRY_COLUMN_NAMES = {
    "id": "raw_id",
    "title": "raw_title",
    "summary": "raw_summary",
    "published": "raw_published",
    "updated": "raw_updated",
    "author": "raw_authors",
    "category": "raw_categories",
    "`px:primary_category`": "raw_primary_category",
}


def feed_entries(pages: DataFrame, fields=None) -> DataFrame:
    """Every entry of every usable page, all copies kept, one row per (page_id, position).

    Columns: page_id, category, start, fetched_at, position (0-based on its page),
    paper_id, version and the raw entry fields that were asked for, named as in
    ``ENTRY_COLUMN_NAMES``.
    """
    parsed = parse_pages(
        pages.select("page_id", "category", "start", "fetched_at", "status", "body"), fields=fields
    )
    # Unusable pages have null entries. The outer explode and a filter on the generated
    # position keep every filter above the parse: a filter on the parsed columns (or the
    # one Spark infers for an inner explode) would be pushed below the repartition that
    # spreads the pages and evaluate from_xml a second time in the scan tasks.
    return (
        parsed.select("page_id", "category", "start", "fetched_at", F.posexplode_outer("entries").alias("position", "e"))
        .where(F.col("position").isNotNull())
        .select(
            "page_id",
            "category",
            "start",
            "fetched_at",
            F.col("position").cast("int").alias("position"),
            paper_id_of(F.col("e.id")).alias("paper_id"),
            version_of(F.col("e.id")).alias("version"),
            *[F.col(f"e.{f}").alias(ENTRY_COLUMN_NAMES[f]) for f in (fields or ENTRY_COLUMN_NAMES)],
        )
    )


# The raw entry field each paper column is cleaned from (paper_id and version both come from the id).
PAPER_SOURCE_FIELDS = {
    "paper_id": "id",
    "version": "id",
    "title": "title",
    "abstract": "summary",
    "published": "published",
    "updated": "updated",
    "authors": "author",
    "categories": "category",
    "primary_category": "`px:primary_category`",
}


def entry_fields_for(columns) -> list:
    """The raw entry fields to parse for paper ``columns``; id and updated always, as the copies need them."""
    wanted = {"id", "updated"} | {PAPER_SOURCE_FIELDS[c] for c in columns}
    return [f for f in ENTRY_COLUMN_NAMES if f in wanted]


def clean_entries(entries: DataFrame, keep_raw_dates: bool = False) -> DataFrame:
    """Typed, cleaned paper fields of each entry copy (plus its page coordinates).

    Only the paper columns whose raw field ``entries`` carries are produced, so a
    caller that parsed fewer fields gets fewer columns.
    """
    have = set(entries.columns)
    cleaned = {
        "title": lambda: clean_text("raw_title"),
        "abstract": lambda: clean_text("raw_summary"),
        "published": lambda: parse_instant("raw_published"),
        "updated": lambda: parse_instant("raw_updated"),
        "authors": lambda: F.transform(F.coalesce(F.col("raw_authors"), F.array()), lambda a: clean_text(a["name"])),
        "categories": lambda: F.transform(F.coalesce(F.col("raw_categories"), F.array()), lambda c: c["_term"]),
        "primary_category": lambda: F.col("raw_primary_category._term"),
    }
    raw_dates = ["raw_published", "raw_updated"] if keep_raw_dates else []
    return entries.select(
        "page_id",
        "category",
        "start",
        "fetched_at",
        "position",
        "paper_id",
        "version",
        *raw_dates,
        *[
            make().alias(c)
            for c, make in cleaned.items()
            if ENTRY_COLUMN_NAMES[PAPER_SOURCE_FIELDS[c]] in have
        ],
    )


def harvest_papers(pages: DataFrame, columns=None) -> DataFrame:
    """One clean row per paper over all entries of usable pages.

    Among copies the latest parsed ``updated`` wins, then the latest ``fetched_at``,
    then the lowest ``page_id`` (and the first position on that page). ``max_by``
    is a partial aggregate, so copies are reduced before the shuffle on
    ``paper_id`` and a paper with very many copies does not land whole in one task.

    ``columns`` (default: all of ``PAPER_COLUMNS``) names the paper columns to
    keep. The XML parser then reads only the entry fields behind them, which
    matters because titles and abstracts are most of a page; the winning copy
    does not depend on the columns, so the rows are the same.
    """
    columns = [c for c in PAPER_COLUMNS if c in set(columns or PAPER_COLUMNS) | {"paper_id"}]
    entries = feed_entries(pages, fields=entry_fields_for(columns))
    return harvest_papers_from_entries(clean_entries(entries)).select(*columns)


def harvest_papers_from_entries(rows: DataFrame) -> DataFrame:
    """The de-duplication step of the harvest over cleaned entry copies (any subset of paper columns)."""
    kept = [c for c in PAPER_COLUMNS[1:] if c in rows.columns]
    winner = F.max_by(
        F.struct(*[F.col(c) for c in kept]),
        F.struct(
            F.col("updated"),
            F.col("fetched_at"),
            (-F.col("page_id")).alias("neg_page"),
            (-F.col("position")).alias("neg_position"),
        ),
    )
    return rows.groupBy("paper_id").agg(winner.alias("w")).select("paper_id", "w.*")


def quarantined_entries(pages: DataFrame) -> DataFrame:
    """Entry copies whose published or updated text is missing, empty or not an instant."""
    e = feed_entries(pages, fields=["id", "published", "updated"])
    bad = parse_instant("raw_published").isNull() | parse_instant("raw_updated").isNull()
    return e.where(bad).select("page_id", "position", "paper_id", "raw_published", "raw_updated")


def quarantine_from_entries(rows: DataFrame) -> DataFrame:
    """The quarantine over cleaned entry copies that kept their raw date texts."""
    bad = F.col("published").isNull() | F.col("updated").isNull()
    return rows.where(bad).select("page_id", "position", "paper_id", "raw_published", "raw_updated")


def paper_copies(pages: DataFrame) -> DataFrame:
    """Papers that arrived more than once and whether their copies differ.

    ``differs`` compares the cleaned title, abstract and updated text: the copies
    are all equal exactly when their least and greatest tuple are equal, which is
    a partial aggregate rather than a distinct set.
    """
    e = feed_entries(pages, fields=["id", "title", "summary", "updated"])
    texts = F.struct(clean_text("raw_title"), clean_text("raw_summary"), clean_text("raw_updated"))
    return (
        e.groupBy("paper_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("page_id").alias("pages"),
            F.count_distinct("category").alias("categories_seen"),
            F.array_sort(F.collect_set("version")).alias("versions"),
            (F.min(texts) != F.max(texts)).alias("differs"),
        )
        .where(F.col("copies") >= 2)
    )


def paper_version_history(pages: DataFrame) -> DataFrame:
    """Every distinct (paper, version) seen, its latest parsed update and first fetch."""
    e = feed_entries(pages, fields=["id", "updated"])
    return e.groupBy("paper_id", "version").agg(
        F.max(parse_instant("raw_updated")).alias("updated"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.count(F.lit(1)).alias("copies"),
    )


def papers_in_category(papers: DataFrame, category: str) -> DataFrame:
    """Papers whose categories contain ``category`` exactly, at any position."""
    return papers.where(F.array_contains("categories", F.lit(category))).select(
        "paper_id", "title", "published", "categories"
    )


def _ranked_top(papers: DataFrame, n: int, cols) -> DataFrame:
    """The first ``n`` papers newest first, ranked from 1.

    ``orderBy().limit(n)`` plans as a top-k (TakeOrderedAndProject): each task keeps
    its n best rows and only those meet in one task, so nothing sorts the whole table.
    """
    top = papers.orderBy(*newest_first()).limit(n)
    rank = F.row_number().over(Window.orderBy(*newest_first())).cast("int")
    return top.select(rank.alias("rank"), *cols)


def latest_papers_in_category(papers: DataFrame, category: str, n: int = 1000) -> DataFrame:
    """The flagship: the ``n`` newest papers listed in ``category``, with clean text."""
    matches = papers.where(F.array_contains("categories", F.lit(category)))
    return _ranked_top(
        matches, n, ["paper_id", "title", "abstract", "published", "updated", "authors", "categories"]
    )


def newest_with_full_text(pages: DataFrame, n: int, cols, category: str | None = None) -> DataFrame:
    """The ``n`` newest papers (of ``category`` when given) straight from raw pages, in two passes.

    The first pass parses only ids, dates (and categories when filtering), picks
    each paper's winning copy (as :func:`harvest_papers` does) with its page and
    position, and keeps the ``n`` newest. The second pass parses every field of
    only the pages holding those winners: at most ``n`` pages. The winners (rank,
    page, position) are stored in between, so Spark knows their size when it joins
    them. So the full text of the whole feed is neither
    parsed nor shuffled for ``n`` rows. Returns ``rank`` and paper ``cols``.
    """
    from feedloom.session import new_run_dir

    fields = ["id", "published", "updated"] + (["category"] if category is not None else [])
    narrow = clean_entries(feed_entries(pages, fields=fields))
    kept = ["published", "page_id", "position"] + (["categories"] if category is not None else [])
    winner = F.max_by(
        F.struct(*kept),
        F.struct(
            F.col("updated"),
            F.col("fetched_at"),
            (-F.col("page_id")).alias("neg_page"),
            (-F.col("position")).alias("neg_position"),
        ),
    )
    winners = narrow.groupBy("paper_id").agg(winner.alias("w")).select("paper_id", "w.*")
    if category is not None:
        winners = winners.where(F.array_contains("categories", F.lit(category)))
    top = _ranked_top(winners, n, ["page_id", "position"])
    path = new_run_dir(pages.sparkSession, "newest")
    top.write.parquet(path)
    top = pages.sparkSession.read.schema("rank int, page_id bigint, position int").parquet(path)
    wanted = pages.join(top.select("page_id").distinct(), "page_id", "left_semi")
    full = clean_entries(feed_entries(wanted))
    return full.join(top, ["page_id", "position"]).select("rank", *cols)


def latest_papers_in_category_from_pages(pages: DataFrame, category: str, n: int = 1000) -> DataFrame:
    """The flagship straight from raw pages (see :func:`newest_with_full_text`)."""
    cols = ["paper_id", "title", "abstract", "published", "updated", "authors", "categories"]
    return newest_with_full_text(pages, n, cols, category)


def papers_preview_from_pages(pages: DataFrame, n: int = 5, width: int = 80) -> DataFrame:
    """The preview straight from raw pages: full text is parsed on at most ``n`` pages."""
    return _preview(newest_with_full_text(pages, n, ["paper_id", "published", "title", "abstract", "authors"]), width)


def papers_latest(papers: DataFrame, n: int = 1000) -> DataFrame:
    """The ``n`` newest papers with every column, ranked from 1."""
    return _ranked_top(papers, n, [c for c in papers.columns])


def newest_papers(papers: DataFrame, n: int = 1000) -> DataFrame:
    """The ``n`` most recently submitted papers over all categories."""
    return _ranked_top(papers.select("paper_id", "published", "title"), n, ["paper_id", "published", "title"])


def papers_page(papers: DataFrame, start: int = 0, size: int = 100) -> DataFrame:
    """Rows ``start`` to ``start + size - 1`` (0-based) of the newest-first order.

    The papers of each day are counted first, which tells on which days the page lies and how many papers come
    before them. Only those days' papers are ordered, so a deep page costs no more than one near the top. ``papers`` are
    read twice: pass a stored table.
    """
    if start < 0 or size < 0:
        raise ValueError("start and size must not be negative")
    day = utc_date("published")
    counts = papers.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("n")).collect()  # a row for each day
    before, skipped, days = 0, 0, []
    for d, n in sorted(counts, key=lambda r: (r["day"] is None, r["day"] and -r["day"].toordinal())):
        if before + n <= start:
            skipped = before + n
        elif before < start + size:
            days.append(d)
        before += n
    on_page = day.isin([d for d in days if d is not None]) | (day.isNull() if None in days else F.lit(False))
    top = papers.select("paper_id", "published", "title").where(F.coalesce(on_page, F.lit(False)))
    top = top.orderBy(*newest_first()).limit(start + size - skipped if days else 0)
    place = (F.row_number().over(Window.orderBy(*newest_first())) - 1 + skipped).cast("bigint")
    return top.select(place.alias("position"), "paper_id", "published", "title").where(F.col("position") >= start)


def papers_preview(papers: DataFrame, n: int = 5, width: int = 80) -> DataFrame:
    """The ``n`` newest papers with title and abstract cut to ``width`` code points."""
    return _preview(_ranked_top(papers, n, ["paper_id", "published", "title", "abstract", "authors"]), width)


def _preview(top: DataFrame, width: int) -> DataFrame:
    return top.select(
        "rank",
        "paper_id",
        "published",
        F.substring("title", 1, width).alias("title_short"),
        F.substring("abstract", 1, width).alias("abstract_short"),
        F.size("authors").cast("int").alias("n_authors"),
    )


#: Parts of a category that are ranked on their own before the best of each are ranked together.
CATEGORY_PARTS = 64


def papers_latest_per_category(papers: DataFrame, n: int = 1000) -> DataFrame:
    """The ``n`` newest papers of every category, in one pass, with every paper column.

    A paper belongs to each distinct value of its categories. Papers are ranked within
    a part of their category first and only the ``n`` best of each part meet, so a category
    holding a large share of the papers is never sorted in one task, whatever ``n`` is.
    Columns a caller does not select are pruned before the explode.
    """
    exploded = papers.select(F.explode(F.array_distinct("categories")).alias("category"), *papers.columns)
    part = F.pmod(F.xxhash64("paper_id"), F.lit(CATEGORY_PARTS))
    ranked = exploded
    for keys in (["category", part], ["category"]):
        w = Window.partitionBy(*keys).orderBy(*newest_first())
        ranked = ranked.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return ranked.select("category", "rank", *papers.columns)


def latest_papers_per_category(papers: DataFrame, n: int = 1000) -> DataFrame:
    """The ``n`` newest papers of every category: category, rank, id and submission time."""
    return papers_latest_per_category(papers, n).select("category", "rank", "paper_id", "published")


def monthly_submissions(papers: DataFrame) -> DataFrame:
    """Papers per primary category and UTC month of submission; revised counts version > 1."""
    month = F.trunc(utc_date("published"), "month").alias("month")
    return papers.groupBy("primary_category", month).agg(
        F.count(F.lit(1)).alias("papers"),
        F.count(F.when(F.col("version") > 1, F.lit(1))).alias("revised"),
    )


def author_paper_counts(papers: DataFrame) -> DataFrame:
    """Authors by the number of distinct papers listing them, with first and last submission."""
    per_paper = papers.select("paper_id", "published", F.explode(F.array_distinct("authors")).alias("author"))
    return per_paper.groupBy("author").agg(
        F.count(F.lit(1)).alias("papers"),
        F.min("published").alias("first_published"),
        F.max("published").alias("last_published"),
    )


def papers_by_author_category(papers: DataFrame) -> DataFrame:
    """Papers per author name and primary category, to find who publishes where.

    A name listed twice on one paper counts once. Each paper has one primary
    category, so an author's rows add up to their papers and ``share`` is the
    part of them in that category. The count is combined map-side before the
    shuffle on (author, category); the share's window then sees one row per
    category of an author, however many papers a prolific author has.
    """
    per_paper = papers.select(
        "primary_category", "published", F.explode(F.array_distinct("authors")).alias("author")
    )
    counts = per_paper.groupBy("author", "primary_category").agg(
        F.count(F.lit(1)).alias("papers"),
        F.min("published").alias("first_published"),
        F.max("published").alias("last_published"),
    )
    total = F.sum("papers").over(Window.partitionBy("author"))
    return counts.select(
        "author",
        "primary_category",
        "papers",
        "first_published",
        "last_published",
        (F.col("papers") / total).cast("double").alias("share"),
    )


def category_cross_listing(papers: DataFrame) -> DataFrame:
    """How many papers list each unordered pair of two different categories.

    Pairs come from each paper's own distinct categories (a handful per paper) and
    are counted with a partial aggregate.
    """
    cats = F.array_sort(F.array_distinct(F.filter("categories", lambda c: c.isNotNull())))
    pairs = F.flatten(
        F.transform(
            cats,
            lambda a, i: F.transform(
                F.slice(cats, i + 2, F.greatest(F.size(cats) - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("category_a"), b.alias("category_b")),
            ),
        )
    )
    return (
        papers.select(F.explode(pairs).alias("p"))
        .groupBy("p.category_a", "p.category_b")
        .agg(F.count(F.lit(1)).alias("papers"))
    )


def paper_field_quality(papers: DataFrame) -> DataFrame:
    """Per primary category: papers with empty abstract or authors, bad dates, many authors, long abstracts."""

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    return papers.groupBy("primary_category").agg(
        F.count(F.lit(1)).alias("papers"),
        n(F.col("abstract") == "").alias("no_abstract"),
        n(F.size("authors") == 0).alias("no_authors"),
        n(F.col("published").isNull()).alias("bad_published"),
        n(F.size("authors") > 100).alias("many_authors"),
        n(F.char_length("abstract") > 10000).alias("long_abstract"),
    )


def category_trend_7d(papers: DataFrame) -> DataFrame:
    """Papers per category in 7-day windows starting every day at 00:00 UTC.

    Papers are first counted per category and UTC day; each daily count then
    feeds the seven windows that contain its day. The sliding expansion works on
    daily counts rather than on papers.
    """
    daily = (
        papers.where(F.col("published").isNotNull())
        .select(F.explode(F.array_distinct("categories")).alias("category"), utc_date("published").alias("day"))
        .groupBy("category", "day")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    starts = F.explode(F.sequence(F.date_sub("day", 6), F.col("day")))
    return (
        daily.select("category", "n", starts.alias("start_day"))
        .groupBy("category", "start_day")
        .agg(F.sum("n").cast("bigint").alias("papers"))
        .select(
            "category",
            F.timestamp_seconds(F.unix_date("start_day").cast("bigint") * 86400).alias("window_start"),
            "papers",
        )
    )


def revision_delay_by_category(papers: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per primary category: papers, revised papers and the days their revisions took.

    A paper is revised when its latest version is above 1; its delay is the days
    from first submission (``published``) to the latest version (``updated``).
    Mean and greatest delay are exact; the median is approximate, from a
    percentile sketch with ``accuracy`` that combines map-side. Revised papers
    with a missing date count in ``revised`` but have no delay.
    """
    revised = F.col("version") > 1
    days = F.when(revised, seconds_between("published", "updated") / F.lit(86400.0))
    return papers.select("primary_category", revised.alias("revised"), days.alias("days")).groupBy("primary_category").agg(
        F.count(F.lit(1)).alias("papers"),
        F.count(F.when(F.col("revised"), F.lit(1))).alias("revised"),
        F.avg("days").cast("double").alias("mean_days"),
        F.max("days").cast("double").alias("max_days"),
        F.percentile_approx("days", 0.5, accuracy).cast("double").alias("median_days"),
    )


def distinct_authors_approx(papers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct author names per primary category (HyperLogLog++), exact paper count.

    Each paper counts once through its first author position (or its empty array).
    """
    e = papers.select("primary_category", F.posexplode_outer("authors").alias("pos", "author"))
    return e.groupBy("primary_category").agg(
        F.count(F.when(F.col("pos").isNull() | (F.col("pos") == 0), F.lit(1))).alias("papers"),
        F.approx_count_distinct("author", rsd).alias("authors_approx"),
    )


def default_category(pages: DataFrame):
    """The category with the most fetched pages (ties: the lowest name); a single value."""
    row = (
        pages.groupBy("category")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("category").asc())
        .select("category")
        .first()
    )
    return row["category"] if row else None
