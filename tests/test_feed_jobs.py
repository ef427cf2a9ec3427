"""Feed and papers jobs against brute-force Python versions of their rules."""

import collections
import datetime as dt

import pyarrow.parquet as pq
import pytest

from feedloom.plans import queries as Q
from tests import feed_bruteforce as R
from tests.compare import diff, norm, rows_of_spark
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


def raw(folder, table):
    rows = pq.read_table(f"{data_dir(folder)}/{table}.parquet").to_pylist()
    for r in rows:
        for k, v in r.items():
            if isinstance(v, dt.datetime) and v.tzinfo is not None:
                r[k] = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return rows


def check(df, expected_dicts):
    cols, got = rows_of_spark(df)
    expected = [tuple(norm(d[c]) for c in cols) for d in expected_dicts]
    missing, extra = diff(expected, got)
    assert not missing and not extra, f"missing={missing}\nextra={extra}"


def newest_key(p):
    return (p["published"] is None, -(p["published"].timestamp() if p["published"] else 0), p["paper_id"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_harvest_papers(spark, folder):
    check(Q.harvest_papers(spark, data_dir(folder)), R.papers(raw(folder, "feed_pages")))


@pytest.mark.parametrize("folder", FOLDERS)
def test_quarantined_entries(spark, folder):
    exp = [
        dict(page_id=e["page_id"], position=e["position"], paper_id=e["paper_id"], raw_published=e["raw_published"], raw_updated=e["raw_updated"])
        for e in R.entries(raw(folder, "feed_pages"))
        if e["published"] is None or e["updated"] is None
    ]
    check(Q.quarantined_entries(spark, data_dir(folder)), exp)


@pytest.mark.parametrize("folder", FOLDERS)
def test_paper_copies_and_versions(spark, folder):
    by = collections.defaultdict(list)
    for e in R.entries(raw(folder, "feed_pages")):
        by[e["paper_id"]].append(e)
    copies = []
    for pid, es in by.items():
        if len(es) < 2:
            continue
        texts = {(R.clean(e["raw_title"]), R.clean(e["raw_summary"]), R.clean(e["raw_updated"])) for e in es}
        copies.append(
            dict(
                paper_id=pid,
                copies=len(es),
                pages=len({e["page_id"] for e in es}),
                categories_seen=len({e["category"] for e in es}),
                versions=sorted({e["version"] for e in es if e["version"] is not None}),
                differs=len(texts) > 1,
            )
        )
    check(Q.paper_copies(spark, data_dir(folder)), copies)
    versions = collections.defaultdict(list)
    for es in by.values():
        for e in es:
            versions[(e["paper_id"], e["version"])].append(e)
    hist = [
        dict(
            paper_id=k[0],
            version=k[1],
            updated=max([e["updated"] for e in es if e["updated"]], default=None),
            first_fetched_at=min(e["fetched_at"] for e in es),
            copies=len(es),
        )
        for k, es in versions.items()
    ]
    check(Q.paper_version_history(spark, data_dir(folder)), hist)


def plan_of(specs):
    out = []
    for s in specs:
        n, b = s["n_papers"], s["batch_size"]
        if n is None or b is None or n <= 0 or b <= 0:
            continue
        for start in range(0, n, b):
            out.append(dict(category=s["category"], start=start, max_results=min(b, n - start)))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_flagship_and_orders(spark, folder):
    pages = raw(folder, "feed_pages")
    papers = R.papers(pages)
    counts = collections.Counter(p["category"] for p in pages)
    category = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
    matches = sorted([p for p in papers if category in p["categories"]], key=newest_key)[:1000]
    exp = [dict(p, rank=i + 1) for i, p in enumerate(matches)]
    check(Q.latest_papers_in_category(spark, data_dir(folder)), exp)
    ordered = sorted(papers, key=newest_key)
    check(Q.newest_papers(spark, data_dir(folder), n=50), [dict(p, rank=i + 1) for i, p in enumerate(ordered[:50])])
    check(Q.papers_page(spark, data_dir(folder), start=30, size=25), [dict(p, position=30 + i) for i, p in enumerate(ordered[30:55])])
    per_cat = []
    cats = sorted({c for p in papers for c in p["categories"] if c is not None})
    for c in cats:
        mine = sorted([p for p in papers if c in p["categories"]], key=newest_key)[:7]
        per_cat += [dict(category=c, rank=i + 1, paper_id=p["paper_id"], published=p["published"]) for i, p in enumerate(mine)]
    check(Q.latest_papers_per_category(spark, data_dir(folder), n=7), per_cat)


@pytest.mark.parametrize("folder", FOLDERS)
def test_paper_reports(spark, folder):
    papers = R.papers(raw(folder, "feed_pages"))
    authors = collections.defaultdict(list)
    for p in papers:
        for a in set(p["authors"]):
            authors[a].append(p)
    exp = [
        dict(
            author=a, papers=len(ps),
            first_published=min([p["published"] for p in ps if p["published"]], default=None),
            last_published=max([p["published"] for p in ps if p["published"]], default=None),
        )
        for a, ps in authors.items()
    ]
    check(Q.author_paper_counts(spark, data_dir(folder)), exp)
    pairs = collections.Counter()
    for p in papers:
        cs = sorted({c for c in p["categories"] if c is not None})
        for i, a in enumerate(cs):
            for b in cs[i + 1 :]:
                pairs[(a, b)] += 1
    check(Q.category_cross_listing(spark, data_dir(folder)), [dict(category_a=a, category_b=b, papers=n) for (a, b), n in pairs.items()])
    months = collections.defaultdict(lambda: [0, 0])
    for p in papers:
        m = p["published"].date().replace(day=1) if p["published"] else None
        months[(p["primary_category"], m)][0] += 1
        months[(p["primary_category"], m)][1] += int((p["version"] or 0) > 1)
    check(Q.monthly_submissions(spark, data_dir(folder)), [dict(primary_category=k[0], month=k[1], papers=v[0], revised=v[1]) for k, v in months.items()])
    q = collections.defaultdict(lambda: [0] * 6)
    for p in papers:
        r = q[p["primary_category"]]
        r[0] += 1
        r[1] += p["abstract"] == ""
        r[2] += len(p["authors"]) == 0
        r[3] += p["published"] is None
        r[4] += len(p["authors"]) > 100
        r[5] += len(p["abstract"]) > 10000
    names = ["papers", "no_abstract", "no_authors", "bad_published", "many_authors", "long_abstract"]
    check(Q.paper_field_quality(spark, data_dir(folder)), [dict(primary_category=k, **dict(zip(names, v))) for k, v in q.items()])
    trend = collections.Counter()
    for p in papers:
        if p["published"] is None:
            continue
        day = dt.datetime.combine(p["published"].date(), dt.time())
        for c in {c for c in p["categories"] if c is not None}:
            for k in range(7):
                trend[(c, day - dt.timedelta(days=k))] += 1
    check(Q.category_trend_7d(spark, data_dir(folder)), [dict(category=c, window_start=w, papers=n) for (c, w), n in trend.items()])


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_authors_approx_is_close(spark, folder):
    papers = R.papers(raw(folder, "feed_pages"))
    exact = collections.defaultdict(set)
    counts = collections.Counter()
    for p in papers:
        counts[p["primary_category"]] += 1
        exact[p["primary_category"]].update(p["authors"])
    got = {r["primary_category"]: r for r in Q.distinct_authors_approx(spark, data_dir(folder)).collect()}
    assert set(got) == set(counts)
    for k, r in got.items():
        assert r["papers"] == counts[k]
        n = len(exact[k])
        assert abs(r["authors_approx"] - n) <= max(2, 0.06 * n), (k, r["authors_approx"], n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_papers_by_author_category(spark, folder):
    papers = R.papers(raw(folder, "feed_pages"))
    groups = collections.defaultdict(list)
    totals = collections.Counter()
    for p in papers:
        for a in set(p["authors"]):
            groups[(a, p["primary_category"])].append(p)
            totals[a] += 1
    exp = [
        dict(
            author=a, primary_category=c, papers=len(ps),
            first_published=min([p["published"] for p in ps if p["published"]], default=None),
            last_published=max([p["published"] for p in ps if p["published"]], default=None),
            share=len(ps) / totals[a],
        )
        for (a, c), ps in groups.items()
    ]
    check(Q.papers_by_author_category(spark, data_dir(folder)), exp)


@pytest.mark.parametrize("folder", FOLDERS)
def test_revision_delay_by_category(spark, folder):
    groups = collections.defaultdict(list)
    for p in R.papers(raw(folder, "feed_pages")):
        groups[p["primary_category"]].append(p)
    got = {r["primary_category"]: r for r in Q.revision_delay_by_category(spark, data_dir(folder)).collect()}
    assert set(got) == set(groups)
    for cat, ps in groups.items():
        revised = [p for p in ps if p["version"] is not None and p["version"] > 1]
        days = sorted(
            (p["updated"] - p["published"]).total_seconds() / 86400.0
            for p in revised
            if p["published"] is not None and p["updated"] is not None
        )
        r = got[cat]
        assert (r["papers"], r["revised"]) == (len(ps), len(revised)), cat
        if not days:
            assert r["mean_days"] is None and r["max_days"] is None and r["median_days"] is None, cat
            continue
        assert r["mean_days"] == pytest.approx(sum(days) / len(days), rel=1e-9), cat
        assert r["max_days"] == pytest.approx(days[-1], rel=1e-12), cat
        # The median comes from a sketch: its rank may be off by 1% of the values.
        n = len(days)
        below = sum(1 for d in days if d < r["median_days"] - 1e-9)
        upto = sum(1 for d in days if d <= r["median_days"] + 1e-9)
        assert below - 0.01 * n - 1 <= 0.5 * n <= upto + 0.01 * n + 1, cat
