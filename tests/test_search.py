"""Search, key terms and topics against plain counting."""

import collections
import math
import unicodedata

import pytest
from pyspark.sql.functions import udf

from feedloom.operators import search as S
from feedloom.plans import queries as Q
from tests import feed_bruteforce as R
from tests.conftest import data_dir
from tests.test_feed_jobs import newest_key, raw

FOLDERS = ["sf0.01", "odd"]
PAPERS = "paper_id string, title string, abstract string, primary_category string"


def words(text):
    out, word = [], ""
    for c in (text or "") + " ":
        if unicodedata.category(c)[0] in "LMN":
            word += c
        elif word:
            out.append(word.lower())
            word = ""
    return out


def best_matches(papers, text, n):
    counts = {p["paper_id"]: collections.Counter(words(p["title"]) + words(p["abstract"])) for p in papers}
    mean = sum(c.total() for c in counts.values()) / len(counts)
    d = {w: sum(w in c for c in counts.values()) for w in set(words(text))}
    scores = {}
    for paper, c in counts.items():
        hits = [w for w in d if w in c]
        if hits:
            length = 0.3 + 0.9 * c.total() / mean
            scores[paper] = sum(
                math.log(1 + (len(counts) - d[w] + 0.5) / (d[w] + 0.5)) * 2.2 * c[w] / (c[w] + length) for w in hits
            )
    return sorted(((p, s) for p, s in scores.items()), key=lambda x: (-round(x[1], 6), x[0]))[:n]


@pytest.mark.parametrize("folder", FOLDERS)
def test_search_finds_the_best_matches(spark, folder):
    papers = R.papers(raw(folder, "feed_pages"))
    newest = min(papers, key=newest_key)
    for text in (None, newest["abstract"][:200].upper() + " nowhere-found"):
        expected = best_matches(papers, newest["title"] if text is None else text, 20)
        got = sorted(Q.paper_search(spark, data_dir(folder), text=text).collect())
        assert [r["rank"] for r in got] == list(range(1, len(expected) + 1))
        assert [r["paper_id"] for r in got] == [p for p, _ in expected]
        assert [r["score"] for r in got] == pytest.approx([s for _, s in expected], abs=2e-6)
    assert Q.paper_search(spark, data_dir(folder), text=" -- ").count() == 0


def test_search_of_several_texts_and_of_odd_papers(spark):
    rows = [("a", "Deep Nets", "nets, nets; DEEP", "x"), ("b", None, "deep sea", "x"), ("c", "", None, None), ("d", "Deep sea", "", "y")]
    papers = spark.createDataFrame(rows, PAPERS)
    queries = spark.createDataFrame([(1, "Sea! deep"), (2, "nets"), (3, ""), (4, None)], "query_id int, text string")
    got = S.search_papers(S.word_index(papers), queries, 2).collect()
    plain = [dict(zip(("paper_id", "title", "abstract"), r)) for r in rows]
    expected = [(q, i, p) for q, t in ((1, "Sea! deep"), (2, "nets")) for i, (p, _) in enumerate(best_matches(plain, t, 2), 1)]
    assert sorted((r["query_id"], r["rank"], r["paper_id"]) for r in got) == expected


def test_index_is_made_without_a_shuffle(spark):
    papers = spark.createDataFrame([("a", "x y", "X", ""), ("b", None, "--", ""), (None, "z", None, "")], PAPERS)
    index = S.word_index(papers)
    assert "Exchange" not in index._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, index.collect()), key=str) == [("a", "x", 2, 3), ("a", "y", 1, 3), ("b", None, 0, 0), (None, "z", 1, 1)]


def likelihood_ratio(table):
    total = sum(map(sum, table))
    rows, columns = [sum(r) for r in table], [sum(c) for c in zip(*table)]
    return 2 * sum(o * math.log(o * total / (rows[i] * columns[j])) for i, r in enumerate(table) for j, o in enumerate(r) if o)


@pytest.mark.parametrize("folder", FOLDERS)
def test_category_key_terms(spark, folder):
    papers = [p for p in R.papers(raw(folder, "feed_pages")) if p["primary_category"] is not None]
    sizes = collections.Counter(p["primary_category"] for p in papers)
    inside, everywhere = collections.defaultdict(collections.Counter), collections.Counter()
    for p in papers:
        own = set(words(p["abstract"]))
        inside[p["primary_category"]].update(own)
        everywhere.update(own)
    got = {(r["primary_category"], r["rank"]): r for r in Q.category_key_terms(spark, data_dir(folder)).collect()}
    seen = 0
    for category, size in sizes.items():
        ranked = []
        for word, n in inside[category].items():
            others, rest = everywhere[word] - n, len(papers) - size
            if rest and n * rest > others * size:
                ranked.append((-round(likelihood_ratio([[n, size - n], [others, rest - others]]), 6), word, n, others))
        for rank, (score, word, n, others) in enumerate(sorted(ranked)[:25], 1):
            r = got[category, rank]
            assert r["score"] == pytest.approx(-score, abs=2e-6)
            assert (r["word"], r["papers"], r["others"]) == (word, n, others)
            seen += 1
    assert seen == len(got) > 0


def test_one_category_has_no_key_terms(spark):
    papers = spark.createDataFrame([("a", "t", "one two", "x"), ("b", "t", "two", "x")], PAPERS)
    assert S.category_key_terms(papers).count() == 0


def test_topics_part_texts_by_their_words(spark):
    """Abstracts made up from two separate vocabularies."""
    rows = [(f"{k}{i}", "", " ".join(f"{k}{(i * j) % 7}" for j in range(1, 12)) + " the", "") for k in ("sea", "sky") for i in range(20)]
    papers = spark.createDataFrame([*rows, ("none", "", "", ""), ("null", "", None, "")], PAPERS)
    got = {r["paper_id"]: r for r in S.paper_topics(papers, topics=2).collect()}
    assert len(got) == 42 and got["none"]["topic"] is None and got["null"]["name"] is None
    for kind in ("sea", "sky"):
        own = {(r["topic"], r["name"]) for p, r in got.items() if p.startswith(kind)}
        assert len(own) == 1 and all(word.startswith(kind) for word in own.pop()[1].split(", "))
    assert {r["topic"] for r in S.paper_topics(papers.limit(0)).collect()} == set()


def test_topics_take_the_words_of_each_abstract_once(spark):
    read = spark.sparkContext.accumulator(0)

    @udf("string")
    def seen(text):
        read.add(1)
        return text

    rows = [(f"p{i}", f"{'sea' if i % 2 else 'sky'} word{i % 5} word{i % 3}") for i in range(30)]
    papers = spark.createDataFrame(rows, "paper_id string, abstract string").select("paper_id", seen("abstract").alias("abstract"))
    assert S.paper_topics(papers, topics=2).count() == len(rows)
    assert read.value == len(rows)
