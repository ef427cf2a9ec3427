import collections
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import udf

from feedloom.llm import phrases
from feedloom.llm.phrases import Trie, collocations


def plain_collocations(rows, top, least, covered):
    """All rules as they read, over counters."""
    counts, totals = collections.defaultdict(collections.Counter), collections.Counter()
    for text, lang in rows:
        lang = lang if lang is not None else "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for n in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        found = []
        for phrase, a in f.items():
            if len(phrase) < 2 or a < least:
                continue
            longer = [n for p, n in f.items() if len(p) == 3 and n >= least and len(phrase) == 2 and phrase in (p[:2], p[1:])]
            if any(100 * n >= covered * a for n in longer):
                continue
            cuts = [(1000000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            found.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def invented(seed=3):
    rng = random.Random(seed)
    words = [*"abcdefgh", "New", "YORK", "é", "漢", "x\x1cy", "of", "the"]
    weights = [1 / (i + 1) for i in range(len(words))]
    rows = []
    for i in range(60):
        parts = rng.choices(words, weights, k=rng.randint(0, 60))
        for at in range(0, len(parts), 7):
            parts[at:at] = rng.choice([["New", "york", "city"], ["a", "a", "a"], ["."], ["ice,"], ["hot", "\t", "dog"], []])
        rows.append((" ".join(parts), rng.choice(["en", "en", "fr", None])))
    return [*rows, (None, "en"), ("", None), (" .\n; ", "de"), *rows[:3]]


@pytest.mark.parametrize("top, least, held", [(2000, 10, 1 << 20), (5, 2, 300)])
def test_collocations_equal_plain_counting(spark, monkeypatch, top, least, held):
    monkeypatch.setattr(phrases, "PHRASES", held)
    rows = invented()
    docs = spark.createDataFrame([(t, l, 1, "k") for t, l in rows], "text string, lang string, n int, key string").repartition(4)
    got = sorted(map(tuple, collocations(docs, top, least).collect()))
    assert got == plain_collocations(rows, top, least, 50)
    assert got


def test_no_texts(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_scores_beyond_64_bits(spark):
    row = spark.createDataFrame([(3_000_000_000, 5_000_000_000, 4_000_000_000)], "n long, l long, r long")
    assert row.select(phrases._score("n", "l", "r")).first()[0] == 1_000_000 * 3_000_000_000**2 // (5_000_000_000 * 4_000_000_000)


def test_trie_holds_phrases_with_many_followers():
    rng = np.random.default_rng(1)
    words = np.unique(rng.integers(1, 2**63, 3000, dtype=np.uint64))
    pairs = np.stack([np.repeat(words[:3], len(words)), np.tile(words, 3), np.zeros(3 * len(words), np.uint64)], axis=1)
    some = np.unique(words[rng.integers(0, len(words), (4000, 3))], axis=0)
    listed = np.concatenate([pairs, some])
    trie = Trie.build(listed)
    text = np.concatenate([p[p != 0] for p in listed])
    sizes = (listed != 0).sum(axis=1)
    at = phrases.Positions(text, np.repeat(np.arange(len(listed)), sizes), *[None] * 4)
    met = np.bincount(trie.reached(at), minlength=len(listed))
    known = {tuple(p[p != 0]) for p in listed}
    expected = collections.Counter(
        tuple(p[p != 0][i : i + n]) for p in listed for n in (2, 3) for i in range((p != 0).sum() - n + 1)
        if tuple(p[p != 0][i : i + n]) in known
    )
    assert met.tolist() == [expected[tuple(p[p != 0])] for p in listed]


def test_texts_are_read_once_for_all_tries(spark, monkeypatch):
    monkeypatch.setattr(phrases, "PHRASES", 300)
    read = spark.sparkContext.accumulator(0)

    @udf("string")
    def seen(text):
        read.add(1)
        return text

    rows = invented()
    docs = spark.createDataFrame(rows, "text string, lang string").select(seen("text").alias("text"), "lang")
    assert collocations(docs, 5, 2).count()
    assert read.value == 2 * len(rows)  # for the words, then for the phrases
