import random
from collections import Counter

import numpy as np
import pytest

from feedloom.llm.suffixes import cut_texts, multikey_order, without_repeats
from tests.llm.samples import documents, sentence, texts


def plain_removal(rows, length):
    data = [(t or "").encode() for t in rows]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        hit = np.zeros(len(d) + 2, bool)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                hit[i + 1 : i + 1 + length] = True
        runs = int((hit[1:] & ~hit[:-1]).sum())
        kept = bytes(b for b, h in zip(d, hit[1:]) if not h)
        yield len(d), int(hit.sum()), runs, kept


def patched(seed):
    """Passages cut, shifted and joined anew, so that matches end everywhere."""
    rng = random.Random(seed)
    base = [sentence(rng, 200) for _ in range(4)]
    rows = []
    for _ in range(60):
        parts = []
        for _ in range(rng.randint(1, 4)):
            b = rng.choice(base)
            i = rng.randrange(len(b))
            parts.append(b[i : i + rng.randint(20, 260)])
        rows.append(rng.choice(["", "a", " "]).join(parts))
    return rows


@pytest.mark.parametrize("crowd", [50_000, 3])
def test_removal_equals_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr("feedloom.llm.suffixes.CROWD", crowd)
    for rows, length in ((texts(), 200), (patched(1), 200), (patched(2), 70)):
        got = {r.row.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeats(documents(spark, rows), length).collect()}
        assert got == {7 * i: e for i, e in enumerate(plain_removal(rows, length))}


def test_texts_are_cut_and_columns_stay(spark):
    # "é" and "è" share their first byte, so one repeated run ends within a character.
    passage = sentence(random.Random(9), 60)
    rows = [*texts(), passage + "é", passage + "è"]
    docs = documents(spark, rows)
    got = cut_texts(docs)
    assert got.columns == docs.columns
    expected = {7 * i: k.decode(errors="ignore") for i, (_, _, _, k) in enumerate(plain_removal(rows, 200))}
    assert {r.doc_id: r.text for r in got.collect()} == expected
    assert cut_texts(docs.limit(0)).count() == 0


def test_rows_with_one_id_are_told_apart(spark):
    rng = random.Random(1)
    a, b = sentence(rng, 80), sentence(rng, 90)
    docs = spark.createDataFrame([(1, a), (1, b), (None, b), (2, "x" + a[5:])], "doc_id long, text string")
    got = sorted((r.row.doc_id or 0, r.n_bytes, r.n_removed) for r in without_repeats(docs).collect())
    n, m = len(a.encode()), len(b.encode())
    cut = len(a[5:].encode())
    assert got == sorted([(0, m, m), (1, m, m), (1, n, cut), (2, cut + 1, cut)])


def test_multikey_order_sorts_and_counts_shared_bytes():
    rng = np.random.default_rng(2)
    strings = [bytes(rng.integers(0, 2, 24).astype(np.uint8)) for _ in range(300)] + [b"\1" * 24] * 3
    group = rng.integers(0, 3, len(strings))
    words = np.frombuffer(b"".join(strings), ">u8").reshape(-1, 3).astype(np.uint64)
    order, shared = multikey_order(group, words)
    ranked = [(int(group[i]), strings[i]) for i in order]
    assert ranked == sorted(ranked)
    for (g, a), (h, b), n in zip(ranked, ranked[1:], shared[1:]):
        assert n == (-1 if g != h else next((i for i in range(24) if a[i] != b[i]), 24))
