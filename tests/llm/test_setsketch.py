import random
import re

import numpy as np
import pyarrow as pa
import pytest

from feedloom.llm import setsketch
from feedloom.llm.setsketch import BAND, REGISTERS, may_reach, shingle_sets, similar_documents, sketches
from tests.llm.samples import documents, sentence, texts


def plain_set(text, shingle):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))} if words else set()


def plain_components(sets, percent):
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


def near_copies(count=150, seed=2):
    """Invented copies of one text, each with some words of its own; many pairs lie close to the bound."""
    rng = random.Random(seed)
    base = sentence(rng, 60).split(" ")
    out = []
    for i in range(count):
        words = list(base)
        for at in rng.sample(range(60), rng.choice([1, 2, 3, 4, 6])):
            words[at] = f"own{i}x{at}"
        out.append(" ".join(words))
    return out


@pytest.mark.parametrize("tile", [4096, 16])
def test_components_equal_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(setsketch, "TILE", tile)
    monkeypatch.setattr(setsketch, "STAR", tile)
    small = ["a b c d e f", "a b c d e", "x", "X", "x x x", "a b c d e f g"]
    rows = texts() + near_copies() + small
    sets = {7 * i: plain_set(t, 2) for i, t in enumerate(rows)}
    expected = plain_components(sets, 80)
    got = similar_documents(documents(spark, rows), 2, 0.8).collect()
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(s) for i, s in sets.items()}
    assert {r.doc_id: r.component_id for r in got} == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_documents_without_ids_and_no_documents(spark):
    one, two = "a b c d e f", "g h i j k l"
    rows = [(None, one), (3, one), (3, one), (None, two), (None, None), (5, "")]
    got = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got), key=str) == sorted(
        [(None, 5, 3, False), (3, 5, 3, True), (3, 5, 3, True), (None, 5, None, True), (None, 0, None, True), (5, 0, 5, True)], key=str
    )
    assert similar_documents(documents(spark, [])).count() == 0


@pytest.mark.parametrize("n", [9, 450])
def test_bands_and_estimates_behave_as_the_similarity_says(n):
    """Pairs of invented sets that share eight ninths of their members have similarity 0.8."""
    rng = np.random.default_rng(n)
    shared, own = n * 8 // 9, n // 9
    keys = []
    for _ in range(400):
        both = rng.integers(0, 2**50, shared, dtype=np.uint64)
        keys += [np.r_[both, rng.integers(0, 2**50, own, dtype=np.uint64)] for _ in range(2)]
    rows = sketches(np.concatenate(keys), np.full(800, shared + own))
    a, b = rows[::2], rows[1::2]
    size = np.full(400, shared + own)
    bands = (a == b).reshape(400, -1, BAND).all(axis=2)
    assert abs((a == b).mean() - 0.8) < 0.02 and abs(bands.mean() - 0.8**BAND) < 0.03
    assert bands.any(axis=1).all()
    assert may_reach(a, b, size, size, 0.8).all()
    assert not may_reach(a, np.roll(b, 1, axis=0), size, size, 0.8).any()


def test_registers_of_a_union_are_the_maxima():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 2**50, (2, 30), dtype=np.uint64)
    parts = sketches(np.r_[a, b], np.array([30, 30]))
    assert (sketches(np.r_[a, b], np.array([60]))[0] == parts.max(axis=0)).all() and parts.shape == (2, REGISTERS)


def test_shingles_of_odd_texts():
    keys, sizes = shingle_sets(pa.array(["", "a", "a b a b a", " A\tb\n", "é é é"]), 2)
    assert sizes.tolist() == [0, 1, 2, 1, 1] and keys[3] in keys[1:3]
