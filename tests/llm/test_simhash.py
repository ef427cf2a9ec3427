import re

import numpy as np
import xxhash

from feedloom.llm.components import connected_components
from feedloom.llm.simhash import _join_up, close_pairs, link_fingerprints, near_duplicates, without_near_duplicates
from tests.llm.samples import documents, texts


def plain_fingerprint(text, shingle=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, radius):
    group = {i: i for i in prints}
    for a in prints:
        for b in prints:
            if bin(prints[a] ^ prints[b]).count("1") <= radius:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


def test_near_duplicates_equal_brute_force(spark):
    rows = texts() + texts(8)[:5]
    prints = {7 * i: plain_fingerprint(t) for i, t in enumerate(rows)}
    for radius in (0, 4, 7):
        expected = plain_components(prints, radius)
        got = near_duplicates(documents(spark, rows), 4, radius).collect()
        assert {r.doc_id: r.fingerprint for r in got} == {i: f"{p:016x}" for i, p in prints.items()}
        assert {r.doc_id: r.component_id for r in got} == expected


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark)
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    groups = {r.component_id for r in near_duplicates(docs).collect()}
    assert sorted(r.doc_id for r in kept.collect()) == sorted(groups)
    assert without_near_duplicates(docs.limit(0)).count() == 0


def test_documents_without_an_id_stay_unless_they_repeat_others(spark):
    one, two, three = (" ".join(f"{word}{i}" for i in range(40)) for word in ("a", "b", "c"))
    rows = [(1, one, "x"), (None, one, "x"), (None, two, "y"), (None, two, "y"), (None, three, "z"), (4, "alone", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string").repartition(3)
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(1, one, "x"), (None, two, "y"), (None, three, "z"), (4, "alone", "x")], key=str
    )


def test_bit_planes_find_every_close_pair():
    rng = np.random.default_rng(3)
    bits = rng.integers(0, 2**64, 12, dtype=np.uint64)[rng.integers(0, 12, 700)]
    for _ in range(5):
        bits = bits ^ (np.uint64(1) << rng.integers(0, 64, 700).astype(np.uint64))
    stop = np.where(np.arange(700) < 500, 500, 700)
    got = {(i, j) for a, b in close_pairs(bits, stop, 4) for i, j in zip(a.tolist(), b.tolist())}
    apart = np.bitwise_count(bits[:, None] ^ bits[None])
    assert got == {(i, j) for i in range(700) for j in range(i + 1, stop[i]) if apart[i, j] <= 4}


def test_links_reach_across_buckets_and_tiles(spark, monkeypatch):
    monkeypatch.setattr("feedloom.llm.simhash.TILE", 16)
    rng = np.random.default_rng(4)
    bits = np.unique(np.array([0, 2**63 + 5], np.uint64)[rng.integers(0, 2, 150)] ^ (np.uint64(1) << rng.integers(0, 64, 150).astype(np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 150).astype(np.uint64)))
    nodes = spark.createDataFrame([(i, int(b)) for i, b in enumerate(bits.view(np.int64))], "node long, bits long")
    got = {r.node: r.component for r in connected_components(link_fingerprints(nodes, 4)).collect()}
    expected = plain_components(dict(enumerate(bits.tolist())), 4)
    assert {i: got.get(i, i) for i in expected} == expected


def test_components_of_a_long_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 60)] + [(300, None), (400, 400)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 5 for i in range(5, 60)}


def test_join_up_merges_trees():
    assert _join_up(np.arange(5), np.array([3, 4]), np.array([4, 1])).tolist() == [0, 1, 2, 1, 1]
