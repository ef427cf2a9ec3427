import numpy as np

from feedloom.llm.neighbours import CollisionIndex, nearest


def plain(rows, asked, k):
    for q, v in asked:
        scores = sorted(((-float((np.array(w) * v).sum()), i) for i, w in rows if i != q))[:k]
        yield from ((q, r, i, -s) for r, (s, i) in enumerate(scores, 1))


def test_recall_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr("feedloom.llm.neighbours.SHARD", 1500)
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((30, 32))
    data = rng.standard_normal((3000, 32)) * rng.uniform(0.5, 2, (3000, 1))
    data[::3] = centres[rng.integers(0, 30, 1000)] + 0.1 * data[::3]
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    asked = table.where("vec_id % 50 = 0")
    got = {(r.query_id, r.vec_id): r.score for r in nearest(table, asked).collect()}
    expected = {(q, i): s for q, _, i, s in plain(rows, [r for r in rows if r[0] % 50 == 0], 20)}
    assert len(got) == len(expected)
    assert len(got.keys() & expected.keys()) >= 0.9 * len(expected)
    assert all(abs(got[p] - expected[p]) < 1e-9 for p in got.keys() & expected.keys())


def test_recall_when_all_vectors_are_far_apart():
    data = np.random.default_rng(1).standard_normal((500, 64))
    data /= np.linalg.norm(data, axis=1, keepdims=True)
    products = data @ data.T
    np.fill_diagonal(products, -np.inf)
    best = np.argsort(-products, axis=1)[:, :20]
    found = CollisionIndex(np.arange(500), data, 1.0).search(np.arange(500), data, 20)
    assert sum(len(np.intersect1d(ids, best[own])) for own, ids, _ in found) >= 0.98 * best.size


def test_ties_and_odd_vectors(spark):
    rows = [(i, [1.0, 0.0]) for i in range(6)] + [(6, [0.5, 1.0]), (7, None), (8, [0.0, 0.0]), (9, [1.0, None])]
    rows += [(10, [float("nan"), 1.0]), (11, [float("inf"), 1.0]), (12, []), (13, [1.0]), (14, [-3.0, 0.0])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, shard string")
    good = [(i, v) for i, v in rows if i in (*range(7), 14)]
    for k in (3, 20):
        assert [tuple(r) for r in nearest(table, table, k).orderBy("query_id", "rank").collect()] == sorted(plain(good, good, k))
    assert nearest(table.limit(0), table, 3).count() == 0
    assert nearest(table, table.limit(0), 3).count() == 0


def test_vectors_far_from_a_query_are_not_all_verified():
    rng = np.random.default_rng(2)
    data = rng.standard_normal((8000, 64))
    data[:600] += np.repeat(rng.standard_normal((20, 64)), 30, axis=0)
    data /= np.linalg.norm(data, axis=1, keepdims=True)
    verified = []

    class Watched(np.ndarray):
        def __getitem__(self, rows):
            verified.append(len(rows))
            return np.asarray(self)[rows]

    index = CollisionIndex(np.arange(8000), data, 1.0)
    index.vectors = data.view(Watched)
    asked = np.arange(0, 600, 10)
    products = data[asked] @ data.T
    products[np.arange(60), asked] = -np.inf
    best = np.argsort(-products, axis=1)[:, :20]
    found = [ids for _, ids, _ in index.search(asked, data[asked], 20)]
    assert sum(len(np.intersect1d(a, b)) for a, b in zip(found, best)) >= 0.95 * best.size
    assert sum(verified) < 0.8 * len(data) * len(asked)
