"""Nearest vectors by largest inner product, with collision-counting hashing.

Each vector is projected on random lines. A query opens a window around its own projection on
each line and widens all of them with the distance of the nearest vectors found so far (virtual rehashing: no bucket is
ever built anew). Vectors that lie in enough windows at once are verified with their exact inner product.

Vectors are first lifted to unit length by one more dimension, so that the largest inner
product is the smallest distance. The index is cut into shards and the queries into
blocks; each pair of them is one task of bounded size.
"""

from __future__ import annotations

from math import erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LINES = 64
#: Half width of the first windows, and of the last ones as a multiple of the k-th distance found, between unit vectors.
FIRST, WIDTH = 0.8, 1.5
#: For each vector asked for, so many with the most collisions are verified to find that distance.
TRIED = 40
#: A vector at that distance is verified unless it collides so many standard errors less often than it should.
ERRORS = 2.5
SHARD, BLOCK = 16_384, 4_096


def _cells(projected: np.ndarray) -> np.ndarray:
    """Projections of unit vectors in steps of 1/32; the outermost cells hold all beyond them."""
    return np.clip(np.floor(projected * 32 + 128), 0, 255).astype(np.uint8)


class CollisionIndex:
    """Projections of some vectors (rows of ``vectors``), none longer than ``longest``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float):
        self.ids, self.vectors = ids, vectors
        unit = vectors / longest
        lift = np.sqrt(np.maximum(0, 1 - np.einsum("ij,ij->i", unit, unit)))
        self.lines = np.random.default_rng(11).standard_normal((vectors.shape[1] + 1, LINES))
        self.cells = np.ascontiguousarray(_cells(np.column_stack([unit, lift]) @ self.lines).T)
        self.longest = longest

    def collisions(self, at: np.ndarray, radius: float) -> np.ndarray:
        """On how many lines each vector lies within ``radius`` of the projections ``at``."""
        low, high = _cells(at - radius)[:, None], _cells(at + radius)[:, None]
        return (self.cells - low <= high - low).view(np.int8).sum(axis=0, dtype=np.int8)

    def search(self, own: np.ndarray, queries: np.ndarray, k: int):
        """For each query the ids and scores of its ``k`` nearest found, leaving out its own id."""
        length = np.sqrt(np.einsum("ij,ij->i", queries, queries))
        at = (queries / length[:, None]) @ self.lines[:-1]
        for i, query in enumerate(queries):
            radius, distance, itself = FIRST, np.inf, self.ids == own[i]
            while True:
                counts = self.collisions(at[i], radius)
                counts[itself] = -1
                with_more = np.bincount(counts + 1, minlength=LINES + 2)[:0:-1].cumsum()
                need = max(0, LINES - int(np.searchsorted(with_more, TRIED * k)))
                found = np.flatnonzero(counts >= need)
                if len(found) <= k:
                    break
                least = np.partition(self.vectors[found] @ query, len(found) - k)[len(found) - k]
                distance = min(distance, sqrt(max(0.0, 2 - 2 * least / (self.longest * length[i]))))
                if radius >= WIDTH * distance:
                    share = erf(radius / max(distance, 1e-9) / sqrt(2))
                    need = min(need, max(0, share * LINES - ERRORS * sqrt(share * (1 - share) * LINES)))
                    found = np.flatnonzero(counts >= need)
                    break
                radius = WIDTH * distance
            products = self.vectors[found] @ query
            if len(found) > k:
                # Summed row by row below, so that equal vectors get equal scores.
                least = np.partition(products, len(found) - k)[len(found) - k]
                found = found[products >= least - 1e-9 * max(1.0, abs(least))]
            scores = (self.vectors[found] * query).sum(axis=1)
            best = np.lexsort((self.ids[found], -scores))[:k]
            yield own[i], self.ids[found[best]], scores[best]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` nearest vectors found for each query.

    Both tables have ``vec_id`` and ``embedding`` (an array of numbers). Nearest is the largest inner
    product, in double precision; ties go to the smaller vec_id. A query never finds its own id.
    Vectors that are null, zero, of a rarer length or hold a null or non-finite part
    take no part. Repeated rows are found as often as they occur.
    """
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    def valid(df: DataFrame) -> DataFrame:
        df = df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v"))
        return df.where(F.forall("v", number) & F.exists("v", lambda x: x != 0) & F.col("vec_id").isNotNull())

    rows, asked = valid(vectors), valid(queries)
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    size, longest, count = rows.select(F.mode(F.size("v")), F.max(length), F.count("*")).first()
    rows, asked = (df.where(F.size("v") == F.lit(size or 0)) for df in (rows, asked))
    shards, blocks = -(-count // SHARD) or 1, -(-asked.count() // BLOCK) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = rows.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), every(blocks).alias("block"))
    asked = asked.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), every(shards).alias("shard"))

    def matrix(table: pa.Table) -> np.ndarray:
        return np.asarray(table["v"].combine_chunks().flatten()).reshape(table.num_rows, -1)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]]
        if left.num_rows and right.num_rows:
            index = CollisionIndex(left["vec_id"].to_numpy(), matrix(left), longest)
            for query, ids, scores in index.search(right["vec_id"].to_numpy(), matrix(right), k):
                for column, values in zip(out, (np.full(len(ids), query), ids, scores)):
                    column.append(values)
        return pa.table([np.concatenate(c) for c in out], names=["query_id", "vec_id", "score"])

    found = rows.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(
        search, "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
