"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.common import stored


def _to_least(pairs: DataFrame) -> DataFrame:
    """For pairs (u, v): u and the least of u and its v, as (u, least)."""
    return pairs.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("least"))


def _edges(df: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller end, without loops."""
    return (
        df.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u <> v").distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``edges`` (u long, v long).

    ``component`` is the smallest node reachable. Each round links every node's
    larger neighbours, then its smaller ones, to the smallest node it knows, until
    all edges point straight at their component's smallest node. Minima are
    aggregated before each shuffle, and the joins on a hub can be split, so that a
    component of any size needs no group in one task. Edges with a null end are
    ignored; an empty table gives an empty result.
    """
    now = stored(_edges(edges.where("u IS NOT NULL AND v IS NOT NULL")), "components")
    while True:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _edges(
            both.where("v > u").join(_to_least(both), "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        )
        low = _to_least(large)
        small = large.join(low, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        after = stored(_edges(small.unionByName(low.select("u", F.col("least").alias("v")))), "components")
        ends = after.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
            after.select(F.col("v").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
        )
        # Nodes that don't yet point at one least node which itself points nowhere.
        unsettled = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 OR up = 1 AND down = 1")
        now = after
        if unsettled.isEmpty():
            return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
