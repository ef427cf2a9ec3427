"""The papers table as it was at any moment.

The papers table keeps each paper's best copy among those fetched so far. Following that winner over the fetch
times gives every state that a paper had, and how long it held.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions import utc_date
from feedloom.operators.papers import PAPER_COLUMNS

HISTORY_COLUMNS = ["paper_id", "valid_from", "valid_to", *PAPER_COLUMNS[1:]]


def paper_history(entries: DataFrame) -> DataFrame:
    """Every state of each paper with the span in which it held: ``valid_from`` up to, not including, ``valid_to``.

    ``entries`` is the stored table of cleaned copies that the harvest writes. A fetch that changes nothing about a paper
    adds no state; one that brings an earlier state back adds a new one. The current state has a null ``valid_to``.

    Only a digest of each copy takes part in finding the states; their text is joined afterwards. The copies of a day are followed
    apart from those of other days, each starting from the winner of the days before, so that a paper on very many
    pages isn't followed by one task.
    """
    choice = F.struct("updated", "fetched_at", (-F.col("page_id")).alias("page"), (-F.col("position")).alias("position"))
    digest = F.sha2(F.to_json(F.struct(*PAPER_COLUMNS), {"ignoreNullFields": "false"}), 256)
    copies = entries.select("paper_id", "fetched_at", F.struct(choice.alias("choice"), digest.alias("digest")).alias("copy"))
    moments = copies.groupBy("paper_id", utc_date("fetched_at").alias("day"), "fetched_at").agg(F.max("copy").alias("copy"))

    days = moments.groupBy("paper_id", "day").agg(F.max("copy").alias("copy"))
    earlier = Window.partitionBy("paper_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select("paper_id", "day", F.max("copy").over(earlier).alias("before"))
    in_day = Window.partitionBy("paper_id", "day").orderBy("fetched_at")
    winner = F.greatest(F.max("copy").over(in_day.rowsBetween(Window.unboundedPreceding, 0)), F.col("before"))
    followed = moments.join(before, ["paper_id", "day"]).withColumn("winner", winner)
    last = F.coalesce(F.lag("winner").over(in_day), F.col("before"))
    changes = followed.withColumn("last", last).where(~F.col("winner.digest").eqNullSafe(F.col("last.digest")))

    spans = changes.select(
        "paper_id",
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(Window.partitionBy("paper_id").orderBy("fetched_at")).alias("valid_to"),
        (-F.col("winner.choice.page")).alias("page_id"),
        (-F.col("winner.choice.position")).alias("position"),
    )
    return spans.join(entries.select("page_id", "position", *PAPER_COLUMNS[1:]), ["page_id", "position"]).select(*HISTORY_COLUMNS)
