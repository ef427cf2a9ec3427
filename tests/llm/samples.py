"""Small invented texts for the corpus tests: copies, near copies, odd and empty rows."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ka lo mi ter an du ß é 漢 sto ver in".split()


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


def texts(seed: int = 5) -> list[str | None]:
    rng = random.Random(seed)
    base = [sentence(rng, n) for n in (3, 20, 60, 90, 150, 400)]
    passage = sentence(rng, 70)
    near = base[5].split(" ")
    near[17] = "CHANGED"
    return [
        *base,
        None,
        "",
        " \t\n",
        base[3],
        base[3],
        " ".join(near),
        sentence(rng, 30) + "\n" + passage + "\n" + sentence(rng, 30),
        passage + "." + sentence(rng, 25),
        "x" * 700,
        "Da Da da\x0bDA " * 120,
        "one word\x00 #*$ | <b>",
    ]


def documents(spark: SparkSession, rows: list[str | None] | None = None) -> DataFrame:
    """doc_id, text, and columns whose names clash with those that operators use inside."""
    rows = texts() if rows is None else rows
    return spark.createDataFrame(
        [(7 * i, t, "x", None) for i, t in enumerate(rows)], "doc_id long, text string, bucket string, count int"
    ).repartition(3)
