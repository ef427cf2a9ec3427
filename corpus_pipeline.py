"""From raw documents to training sequences: five stages, each stored before the next begins.

Every stage takes (spark, docs, root), where ``root`` holds the tables, and returns the
documents that it keeps, with their columns; the last returns packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedloom.llm.common import stored
from feedloom.llm.packing import packed_sequences
from feedloom.llm.quality import good_documents
from feedloom.llm.queries import held_out
from feedloom.llm.simhash import without_near_duplicates
from feedloom.llm.suffixes import cut_texts
from feedloom.llm.toxicity import fit, without_toxic


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return good_documents(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that a classifier trained on the labelled ones calls toxic."""
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out(5))
    return without_toxic(docs, fit(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ in few bits."""
    return without_near_duplicates(docs, shingle=4, max_bits=4)


def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut out strings of 200 bytes or more that occur more than once."""
    return cut_texts(docs, length=200)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode the texts and pack them into sequences of 2,048 tokens."""
    return packed_sequences(docs)


STAGES = [
    ("quality rules", keep_good),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated strings", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"pipeline-{name.replace(' ', '-')}")
    return docs
