"""Feed pages saved as files (one response body per file), read as raw page rows.

Useful to replay a harvest from disk: every file under a folder becomes one row
shaped like the raw page store, with the file path as its URL, the file's
modification time as its fetch time and status 200. Category and offset are
taken from the file name when it follows ``<category>__<start>.xml``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_saved_pages(spark: SparkSession, path: str, glob: str = "*.xml") -> DataFrame:
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(path)
    name = F.regexp_extract("path", r"([^/]+)$", 1)
    stem = F.regexp_replace(name, r"\.[^.]*$", "")
    named = stem.rlike(r"^.+__\d+$")
    return files.select(
        F.xxhash64("path").alias("page_id"),
        F.when(named, F.regexp_extract(stem, r"^(.+)__\d+$", 1)).alias("category"),
        F.when(named, F.regexp_extract(stem, r"__(\d+)$", 1).try_cast("bigint")).alias("start"),
        F.lit(None).cast("bigint").alias("max_results"),
        F.col("path").alias("url"),
        F.col("modificationTime").alias("fetched_at"),
        F.lit(200).alias("status"),
        F.col("content").alias("body"),
        F.lit(None).cast("string").alias("error"),
    )
