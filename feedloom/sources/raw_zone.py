"""The raw zone: tables stored as partitioned Parquet or JSON Lines files.

Tables are written with their schema fixed and read back with the same schema,
never inferred. A partition folder cannot tell an empty string from null (both
become the default partition), so the partition key is a copy of the column
and the column itself stays in the files: the read-back is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PART_SUFFIX = "_part"


def write_raw_zone(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    fmt: str = "parquet",
    salt_buckets: int = 16,
    salt_by: list | None = None,
    max_records_per_file: int = 1_000_000,
) -> None:
    """Write ``df`` to folder ``path``, replacing what a previous write left there.

    With ``partition_by``, rows are clustered by that column and a hash salt (of
    ``salt_by``, default every column) before writing: each partition value is
    written by at most ``salt_buckets`` tasks, so a value holding a large share of
    the rows is still written in parallel, and no task writes many small files.
    """
    writer_df = df
    if partition_by:
        key = partition_by + PART_SUFFIX
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in (salt_by or df.columns)]), F.lit(salt_buckets))
        writer_df = df.withColumn(key, F.col(partition_by)).repartition(F.col(key), salt)
        writer = writer_df.write.mode("overwrite").partitionBy(key)
    else:
        writer = writer_df.write.mode("overwrite")
    writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "json":
        writer.option("ignoreNullFields", "false").json(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")


def read_raw_zone(
    spark: SparkSession, path: str, schema: T.StructType | str, partition_by: str | None = None, fmt: str = "parquet", only: list[str] | None = None
) -> DataFrame:
    """Read a raw-zone table with its fixed schema (the partition key copy is dropped).

    ``only`` names the values of the partition column to read; the folders of others are not opened.
    """
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    full = schema
    if partition_by:
        full = T.StructType(schema.fields + [T.StructField(partition_by + PART_SUFFIX, T.StringType())])
    reader = spark.read.schema(full)
    df = reader.parquet(path) if fmt == "parquet" else reader.json(path)
    if only is not None:
        # The default folder holds empty texts and nulls alike, so rows are filtered as well.
        key = F.col(partition_by + PART_SUFFIX)
        df = df.where((key.isin(only) | key.isNull() if "" in only else key.isin(only)) & F.col(partition_by).isin(only))
    return df.select(*[f.name for f in schema.fields])


def raw_zone_roundtrip(df: DataFrame, path: str, partition_by: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Store ``df`` in the raw zone and return it read back from there."""
    write_raw_zone(df, path, partition_by, fmt)
    return read_raw_zone(df.sparkSession, path, df.schema, partition_by, fmt)
