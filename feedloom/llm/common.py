"""What the corpus operators share: stored tables, text batches, words and rolling hashes."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.session import new_run_dir


#: Bytes of the batches in which rows go to Python tasks: by number alone, those of long texts would be large.
BATCH_BYTES = 8 << 20


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs started within send at most about ``BATCH_BYTES`` at a time to Python tasks."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back.

    This cuts the lineage: a lost executor later costs a read, not a rerun.
    """
    path = new_run_dir(df.sparkSession, job)
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int = 4 << 20, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each take about ``max_bytes``; a null text becomes ''.

    A longer text comes alone and whole.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        i = batch.schema.get_field_index(column)
        batch = batch.set_column(i, column, pc.fill_null(batch.column(i).cast(pa.string()), ""))
        ends = np.cumsum(pc.binary_length(batch.column(i)).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The runs of characters other than ASCII white space in all ``texts``, and how many each text has."""
    lists = pc.ascii_split_whitespace(texts)
    owner = pc.list_parent_indices(lists)
    words = lists.flatten()
    real = pc.not_equal(words, "")
    owner = owner.filter(real).to_numpy(zero_copy_only=False)
    return words.filter(real), np.bincount(owner, minlength=len(texts)).astype(np.int64)


#: Bits of the maps that tell which keys a table may hold: their size doesn't grow with it.
MAP_BITS = 1 << 26


def bitmap(keys: DataFrame) -> np.ndarray:
    """A map of ``MAP_BITS`` bits in which those of all ``key`` (long, a hash) are set."""
    slot = F.col("key").bitwiseAND(F.lit(MAP_BITS - 1)) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    bits = np.zeros((MAP_BITS // 32768, 4096), np.uint8)
    for part, some in parts.collect():  # one row for each 32,768 bits
        bits[part - 1] = np.frombuffer(some, np.uint8)
    return bits.ravel()


def in_map(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the bit of each key (uint64) is set; a few bits are those of other keys."""
    at = keys & np.uint64(MAP_BITS - 1)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def with_keys_in(df: DataFrame, bits: np.ndarray) -> DataFrame:
    """The rows of ``df`` whose ``key`` is in a map, and a few others, to join less afterwards."""
    shared = df.sparkSession.sparkContext.broadcast(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(in_map(shared.value, batch.column("key").to_numpy().view(np.uint64))))

    return df.mapInArrow(run, df.schema)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class RollingHash:
    """64-bit polynomial hashes of any substring of a byte string, from one prefix sum.

    The sums wrap at 2**64; the base is odd, so it has an inverse there and a
    substring's hash doesn't depend on where it stands.
    """

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.values = rng.integers(0, 2**64, 256, dtype=np.uint64)
        self.base = int(rng.integers(2**60, 2**63)) * 8 + 5 & (2**64 - 1)
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if n > len(self.powers):
            for name, base in (("powers", self.base), ("inverses", pow(self.base, -1, 2**64))):
                steps = np.full(2 * n, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))

    def prefix(self, data: np.ndarray) -> np.ndarray:
        """Prefix sums of ``data`` (uint8), for :meth:`between`."""
        self._grow(len(data) + 1)
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.powers[: len(data)], out=out[1:])
        return out

    def between(self, prefix: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Hashes of the substrings [start, stop)."""
        return mixed((prefix[stop] - prefix[start]) * self.inverses[start])
