import pyarrow as pa
from pyspark.sql import functions as F

from feedloom.llm.common import BATCH_BYTES, stored


def test_long_texts_go_to_tasks_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.num_rows]), pa.array([batch.nbytes])], names=["n", "bytes"])

    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    texts = spark.range(0, 4000, 1, 1).select(F.repeat(F.lit("x"), 10_000).alias("text"))
    found = stored(texts.mapInArrow(sizes, "n long, bytes long"), "batches").collect()
    assert sum(r.n for r in found) == 4000 and max(r.bytes for r in found) < 1.5 * BATCH_BYTES
    assert spark.conf.get(key) == before
