"""Session helpers: where jobs may write, and run folders.

Jobs that store tables (the harvest, the raw zone, stream checkpoints) write under
the shared folder that the cluster names in ``spark.checkpoint.dir`` (or the
context's checkpoint folder). A machine-local folder would not survive the loss
of an executor, so on a cluster one must be configured; only a local-mode
session without one gets a fresh temporary folder.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder configured for this session, without a trailing slash."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "No shared folder is configured: set spark.checkpoint.dir "
            "(or SparkContext.setCheckpointDir) to a folder every executor can reach."
        )
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder name under the shared folder for one run of ``job``.

    Nothing is created here; Spark's writers create it. Each run gets its own
    folder, so reruns never see files from an earlier run.
    """
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/feedloom/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def spread(df, min_partitions: int | None = None):
    """Round-robin ``df`` over the cluster when it arrives in fewer partitions than cores.

    Raw pages and bodies are few, large rows; a source written as one file would
    otherwise be parsed by a single task. Inputs that already have enough
    partitions are left alone, so a large table gets no extra shuffle.
    """
    if df.isStreaming:
        return df
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    try:
        partitions = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access (for example Spark Connect) keep their plan
        return df
    if partitions < target:
        return df.repartition(target)
    return df
