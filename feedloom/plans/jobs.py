"""Jobs with side effects: the harvest, buffered and streamed inference, and the
streaming assembly. Each writes what it produces before later steps read it, so
re-executed tasks and restarts never call a service twice for the same result
and downstream reads do not depend on a long lineage."""

from __future__ import annotations

import time
from collections.abc import Iterator
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators.chat import batch_chat_inference, build_chat_requests, parse_completion
from feedloom.operators.history import paper_history
from feedloom.operators.papers import (
    PAPER_COLUMNS,
    PAPERS_SCHEMA,
    clean_entries,
    feed_entries,
)
from feedloom.operators.remote import CallPolicy, chat_complete
from feedloom.operators.replies import streamed_chat_inference
from feedloom.session import new_run_dir
from feedloom.sources.tables import SCHEMAS
from feedloom.streaming.assembly import start_to_parquet
from feedloom.streaming.requests import new_paper_requests, read_page_stream

ENTRIES_SCHEMA = (
    "page_id bigint, category string, start bigint, fetched_at timestamp, position int, paper_id string, "
    "version int, raw_published string, raw_updated string, title string, abstract string, published timestamp, "
    "updated timestamp, authors array<string>, categories array<string>, primary_category string"
)
QUARANTINE_SCHEMA = "page_id bigint, position int, paper_id string, raw_published string, raw_updated string"


def _stored(spark: SparkSession, schema: str, path: str) -> DataFrame | None:
    """The Parquet table stored at ``path``, or None when nothing is stored there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def run_harvest(spark: SparkSession, pages: DataFrame, out_dir: str) -> dict:
    """Raw pages to the stored ``entries``, ``papers`` and ``quarantine`` tables under ``out_dir``.

    Pages are parsed once: the cleaned entry copies are written first and both the
    papers table (one row per paper) and the quarantine (entries with unparsable
    dates, which stay in the papers table) are derived from that stored table.
    Every table is replaced on rerun, so a rerun over the same pages gives the
    same tables and a rerun over more pages gives the tables of all of them.
    """
    from feedloom.operators.papers import harvest_papers_from_entries, quarantine_from_entries

    entries = clean_entries(feed_entries(pages), keep_raw_dates=True)
    entries.write.mode("overwrite").parquet(f"{out_dir}/entries")
    stored = spark.read.schema(ENTRIES_SCHEMA).parquet(f"{out_dir}/entries")
    harvest_papers_from_entries(stored).write.mode("overwrite").parquet(f"{out_dir}/papers")
    quarantine_from_entries(stored).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return {
        "entries": stored,
        "papers": spark.read.schema(PAPERS_SCHEMA).parquet(f"{out_dir}/papers").select(*PAPER_COLUMNS),
        "quarantine": spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{out_dir}/quarantine"),
    }


def written(df: DataFrame, path: str) -> DataFrame:
    """``df`` stored as a new Parquet table at ``path`` and read back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_history(pages: DataFrame, out_dir: str) -> DataFrame:
    """Raw pages to the stored ``entries`` and ``history`` tables under ``out_dir``; returns the history."""
    entries = written(clean_entries(feed_entries(pages)), f"{out_dir}/entries")
    return written(paper_history(entries), f"{out_dir}/history")


def run_new_paper_requests(spark: SparkSession, pages_path: str, out_path: str, checkpoint_path: str) -> None:
    """Turn the pages that arrived since the last run into requests appended at ``out_path``.

    A run takes up where the checkpoint says that the last one ended, also if that one died.
    """
    start_to_parquet(new_paper_requests(read_page_stream(spark, pages_path)), out_path, checkpoint_path).awaitTermination()


#: Requests, or so, that are sent before their replies are stored: what a run that dies can lose.
WAVE_CALLS, WAVE_PAGES = 1000, 200


def _in_waves(requests: DataFrame, key: str, count: int, size: int) -> Iterator[DataFrame]:
    """``requests`` (``count`` of them) in waves of about ``size``. They are stored first, so that each is built once."""
    waves = -(-count // size)
    if not waves:
        return
    path = new_run_dir(requests.sparkSession, "requests")
    wave = F.pmod(F.xxhash64(key), F.lit(waves)).cast("int")
    requests.withColumn("wave", wave).repartition("wave").write.partitionBy("wave").parquet(path)
    stored = requests.sparkSession.read.schema(f"{requests._jdf.schema().toDDL()}, wave int").parquet(path)
    for number in range(waves):
        yield stored.where(F.col("wave") == number).drop("wave")


def run_batch_inference(
    spark: SparkSession,
    jobs: DataFrame,
    turns: DataFrame,
    backend,
    store_path: str,
    parallelism: int = 1,
    policy: CallPolicy = CallPolicy(),
    wave_size: int = WAVE_CALLS,
) -> DataFrame:
    """Buffered inference: send every non-streamed job still lacking a success, append the
    raw replies to ``store_path`` and return the parsed replies read from the store.

    Jobs are sent in waves of about ``wave_size``, each stored before the next starts, so a run that dies loses
    one wave at most; on restart only jobs without a successful stored reply are sent again.
    Every attempt is stored as a row of its own: jobs whose last reply may be retried are sent
    again once all waves are through, up to ``policy.retries`` times.
    """
    once = replace(policy, retries=0)
    buffered = jobs.where(~F.col("stream"))
    for retry in range(policy.retries + 1):
        pending = buffered
        prior = _stored(spark, SCHEMAS["completion_log"], store_path)
        if prior is not None:
            done = parse_completion(prior).where(F.col("error").isNull()).select("job_id").distinct()
            last = prior.groupBy("job_id").agg(F.max("attempt").alias("prior_attempts"), F.max_by("status", "attempt").alias("last_status"))
            pending = pending.join(done, "job_id", "left_anti").join(last, "job_id", "left")
            if retry:
                status = F.col("last_status")
                pending = pending.where(status.isNull() | (status == 429) | status.between(500, 599))
        else:
            pending = pending.withColumn("prior_attempts", F.lit(None).cast("int"))
        # Stored, as both the count and the requests need it.
        pending = written(pending, new_run_dir(spark, "pending"))
        count = pending.count()
        if not count:
            break
        if retry:
            time.sleep(policy.backoff_s * 2 ** (retry - 1))
        requests = build_chat_requests(pending.select(jobs.columns), turns).join(pending.select("job_id", "prior_attempts"), "job_id")
        for wave in _in_waves(requests.select("job_id", "request", "prior_attempts"), "job_id", count, wave_size):
            raw = chat_complete(wave, backend, parallelism, once)
            attempt = (F.coalesce(F.col("prior_attempts"), F.lit(0)) + 1).cast("int")
            (
                raw.select(
                    F.xxhash64("job_id", "received_at", attempt).alias("response_id"),
                    "job_id",
                    attempt.alias("attempt"),
                    "status",
                    "received_at",
                    "body",
                    "error",
                )
                .write.mode("append")
                .parquet(store_path)
            )
    stored = _stored(spark, SCHEMAS["completion_log"], store_path)
    return batch_chat_inference(jobs, spark.createDataFrame([], SCHEMAS["completion_log"]) if stored is None else stored)


def run_streamed_inference(
    spark: SparkSession,
    jobs: DataFrame,
    turns: DataFrame,
    backend,
    store_path: str,
    replies_path: str,
    parallelism: int = 1,
    policy: CallPolicy = CallPolicy(),
    wave_size: int = WAVE_CALLS,
) -> DataFrame:
    """Streamed inference: send streamed jobs without a complete reply, store the raw
    event bodies first, then rebuild replies from the store into ``replies_path``.

    Bodies are stored wave by wave, as in :func:`run_batch_inference`.
    """
    pending = jobs.where(F.col("stream"))
    prior = _stored(spark, SCHEMAS["stream_bodies"], store_path)
    if prior is not None:
        pending = pending.join(streamed_chat_inference(prior).where("complete").select("job_id").distinct(), "job_id", "left_anti")
    pending = written(pending, new_run_dir(spark, "pending"))
    requests = build_chat_requests(pending, turns).select("job_id", "request")
    for wave in _in_waves(requests, "job_id", pending.count(), wave_size):
        raw = chat_complete(wave, backend, parallelism, policy)
        (
            raw.select(
                F.xxhash64("job_id", "received_at").alias("response_id"), "job_id", "status", "received_at", "body", "error"
            )
            .write.mode("append")
            .parquet(store_path)
        )
    stored = _stored(spark, SCHEMAS["stream_bodies"], store_path)
    stored = spark.createDataFrame([], SCHEMAS["stream_bodies"]) if stored is None else stored
    streamed_chat_inference(stored).write.mode("overwrite").parquet(replies_path)
    return spark.read.parquet(replies_path)


def run_refetch(
    spark: SparkSession,
    specs: DataFrame,
    store_path: str,
    transport=None,
    parallelism: int = 1,
    policy: CallPolicy = CallPolicy(min_interval_s=3.0),
    base_url: str | None = None,
    wave_size: int = WAVE_PAGES,
) -> DataFrame:
    """Restart a harvest: fetch the planned pages that have no usable fetch in the raw
    page store at ``store_path`` and append the new fetches to it.

    Pages already stored as usable are skipped, so reruns only send what is still
    missing. Pages are stored in waves of about ``wave_size``; a run that dies keeps those before. New rows get
    page ids above the greatest stored one. Returns the new fetches as stored.
    """
    from feedloom.operators import feed as FD
    from feedloom.operators.remote import feed_fetch

    schema = SCHEMAS["feed_pages"]
    prior = _stored(spark, schema, store_path)
    stored = spark.createDataFrame([], schema) if prior is None else prior
    top = stored.agg(F.max("page_id")).first()[0]
    first_id = (top + 1) if top is not None else 0
    todo = FD.pages_to_refetch(specs, stored).select("category", "start", "max_results")
    page_id = (F.lit(first_id) + F.monotonically_increasing_id()).alias("page_id")
    requests = FD.feed_request_urls(todo, base_url or FD.FEED_API_URL).select(page_id, "*")
    columns = ["page_id", "category", "start", "max_results", "url", "fetched_at", "status", "body", "error"]
    for wave in _in_waves(requests, "page_id", todo.count(), wave_size):
        feed_fetch(wave, transport, parallelism, policy).select(columns).write.mode("append").parquet(store_path)
    stored = _stored(spark, schema, store_path)
    return spark.createDataFrame([], schema) if stored is None else stored.where(F.col("page_id") >= F.lit(first_id))
