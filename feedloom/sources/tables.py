"""Raw tables of a harvest and of inference runs, read with fixed schemas.

Schemas are never inferred: a schema drift in the raw store should fail loudly
rather than silently change a column's type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # Harvest orders: one per category.
    "feed_specs": "category string, n_papers bigint, batch_size bigint, requested_at timestamp",
    # Raw HTTP responses of the feed, one row per fetch.
    "feed_pages": (
        "page_id bigint, category string, start bigint, max_results bigint, url string, "
        "fetched_at timestamp, status int, body binary, error string"
    ),
    # Conversation turns to be sent as chat history.
    "chat_turns": "thread_id bigint, turn int, role string, content string, sent_at timestamp",
    # Inference jobs, one per request.
    "prompt_jobs": (
        "job_id bigint, thread_id bigint, paper_id string, prompt string, model string, "
        "temperature double, max_tokens bigint, stream boolean, submitted_at timestamp"
    ),
    # Raw buffered replies, one row per HTTP attempt.
    "completion_log": (
        "response_id bigint, job_id bigint, attempt int, status int, received_at timestamp, "
        "body string, error string"
    ),
    # Raw streamed replies, one row per response.
    "stream_bodies": "response_id bigint, job_id bigint, status int, received_at timestamp, body string, error string",
    # Streamed reply events as a log, one row per delivered event.
    "chunk_log": (
        "request_id string, job_id bigint, seq int, ts timestamp, payload string, ingested_at timestamp"
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` stored as Parquet under folder ``root``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
