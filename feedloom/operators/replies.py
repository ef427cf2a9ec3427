"""Streamed replies: server-sent-event bodies and the chunk log.

A streamed body is a series of ``data: <json>`` lines separated by blank lines and
ended by ``data: [DONE]``. One body is one row, so its events are parsed and
reassembled inside the row with higher-order functions: no shuffle is needed to
rebuild a reply from its body. The chunk log holds one event per row and is
reassembled with an aggregation per reply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions import millis_between
from feedloom.session import spread
from feedloom.functions.json import json_field, whole_json

DONE = "[DONE]"
# A chunk is late when it arrives more than the watermark delay after it was emitted. A shorter delay would
# close sessions for which chunks may still arrive in time.
SESSION_GAP = "5 minutes"
WATERMARK_DELAY = "15 minutes"
LATE_AFTER_MICROS = 15 * 60 * 1_000_000


def parse_payload(payload: Column) -> Column:
    """``struct<payload, j>``: an event payload beside its JSON parse (null for ``[DONE]``).

    The parse is kept in a column of its own so that every field below reads the
    one parse: inside conditional branches and lambdas Spark does not share a
    repeated parse between its uses.
    """
    return F.struct(
        payload.alias("payload"),
        F.when(payload != F.lit(DONE), whole_json(payload)).alias("j"),
    )


def event_fields(parsed: Column) -> Column:
    """One event as ``struct<delta, finish_reason, done, error, model>`` from ``parse_payload``'s struct.

    ``[DONE]`` gives done and nulls; a JSON payload that does not parse reports
    ``invalid_json`` as its error.
    """
    j = parsed["j"]
    is_done = parsed["payload"] == F.lit(DONE)
    bad = ~is_done & j.isNull()
    return F.struct(
        json_field(j, ".choices[0].delta.content").alias("delta"),
        json_field(j, ".choices[0].finish_reason").alias("finish_reason"),
        is_done.alias("done"),
        F.when(bad, F.lit("invalid_json")).otherwise(json_field(j, ".error.message")).alias("error"),
        json_field(j, ".model").alias("model"),
    )


def body_events(body: Column) -> Column:
    """The array of parsed data events of one body, in body order.

    Lines end in LF or CRLF; comment lines (starting with ':') and blank lines are
    skipped, and each 'data:' line is one event whose payload follows 'data:' and
    one optional space.
    """
    lines = F.transform(F.split(body, "\n"), lambda l: F.regexp_replace(l, "\r$", ""))
    data = F.filter(lines, lambda l: l.startswith("data:"))
    parsed = F.transform(data, lambda l: parse_payload(F.regexp_replace(l, "^data: ?", "")))
    return F.transform(parsed, event_fields)


def _parsable_bodies(bodies: DataFrame) -> Column:
    return (F.col("status") == 200) & F.col("body").isNotNull()


def stream_body_events(bodies: DataFrame) -> DataFrame:
    """One row per data event of bodies with status 200, numbered from 0 in body order."""
    bodies = spread(bodies.select("response_id", "status", "body"))
    df = bodies.where(_parsable_bodies(bodies)).select("response_id", F.posexplode(body_events(F.col("body"))).alias("seq", "ev"))
    return df.select(
        "response_id",
        F.col("seq").cast("int").alias("seq"),
        "ev.delta",
        "ev.finish_reason",
        "ev.done",
        "ev.error",
    )


def _last_non_null(values: Column) -> Column:
    return F.try_element_at(F.filter(values, lambda v: v.isNotNull()), F.lit(-1))


def streamed_chat_inference(bodies: DataFrame) -> DataFrame:
    """One reassembled reply per streamed response, flagged when incomplete.

    ``error`` is the transport error, else the first event error, else
    ``invalid_json`` for an unparsable event, else ``http <status>`` for a status
    other than 200. ``complete`` is a seen ``[DONE]`` and no error.
    """
    bodies = spread(bodies.select("response_id", "job_id", "status", "received_at", "body", "error"))
    events = F.when(_parsable_bodies(bodies), body_events(F.col("body"))).otherwise(F.array())
    df = bodies.withColumn("ev", events)
    event_errors = F.filter(F.transform("ev", lambda e: e["error"]), lambda x: x.isNotNull() & (x != "invalid_json"))
    error = F.coalesce(
        F.col("error"),
        F.try_element_at(event_errors, F.lit(1)),
        F.when(F.exists("ev", lambda e: e["error"] == "invalid_json"), F.lit("invalid_json")),
        F.when(F.col("status") != 200, F.concat(F.lit("http "), F.col("status").cast("string"))),
    )
    return (
        df.select(
            "response_id",
            "job_id",
            "status",
            "received_at",
            F.array_join(F.transform("ev", lambda e: F.coalesce(e["delta"], F.lit(""))), "").alias("text"),
            _last_non_null(F.transform("ev", lambda e: e["finish_reason"])).alias("finish_reason"),
            F.size("ev").cast("int").alias("n_events"),
            F.exists("ev", lambda e: e["done"]).alias("done"),
            error.alias("error"),
        )
        .withColumn("complete", F.col("done") & F.col("error").isNull())
    )


def chunk_events(chunks: DataFrame) -> DataFrame:
    """The chunk log with each payload parsed, plus its lag in microseconds and a late flag."""
    lag = F.unix_micros("ingested_at") - F.unix_micros("ts")
    return (
        chunks.withColumn("_parsed", parse_payload(F.col("payload")))
        .withColumn("ev", event_fields(F.col("_parsed")))
        .drop("_parsed")
        .withColumn("lag_us", lag)
        .withColumn("late", F.col("lag_us") > LATE_AFTER_MICROS)
    )


def _assemble(chunk_set: Column):
    """Reply fields from a set of distinct ``struct<seq, delta, finish_reason, done, error>``."""
    ordered = F.array_sort(chunk_set)
    seqs = F.transform(ordered, lambda c: c["seq"])
    n = F.size(ordered)
    done = F.exists(ordered, lambda c: c["done"])
    no_gap = (F.try_element_at(seqs, F.lit(1)) == 0) & (F.try_element_at(seqs, F.lit(-1)) == n - 1)
    clean = ~F.exists(ordered, lambda c: c["error"].isNotNull())
    return {
        "text": F.array_join(F.transform(ordered, lambda c: F.coalesce(c["delta"], F.lit(""))), ""),
        "finish_reason": _last_non_null(F.transform(ordered, lambda c: c["finish_reason"])),
        "n_chunks": n.cast("int"),
        "done": done,
        "complete": done & F.coalesce(no_gap, F.lit(False)) & clean,
        "gap": ~F.coalesce(no_gap, F.lit(False)),
        "error_event": F.exists(ordered, lambda c: c["error"].isNotNull() & (c["error"] != "invalid_json")),
        "invalid_json": F.exists(ordered, lambda c: c["error"] == "invalid_json"),
    }


def _chunk_struct() -> Column:
    # Copies of one (request_id, seq) are equal, so a set of these structs drops repeats.
    return F.struct(
        F.col("seq"),
        F.col("ev.delta").alias("delta"),
        F.col("ev.finish_reason").alias("finish_reason"),
        F.col("ev.done").alias("done"),
        F.col("ev.error").alias("error"),
    )


def chunk_assemble_batch(chunks: DataFrame, with_reasons: bool = False, with_time: bool = False) -> DataFrame:
    """One reply per request_id from the chunk log read as a table.

    Arrival order and repeats do not matter: chunks are de-duplicated by value and
    sorted by seq. A reply is complete when ``[DONE]`` was seen, the seqs are
    exactly 0 to the greatest and no chunk has an error. ``with_time`` adds when the
    last chunk was emitted, as ``replied_at``.
    """
    g = chunk_events(chunks).groupBy("request_id").agg(
        F.first("job_id", ignorenulls=True).alias("job_id"),
        F.collect_set(_chunk_struct()).alias("cs"),
        F.max("ts").alias("replied_at"),
    )
    a = _assemble(F.col("cs"))
    cols = ["text", "finish_reason", "n_chunks", "done", "complete"]
    if with_reasons:
        cols += ["gap", "error_event", "invalid_json"]
    return g.select("request_id", "job_id", *[a[c].alias(c) for c in cols], *(["replied_at"] if with_time else []))


def chunk_sessions(chunks: DataFrame, gap: str = SESSION_GAP, late_after: int = LATE_AFTER_MICROS) -> DataFrame:
    """Replies assembled per request_id and session, late chunks dropped.

    A chunk is late when it arrived more than 15 minutes (session gap plus
    watermark delay) after it was emitted. The rest form sessions per request_id:
    chunks within 5 minutes of the previous one. Works on a batch or a streaming
    DataFrame; on a stream the caller sets the watermark on ``ts`` first.
    """
    live = chunk_events(chunks).where(F.col("lag_us") <= late_after)
    g = live.groupBy("request_id", F.session_window("ts", gap).alias("s")).agg(
        F.first("job_id", ignorenulls=True).alias("job_id"), F.collect_set(_chunk_struct()).alias("cs")
    )
    a = _assemble(F.col("cs"))
    return g.select(
        "request_id",
        F.col("s.start").alias("session_start"),
        F.col("s.end").alias("session_end"),
        "job_id",
        a["text"].alias("text"),
        a["n_chunks"].alias("n_chunks"),
        a["done"].alias("done"),
        a["complete"].alias("complete"),
    )


def late_chunks(chunks: DataFrame) -> DataFrame:
    """Distinct (request_id, seq) whose every copy arrived late, with the earliest copy's lateness."""
    e = chunks.withColumn("lag_us", F.unix_micros("ingested_at") - F.unix_micros("ts"))
    g = e.groupBy("request_id", "seq").agg(
        F.min("lag_us").alias("min_lag"),
        F.min_by(F.struct("ts", "ingested_at"), F.col("ingested_at")).alias("first"),
    )
    return g.where(F.col("min_lag") > LATE_AFTER_MICROS).select(
        "request_id",
        "seq",
        F.col("first.ts").alias("ts"),
        F.col("first.ingested_at").alias("ingested_at"),
        F.floor((F.unix_micros("first.ingested_at") - F.unix_micros("first.ts")) / F.lit(1_000_000)).cast("bigint").alias("lateness_s"),
    )


def chunk_delivery_quality(chunks: DataFrame) -> DataFrame:
    """Per reply in the log: rows, repeated rows, missing seqs, late seqs and the greatest lag.

    Two partial aggregates (per seq, then per reply) keep a long reply's chunks
    from ever being collected in one place.
    """
    lag = F.unix_micros("ingested_at") - F.unix_micros("ts")
    per_seq = chunks.groupBy("request_id", "seq").agg(
        F.count(F.lit(1)).alias("n"), F.min(lag).alias("min_lag"), F.max(lag).alias("max_lag")
    )
    return per_seq.groupBy("request_id").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum(F.col("n") - 1).cast("bigint").alias("repeats"),
        (F.max("seq") + 1 - F.count(F.lit(1))).cast("bigint").alias("missing"),
        F.count(F.when(F.col("min_lag") > LATE_AFTER_MICROS, F.lit(1))).alias("late"),
        F.floor(F.max("max_lag") / F.lit(1000)).cast("bigint").alias("max_lag_ms"),
    )


def time_to_first_token(chunks: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per reply with content: delay from job submission to the first non-empty delta, and to the last chunk."""
    e = chunk_events(chunks)
    has_content = F.coalesce(F.col("ev.delta") != "", F.lit(False))
    g = e.groupBy("request_id").agg(
        F.first("job_id", ignorenulls=True).alias("job_id"),
        F.min(F.when(has_content, F.col("ts"))).alias("first_content_ts"),
        F.max("ts").alias("last_ts"),
    ).where(F.col("first_content_ts").isNotNull())
    j = g.join(jobs.select("job_id", "submitted_at"), "job_id", "left")
    return j.select(
        "request_id",
        "job_id",
        "first_content_ts",
        millis_between("submitted_at", "first_content_ts").alias("delay_ms"),
        millis_between("submitted_at", "last_ts").alias("total_ms"),
    )


def incomplete_replies(bodies: DataFrame, chunks: DataFrame) -> DataFrame:
    """Streamed replies, from bodies and from the log, that did not finish cleanly, with the first reason."""
    b = streamed_chat_inference(bodies).where(~F.col("complete"))
    raw = bodies.select("response_id", F.col("status").alias("raw_status"), F.col("error").alias("raw_error"))
    b = b.join(raw, "response_id")
    b_events = F.when(
        (F.col("raw_status") == 200) & F.col("raw_error").isNull(), F.col("error")
    )
    body_reason = (
        F.when(F.col("raw_status").isNull() | F.col("raw_error").isNotNull(), F.lit("transport"))
        .when(F.col("raw_status") != 200, F.lit("http"))
        .when(b_events.isNotNull() & (b_events != "invalid_json"), F.lit("error_event"))
        .when(b_events == "invalid_json", F.lit("invalid_json"))
        .otherwise(F.lit("no_done"))
    )
    from_bodies = b.select(
        F.lit("body").alias("source"), F.col("response_id").cast("string").alias("reply_id"), "job_id", body_reason.alias("reason")
    )
    c = chunk_assemble_batch(chunks, with_reasons=True).where(~F.col("complete"))
    log_reason = (
        F.when(F.col("error_event"), F.lit("error_event"))
        .when(F.col("invalid_json"), F.lit("invalid_json"))
        .when(F.col("gap"), F.lit("gap"))
        .otherwise(F.lit("no_done"))
    )
    from_log = c.select(F.lit("log").alias("source"), F.col("request_id").alias("reply_id"), "job_id", log_reason.alias("reason"))
    return from_bodies.unionByName(from_log)


def chat_chunks(raw: DataFrame) -> DataFrame:
    """Streamed response bodies split into ordered delta rows (see :func:`stream_body_events`)."""
    return stream_body_events(raw)


def chat_assemble(chunks: DataFrame) -> DataFrame:
    """One reply per request from a log of chunks, flagged when incomplete (see :func:`chunk_assemble_batch`)."""
    return chunk_assemble_batch(chunks)
