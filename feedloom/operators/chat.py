"""Conversation threads, chat requests, token budgets and buffered replies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions import clean_text, seconds_between, utc_date, word_count
from feedloom.functions.text import WORD_RUN
from feedloom.functions.json import (
    DEFAULT_MAX_TOKENS,
    DEFAULT_TEMPERATURE,
    MESSAGE_TYPE,
    chat_request_json,
    json_field,
    user_message,
    whole_json,
)

CONTEXT_TOKENS = 1024


def clean_turn_text(turns: DataFrame) -> DataFrame:
    """Every turn with its content's whitespace normalized; repeats are kept."""
    return turns.select("thread_id", "turn", "role", clean_text("content").alias("clean"))


def chat_messages(turns: DataFrame, key: str = "thread_id", order=("turn", "sent_at", "role", "content")) -> DataFrame:
    """Collect ``(role, content)`` rows into one ordered ``messages`` array per ``key``.

    Rows equal in ``key``, ``order``, role and content count once. The sort is the
    natural ordering of the struct of the ``order`` columns (nulls first).
    """
    fields = list(dict.fromkeys(list(order) + ["role", "content"]))
    row = F.struct(*fields)
    grouped = turns.groupBy(key).agg(F.array_sort(F.collect_set(row)).alias("rows"))
    messages = F.transform("rows", lambda r: F.struct(r["role"].alias("role"), r["content"].alias("content")))
    return grouped.select(key, messages.alias("messages"))


def roles_alternate(messages="messages") -> Column:
    """True when, after one optional leading system turn, roles alternate user, assistant from user."""
    roles = F.transform(messages, lambda m: m["role"])
    body = F.when(
        F.try_element_at(roles, F.lit(1)) == "system", F.slice(roles, 2, F.greatest(F.size(roles) - 1, F.lit(0)))
    ).otherwise(roles)
    return F.forall(
        F.transform(body, lambda r, i: F.struct(r.alias("r"), i.alias("i"))),
        lambda x: x["r"] == F.when(x["i"] % 2 == 0, F.lit("user")).otherwise(F.lit("assistant")),
    )


def thread_messages(turns: DataFrame) -> DataFrame:
    """Each thread's turns as an ordered ``messages`` array.

    Exact repeated rows count once (a set of whole rows per thread). Turns are
    ordered by turn, sent_at, role, then content with null first. ``roles_ok``
    checks that, after one optional leading system turn, roles alternate user,
    assistant from user.
    """
    return (
        chat_messages(turns, "thread_id", ("turn", "sent_at", "role", "content"))
        .withColumn("n_turns", F.size("messages").cast("int"))
        .withColumn("roles_ok", roles_alternate())
    )


def repeated_turns(turns: DataFrame) -> DataFrame:
    """Threads with exact repeated rows or with two different rows sharing a turn number.

    Counted in three partial aggregates (whole rows, then turns, then threads), so
    no thread's rows are ever collected together.
    """
    rows = turns.groupBy("thread_id", "turn", "role", "content", "sent_at").agg(F.count(F.lit(1)).alias("c"))
    per_turn = rows.groupBy("thread_id", "turn").agg(
        F.sum("c").alias("rows"), F.count(F.lit(1)).alias("variants"), F.sum(F.col("c") - 1).alias("repeats")
    )
    return (
        per_turn.groupBy("thread_id")
        .agg(
            F.sum("rows").cast("bigint").alias("rows"),
            F.sum("repeats").cast("bigint").alias("repeated_rows"),
            F.count(F.when(F.col("variants") >= 2, F.lit(1))).alias("colliding_turns"),
        )
        .where((F.col("repeated_rows") > 0) | (F.col("colliding_turns") > 0))
    )


def job_messages(jobs: DataFrame, turns: DataFrame) -> DataFrame:
    """Jobs with the messages they send: their thread's turns, or their prompt as one user message.

    A job naming a thread without turns sends an empty array. Only jobs that name
    a thread go through the join: prompt jobs have a null thread_id, and null keys
    would all hash to one shuffle partition.
    """
    threads = thread_messages(turns).select("thread_id", F.col("messages").alias("thread_msgs"))
    named = jobs.where(F.col("thread_id").isNotNull()).join(threads, "thread_id", "left")
    unnamed = jobs.where(F.col("thread_id").isNull()).withColumn("thread_msgs", F.lit(None).cast(MESSAGE_TYPE))
    joined = named.unionByName(unnamed)
    messages = F.when(
        F.col("thread_id").isNotNull(), F.coalesce(F.col("thread_msgs"), F.array().cast(MESSAGE_TYPE))
    ).otherwise(user_message("prompt"))
    return joined.withColumn("messages", messages).drop("thread_msgs")


def with_defaults(df: DataFrame) -> DataFrame:
    return df.withColumn("temperature", F.coalesce(F.col("temperature"), F.lit(DEFAULT_TEMPERATURE))).withColumn(
        "max_tokens", F.coalesce(F.col("max_tokens"), F.lit(DEFAULT_MAX_TOKENS).cast("bigint"))
    )


def chat_requests(df: DataFrame) -> DataFrame:
    """Add the JSON ``request`` of each row from model, messages, temperature, max_tokens and stream."""
    df = with_defaults(df)
    return df.withColumn(
        "request",
        chat_request_json(F.col("model"), F.col("messages"), F.col("temperature"), F.col("max_tokens"), F.col("stream")),
    )


def build_chat_requests(jobs: DataFrame, turns: DataFrame) -> DataFrame:
    """The JSON chat request of every job, built from its thread or its prompt."""
    return chat_requests(job_messages(jobs, turns)).select("job_id", "messages", "request")


def context_budget(df: DataFrame, tokens_col: str = "tokens", max_tokens_col: str = "max_tokens", context: int = CONTEXT_TOKENS) -> DataFrame:
    """Add ``fits`` (prompt plus reply cap within the context) and ``overflow`` (tokens over it).

    Both are null when the count or the cap is (``greatest`` alone would skip the null).
    """
    total = F.col(tokens_col) + F.col(max_tokens_col)
    overflow = F.when(total.isNotNull(), F.greatest(total - context, F.lit(0)))
    return df.withColumn("fits", total <= context).withColumn("overflow", overflow.cast("bigint"))


def message_words(messages="messages"):
    """Whitespace-separated words over all message contents (a stand-in token count)."""
    return F.aggregate(F.col(messages), F.lit(0).cast("bigint"), lambda acc, m: acc + word_count(m["content"]))


def prompt_budget_check(jobs: DataFrame, turns: DataFrame, context: int = CONTEXT_TOKENS) -> DataFrame:
    """Per job: a stand-in token count, its reply cap and whether both fit the context."""
    df = with_defaults(job_messages(jobs, turns)).withColumn("tokens", message_words())
    return context_budget(df, context=context).select("job_id", "tokens", "max_tokens", "fits", "overflow")


def _last_that_fit(messages: Column, room: Column) -> Column:
    """How many of the last ``messages`` hold ``room`` words or fewer in all."""
    start = F.struct(F.lit(0).cast("bigint").alias("words"), F.lit(0).alias("n"), F.lit(True).alias("fits"))

    def take(acc: Column, message: Column) -> Column:
        words = acc["words"] + word_count(message["content"])
        fits = acc["fits"] & (words <= room)
        return F.struct(words.alias("words"), (acc["n"] + fits.cast("int")).alias("n"), fits.alias("fits"))

    return F.aggregate(F.reverse(messages), start, take)["n"]


def requests_within_context(jobs: DataFrame, turns: DataFrame, context: int = CONTEXT_TOKENS) -> DataFrame:
    """Requests that fit the context, for jobs whose own request is too long: ``job_id``, ``part``, ``messages``, ``words``.

    A thread keeps its leading system message, if any, and as many of its last messages as fit beside it. A prompt is
    split: each part repeats the instruction (the prompt through its first line feed) and carries on with the words after
    those of the part before, so every word is sent once. A job that can't be made to fit has one row without messages.
    """
    df = with_defaults(job_messages(jobs, turns)).withColumn("room", F.lit(context) - F.col("max_tokens"))
    df = df.where(message_words() > F.col("room"))
    nothing = F.lit(None).cast(MESSAGE_TYPE)

    head = F.when(F.get("messages", F.lit(0))["role"] == "system", F.slice("messages", 1, 1)).otherwise(F.array().cast(MESSAGE_TYPE))
    threads = df.where(F.col("thread_id").isNotNull()).select("job_id", "room", "messages", head.alias("head"))
    rest = F.slice("messages", F.size("head") + 1, F.size("messages"))
    threads = threads.withColumn("rest", rest).withColumn("kept", _last_that_fit(F.col("rest"), F.col("room") - message_words("head")))
    last = F.slice("rest", F.size("rest") - F.col("kept") + 1, F.greatest("kept", F.lit(1)))
    threads = threads.select("job_id", F.lit(0).alias("part"), F.when(F.col("kept") > 0, F.concat("head", last)).otherwise(nothing).alias("messages"))

    text = F.coalesce("prompt", F.lit(""))
    after = F.locate("\n", text)
    prompts = df.where(F.col("thread_id").isNull()).select(
        "job_id",
        F.substring(text, F.lit(1), after).alias("instruction"),
        F.regexp_extract_all(F.substring(text, after + 1, F.length(text)), F.lit(WORD_RUN), F.lit(0)).alias("rest"),
        "room",
    )
    prompts = prompts.withColumn("room", (F.col("room") - word_count("instruction")).cast("int"))
    starts = F.when((F.col("room") > 0) & (F.size("rest") > 0), F.sequence(F.lit(0), F.size("rest") - 1, F.greatest("room", F.lit(1))))
    parts = prompts.select("job_id", "instruction", "rest", "room", F.posexplode_outer(starts).alias("part", "start"))
    words = F.array_join(F.slice("rest", F.col("start") + 1, F.greatest("room", F.lit(0))), " ")
    parts = parts.select(
        "job_id", F.coalesce("part", F.lit(0)).alias("part"), F.when(F.col("start").isNotNull(), user_message(F.concat("instruction", words))).alias("messages")
    )
    return threads.unionByName(parts).withColumn("words", F.when(F.col("messages").isNotNull(), message_words()))


def prompt_size_by_model(jobs: DataFrame, turns: DataFrame) -> DataFrame:
    """Request size distribution per model: jobs, mean and greatest token count, overflowing jobs."""
    budget = prompt_budget_check(jobs, turns).join(jobs.select("job_id", "model"), "job_id")
    return budget.groupBy("model").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.avg("tokens").alias("avg_tokens"),
        F.max("tokens").alias("max_tokens_seen"),
        F.count(F.when(~F.col("fits"), F.lit(1))).alias("overflowing"),
    )


def parse_completion(df: DataFrame) -> DataFrame:
    """Add typed reply fields parsed from each row's ``body`` (with its ``status`` and ``error``).

    ``error`` is null only for status 200 with a parsable body and a non-empty
    ``choices``; otherwise it is the first of: the transport error, the nested
    error message, a top-level message, ``invalid_json``, ``empty_choices``.
    Content is never trimmed, and is null whenever ``error`` is set.
    """
    df = df.withColumn("_j", whole_json(F.col("body")))
    j = F.col("_j")
    ok = (F.col("status") == 200) & json_field(j, ".choices[0]", "variant").isNotNull()
    error = F.when(~F.coalesce(ok, F.lit(False)), F.coalesce(
        F.col("error"),
        json_field(j, ".error.message"),
        json_field(j, ".message"),
        F.when(j.isNull(), F.lit("invalid_json")),
        F.lit("empty_choices"),
    ))
    return (
        df.withColumn("error", error)
        .withColumn("content", F.when(F.col("error").isNull(), json_field(j, ".choices[0].message.content")))
        .withColumn("finish_reason", F.when(F.col("error").isNull(), json_field(j, ".choices[0].finish_reason")))
        .withColumn("prompt_tokens", json_field(j, ".usage.prompt_tokens", "bigint"))
        .withColumn("completion_tokens", json_field(j, ".usage.completion_tokens", "bigint"))
        .drop("_j")
    )


def chat_responses(raw: DataFrame) -> DataFrame:
    """Raw replies (``status``, ``body``, ``error`` and any key columns) with content,
    finish reason, usage and error parsed; the body itself is dropped."""
    return parse_completion(raw).drop("body")


def is_retryable(status="status", error="error"):
    s = F.col(status)
    return F.coalesce((s == 429) | s.between(500, 599) | (s.isNull() & F.col(error).isNotNull()), F.lit(False))


def completion_attempts_parsed(log: DataFrame) -> DataFrame:
    """Every raw buffered reply attempt as typed columns, with whether it may be retried."""
    parsed = parse_completion(log.withColumn("retryable", is_retryable()))
    return parsed.select(
        "response_id",
        "job_id",
        "attempt",
        "content",
        "finish_reason",
        "prompt_tokens",
        "completion_tokens",
        "error",
        "retryable",
    )


def final_attempts(log: DataFrame) -> DataFrame:
    """Each job's final attempt (highest attempt, then latest received_at, then highest
    response_id) and its number of attempts. ``max_by`` reduces map-side."""
    last = F.max_by(
        F.struct("response_id", "attempt", "status", "received_at", "body", "error"),
        F.struct("attempt", "received_at", "response_id"),
    )
    return log.groupBy("job_id").agg(last.alias("f"), F.count(F.lit(1)).alias("attempts")).select(
        "job_id", "attempts", "f.*"
    )


def batch_chat_inference(jobs: DataFrame, log: DataFrame) -> DataFrame:
    """One parsed reply or error per job in the raw reply log, from its final attempt."""
    final = parse_completion(final_attempts(log))
    return final.join(jobs.select("job_id", "model"), "job_id", "left").select(
        "job_id",
        "model",
        "attempts",
        "status",
        "content",
        "finish_reason",
        "prompt_tokens",
        "completion_tokens",
        "error",
        "received_at",
    )


def job_outcomes_by_model(jobs: DataFrame, log: DataFrame) -> DataFrame:
    """Per model and UTC day of submission: jobs answered, cut at the cap, failed and retried."""
    res = batch_chat_inference(jobs.select("job_id", "model"), log).drop("model")
    df = res.join(jobs.select("job_id", "model", "submitted_at"), "job_id")
    answered = F.col("error").isNull()
    return df.groupBy("model", utc_date("submitted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count(F.when(answered, F.lit(1))).alias("answered"),
        F.count(F.when(F.col("finish_reason") == "length", F.lit(1))).alias("truncated"),
        F.count(F.when(~answered, F.lit(1))).alias("failed"),
        F.count(F.when(F.col("attempts") > 1, F.lit(1))).alias("retried"),
        F.coalesce(F.sum(F.when(answered, F.coalesce(F.col("completion_tokens"), F.lit(0)))), F.lit(0))
        .cast("bigint")
        .alias("completion_tokens"),
    )


def attempt_problem(status="status", raw_error="raw_error", error="error") -> Column:
    """Why a buffered attempt failed, from its status, transport error and parsed error (null: answered)."""
    st, e = F.col(status), F.col(error)
    return (
        F.when(e.isNull(), F.lit(None).cast("string"))
        .when(st.isNull() | F.col(raw_error).isNotNull(), F.lit("transport"))
        .when(st == 429, F.lit("rate_limited"))
        .when(st.between(500, 599), F.lit("server_error"))
        .when(st != 200, F.lit("client_error"))
        .when(e == "invalid_json", F.lit("invalid_json"))
        .when(e == "empty_choices", F.lit("empty_choices"))
        .otherwise(F.lit("error_body"))
    )


def attempt_failures_by_day(jobs: DataFrame, log: DataFrame) -> DataFrame:
    """Stored buffered responses per model, UTC day of receipt and problem, to watch the chat service.

    Every row of the log counts (``responses``), with the distinct jobs behind
    them; a null problem counts the answered ones. The model comes from the job
    (null for a response whose job is unknown). Partial aggregates only.
    """
    parsed = parse_completion(log.select("job_id", "status", "received_at", "body", F.col("error").alias("raw_error"), "error"))
    df = parsed.join(jobs.select("job_id", "model"), "job_id", "left")
    return df.groupBy("model", utc_date("received_at").alias("day"), attempt_problem().alias("problem")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_distinct("job_id").alias("jobs"),
    )


def retry_chains(log: DataFrame) -> DataFrame:
    """Each buffered job's statuses in arrival order, first and last arrival, and whether any attempt succeeded."""
    parsed = parse_completion(log)
    chain = F.transform(
        F.array_sort(F.collect_list(F.struct("received_at", "response_id", "status"))), lambda x: x["status"]
    )
    return parsed.groupBy("job_id").agg(
        chain.alias("statuses"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
        F.bool_or(F.col("error").isNull()).alias("succeeded"),
    )


def reply_text_stats(jobs: DataFrame, log: DataFrame) -> DataFrame:
    """Reply length against the requested cap, per model and cap, over answered jobs."""
    res = batch_chat_inference(jobs.select("job_id", "model"), log).where(F.col("error").isNull()).drop("model")
    df = res.join(jobs.select("job_id", "model", "max_tokens"), "job_id")
    return df.groupBy("model", F.coalesce(F.col("max_tokens"), F.lit(DEFAULT_MAX_TOKENS).cast("bigint")).alias("cap")).agg(
        F.count(F.lit(1)).alias("replies"),
        F.count(F.when(F.col("finish_reason") == "length", F.lit(1))).alias("cut"),
        F.avg("completion_tokens").alias("avg_completion_tokens"),
        F.max(F.char_length("content")).cast("int").alias("max_chars"),
    )


def reply_latency_quantiles(jobs: DataFrame, log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of submission-to-final-reply seconds per model.

    ``percentile_approx`` keeps a bounded sketch per model; with accuracy A the
    rank error is at most n / A.
    """
    res = batch_chat_inference(jobs.select("job_id", "model"), log).where(F.col("error").isNull()).drop("model")
    df = res.join(jobs.select("job_id", "model", "submitted_at"), "job_id").withColumn(
        "latency_s", seconds_between("submitted_at", "received_at")
    )
    q = F.percentile_approx("latency_s", [0.5, 0.9, 0.99], accuracy)
    return (
        df.groupBy("model")
        .agg(F.count(F.lit(1)).alias("jobs"), q.alias("q"))
        .select("model", "jobs", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def token_usage_by_model_day(jobs: DataFrame, log: DataFrame) -> DataFrame:
    """Prompt and completion tokens of answered buffered jobs per model and UTC day of submission."""
    res = batch_chat_inference(jobs.select("job_id", "model"), log).where(F.col("error").isNull()).drop("model")
    df = res.join(jobs.select("job_id", "model", "submitted_at"), "job_id")
    return df.groupBy("model", utc_date("submitted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("answered"),
        F.coalesce(F.sum("prompt_tokens"), F.lit(0)).cast("bigint").alias("prompt_tokens"),
        F.coalesce(F.sum("completion_tokens"), F.lit(0)).cast("bigint").alias("completion_tokens"),
    )
