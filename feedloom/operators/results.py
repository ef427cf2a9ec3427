"""The outcome of every inference job, whichever of the three reply stores holds its replies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions import clean_text, search_words, utc_date
from feedloom.operators.chat import parse_completion
from feedloom.operators.replies import chunk_assemble_batch, streamed_chat_inference


def all_replies(log: DataFrame, bodies: DataFrame, chunks: DataFrame) -> DataFrame:
    """Every stored reply in one form, successful (``ok``) or not.

    ``streamed`` tells the mode of the store, ``source`` its table; ``choice`` orders the replies of a job from
    oldest to newest: by ``replied_at``, then buffered before body before log, then by the reply's id.
    """

    def one_form(df: DataFrame, source: str, rank: int, ok: Column, content: str, at: str, reply_id: str) -> DataFrame:
        own = F.col(reply_id)
        number = own if reply_id == "response_id" else F.lit(None)
        name = own if reply_id == "request_id" else F.lit(None)
        return df.select(
            "job_id",
            F.lit(source != "completion_log").alias("streamed"),
            F.coalesce(ok, F.lit(False)).alias("ok"),
            F.lit(source).alias("source"),
            F.col(content).alias("content"),
            "finish_reason",
            F.col(at).alias("replied_at"),
            F.struct(F.col(at).alias("at"), F.lit(rank).alias("rank"), number.cast("bigint").alias("number"), name.cast("string").alias("name")).alias("choice"),
        )

    return (
        one_form(parse_completion(log), "completion_log", 2, F.col("error").isNull(), "content", "received_at", "response_id")
        .unionByName(
            one_form(
                streamed_chat_inference(bodies), "stream_bodies", 1, (F.col("status") == 200) & F.col("complete"), "text", "received_at", "response_id"
            )
        )
        .unionByName(one_form(chunk_assemble_batch(chunks, with_time=True), "chunk_log", 0, F.col("complete"), "text", "replied_at", "request_id"))
    )


def _outcome(success: Column) -> Column:
    return F.when(success, F.lit("answered")).when(F.col("seen"), F.lit("failed")).otherwise(F.lit("never_sent"))


def job_outcomes(jobs: DataFrame, replies: DataFrame) -> DataFrame:
    """``job_id``, ``stream`` and ``outcome`` of each job: answered, failed, or never_sent when no store has a reply.

    A job is answered by any successful reply in a store of its own mode. Replies are reduced to two flags a job
    before they are shuffled, so their text is never moved.
    """
    found = replies.groupBy("job_id").agg(
        F.bool_or(F.col("ok") & F.col("streamed")).alias("by_stream"),
        F.bool_or(F.col("ok") & ~F.col("streamed")).alias("by_buffer"),
        F.lit(True).alias("seen"),
    )
    success = F.coalesce(F.when(F.col("stream"), F.col("by_stream")).otherwise(F.col("by_buffer")), F.lit(False))
    return jobs.select("job_id", "stream").join(found, "job_id", "left").select("job_id", "stream", _outcome(success).alias("outcome"))


def inference_results(jobs: DataFrame, replies: DataFrame) -> DataFrame:
    """One row per job with its outcome and, if answered, its newest successful reply.

    ``replies`` are those of :func:`all_replies`. A failed attempt after a success changes nothing. Content is never
    trimmed; an answered job can have null or empty content.
    """
    reply = F.struct("source", "content", "finish_reason", "replied_at")

    def newest(mode: Column) -> Column:
        return F.max_by(F.when(F.col("ok") & mode, reply), F.when(F.col("ok") & mode, F.col("choice")))

    found = replies.groupBy("job_id").agg(
        newest(F.col("streamed")).alias("by_stream"), newest(~F.col("streamed")).alias("by_buffer"), F.lit(True).alias("seen")
    )
    chosen = F.when(F.col("stream"), F.col("by_stream")).otherwise(F.col("by_buffer"))
    return (
        jobs.select("job_id", "model", "stream")
        .join(found, "job_id", "left")
        .withColumn("reply", chosen)
        .select("job_id", "model", _outcome(F.col("reply").isNotNull()).alias("outcome"), "reply.*")
    )


ANSWER_TYPE = "array<struct<instruction:string,content:string,model:string,job_id:bigint>>"


def paper_answers(papers: DataFrame, jobs: DataFrame, results: DataFrame) -> DataFrame:
    """Every paper with the number of jobs about it and the newest answer to each instruction.

    An instruction is the first line of a prompt, with its white space cleaned. Only prompts count, not threads.
    Answers are reduced to one for each paper and instruction before they are collected, so a paper that
    many jobs name gathers no more than it shows.
    """
    about = jobs.where(F.col("paper_id").isNotNull())
    counts = about.groupBy("paper_id").agg(F.count(F.lit(1)).alias("jobs"))
    asked = about.where(F.col("prompt").isNotNull() & F.col("thread_id").isNull()).select(
        "job_id", "paper_id", clean_text(F.substring_index("prompt", "\n", 1)).alias("instruction")
    )
    answered = results.where((F.col("outcome") == "answered") & F.col("content").isNotNull()).select("job_id", "model", "content", "replied_at")
    newest = asked.join(answered, "job_id").groupBy("paper_id", "instruction").agg(
        F.max_by(F.struct("content", "model", "job_id"), F.struct("replied_at", "job_id")).alias("answer")
    )
    answers = newest.groupBy("paper_id").agg(F.array_sort(F.collect_list(F.struct("instruction", "answer.*"))).alias("answers"))
    return (
        papers.select("paper_id", "title", "primary_category")
        .join(counts, "paper_id", "left")
        .join(answers, "paper_id", "left")
        .select(
            "paper_id",
            "title",
            "primary_category",
            F.coalesce("jobs", F.lit(0)).cast("bigint").alias("jobs"),
            F.coalesce("answers", F.array().cast(ANSWER_TYPE)).alias("answers"),
        )
    )


def serving_queue_replay(jobs: DataFrame, results: DataFrame) -> DataFrame:
    """When each answered job would start and finish if every model served one request at a time, in order of submission.

    A job takes as long as its reply really took. With s the running sum of these times, a job finishes at s plus the greatest of
    (submission less the sum before it) over all jobs so far, so the queue is two running aggregates and no loop. Days are followed
    apart, each from the moment at which the queue of the days before is empty: a model with most of the jobs isn't one task's work.
    """
    answered = results.where(F.col("outcome") == "answered").select("job_id", F.unix_micros("replied_at").alias("replied"))
    submitted = F.col("submitted")
    rows = (
        jobs.select("job_id", "model", utc_date("submitted_at").alias("day"), F.unix_micros("submitted_at").alias("submitted"))
        .join(answered, "job_id")
        .withColumn("takes", F.greatest(F.col("replied") - submitted, F.lit(0)))
    )
    so_far = Window.partitionBy("model", "day").orderBy("submitted", "job_id").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("sum", F.sum("takes").over(so_far))
    rows = rows.withColumn("free", F.max(submitted - F.col("sum") + F.col("takes")).over(so_far))

    days = rows.groupBy("model", "day").agg(F.sum("takes").alias("takes"), F.max("free").alias("free"))
    until = Window.partitionBy("model").orderBy("day")
    days = days.withColumn("sum", F.sum("takes").over(until.rowsBetween(Window.unboundedPreceding, 0)))
    earliest = F.max(F.col("free") - F.col("sum") + F.col("takes")).over(until.rowsBetween(Window.unboundedPreceding, 0))
    days = days.withColumn("empty", F.col("sum") + earliest).select("model", "day", F.lag("empty").over(until).alias("before"))

    finished = F.col("sum") + F.greatest("free", "before")
    started = finished - F.col("takes")
    return rows.join(days, ["model", "day"]).select(
        "job_id",
        "model",
        F.timestamp_micros(started).alias("started_at"),
        F.timestamp_micros(finished).alias("finished_at"),
        F.floor((started - submitted) / 1000).cast("bigint").alias("waited_ms"),
    )


def answer_support(papers: DataFrame, jobs: DataFrame, results: DataFrame, rare: float = 0.01) -> DataFrame:
    """Words of each answer about a paper that neither the paper nor the prompt holds: likely made up.

    ``figures`` are those with a number in them, ``terms`` the others that at most a share of ``rare`` of all papers have; more
    common words may be mere paraphrase. ``supported`` answers have neither. ``papers`` (paper_id, title, abstract) must be a stored table.
    """
    answers = results.where((F.col("outcome") == "answered") & F.col("content").isNotNull()).select("job_id", "content")
    about = jobs.where(F.col("paper_id").isNotNull()).select("job_id", "paper_id", "prompt").join(answers, "job_id")
    missing = F.array_except(search_words("content"), search_words("title", "abstract", "prompt"))
    checked = about.join(papers, "paper_id").select("job_id", "paper_id", missing.alias("missing"))
    is_figure = lambda w: w.rlike(r"\p{N}")

    words = checked.select("job_id", F.explode(F.filter("missing", lambda w: ~is_figure(w))).alias("word"))
    used = papers.select(F.explode(F.array_distinct(search_words("title", "abstract"))).alias("word"))
    common = used.groupBy("word").agg(F.count(F.lit(1)).alias("d")).where(F.col("d") > rare * papers.count())
    terms = words.join(common, "word", "left_anti").groupBy("job_id").agg(F.array_sort(F.collect_list("word")).alias("terms"))
    none = F.array().cast("array<string>")
    return (
        checked.join(terms, "job_id", "left")
        .select("job_id", "paper_id", F.array_sort(F.filter("missing", is_figure)).alias("figures"), F.coalesce("terms", none).alias("terms"))
        .withColumn("supported", (F.size("figures") == 0) & (F.size("terms") == 0))
    )
