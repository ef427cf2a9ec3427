"""One entry point per job: ``fn(spark, root, **params) -> DataFrame``.

``root`` is the folder holding the raw tables as ``<root>/<table>.parquet``.
Jobs that store tables write under a fresh run folder inside the session's
shared folder (``spark.checkpoint.dir``). Reports over papers derive the papers
table from the raw pages here; a deployment that keeps the stored table from
``run_harvest`` passes that table to the operators instead.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators import chat as C
from feedloom.operators import papers as P
from feedloom.operators import replies as R
from feedloom.operators import results as RS
from feedloom.operators import search as S
from feedloom.operators.papers import PAPERS_SCHEMA
from feedloom.plans.jobs import run_harvest, run_history, written
from feedloom.session import new_run_dir
from feedloom.sources.raw_zone import raw_zone_roundtrip
from feedloom.sources.tables import read_table


def _t(spark, root, name):
    return read_table(spark, root, name)


def papers_table(spark: SparkSession, root: str, columns=None) -> DataFrame:
    """The harvested papers of all fetched pages under ``root``, with ``columns`` (default: all).

    Each report names the paper columns it reads, so the pages' XML is parsed
    only for the entry fields behind them.
    """
    return P.harvest_papers(_t(spark, root, "feed_pages"), columns)


# Feed: orders, plans, pages -------------------------------------------------


# Papers ---------------------------------------------------------------------


def harvest_papers(spark, root):
    """The harvest job: raw pages to the stored papers table, returned as stored."""
    out = run_harvest(spark, _t(spark, root, "feed_pages"), new_run_dir(spark, "harvest"))
    return out["papers"]


def quarantined_entries(spark, root):
    """The quarantine table the harvest job writes beside the papers table."""
    out = run_harvest(spark, _t(spark, root, "feed_pages"), new_run_dir(spark, "harvest"))
    return out["quarantine"]


def paper_copies(spark, root):
    return P.paper_copies(_t(spark, root, "feed_pages"))


def paper_version_history(spark, root):
    return P.paper_version_history(_t(spark, root, "feed_pages"))


def paper_history(spark, root):
    """Every state of each paper with the span of time in which it held, as stored."""
    return run_history(_t(spark, root, "feed_pages"), new_run_dir(spark, "history"))


def _stored_papers(spark, root, columns):
    """Papers kept for jobs that read them several times, so that the pages are parsed once."""
    return written(papers_table(spark, root, columns), new_run_dir(spark, "papers"))


def paper_search(spark, root, text: str | None = None, n: int = 20):
    """The ``n`` papers that match ``text`` (default: the newest paper's title) best."""
    papers = _stored_papers(spark, root, ["paper_id", "title", "abstract", "published"])
    if text is None:
        newest = P.newest_papers(papers, 1).first()
        text = newest["title"] if newest else ""
    index = written(S.word_index(papers), new_run_dir(spark, "word_index"))
    found = S.search_papers(index, spark.createDataFrame([(0, text)], "query_id int, text string"), n)
    return found.join(papers.select("paper_id", "title"), "paper_id").select("rank", "paper_id", "title", "score")


def category_key_terms(spark, root, n: int = 25):
    """The words that set each category's abstracts apart from all others."""
    return S.category_key_terms(_stored_papers(spark, root, ["primary_category", "abstract"]), n)


def paper_topics(spark, root, topics: int = 20):
    """The topic of each paper's abstract, named by its leading words."""
    return S.paper_topics(_stored_papers(spark, root, ["paper_id", "abstract"]), topics)


def latest_papers_in_category(spark, root, category: str | None = None, n: int = 1000):
    """The flagship: the newest ``n`` papers of ``category`` (default: the most fetched category)."""
    pages = _t(spark, root, "feed_pages")
    if category is None:
        category = P.default_category(pages)
    return P.latest_papers_in_category_from_pages(pages, category, n)


def papers_in_category(spark, root, category: str | None = None):
    pages = _t(spark, root, "feed_pages")
    if category is None:
        category = P.default_category(pages)
    return P.papers_in_category(P.harvest_papers(pages, ["paper_id", "title", "published", "categories"]), category)


def newest_papers(spark, root, n: int = 1000):
    return P.newest_papers(papers_table(spark, root, ["paper_id", "published", "title"]), n)


def papers_page(spark, root, start: int = 0, size: int = 100):
    return P.papers_page(_stored_papers(spark, root, ["paper_id", "published", "title"]), start, size)


def papers_preview(spark, root, n: int = 5, width: int = 80):
    return P.papers_preview_from_pages(_t(spark, root, "feed_pages"), n, width)


def latest_papers_per_category(spark, root, n: int = 1000):
    return P.latest_papers_per_category(papers_table(spark, root, ["paper_id", "published", "categories"]), n)


def monthly_submissions(spark, root):
    return P.monthly_submissions(papers_table(spark, root, ["primary_category", "published", "version"]))


def author_paper_counts(spark, root):
    return P.author_paper_counts(papers_table(spark, root, ["paper_id", "published", "authors"]))


def papers_by_author_category(spark, root):
    """Papers per author and primary category, with the share of the author's papers."""
    return P.papers_by_author_category(papers_table(spark, root, ["primary_category", "published", "authors"]))


def revision_delay_by_category(spark, root):
    """Revised papers per primary category and the days their revisions took."""
    return P.revision_delay_by_category(papers_table(spark, root, ["primary_category", "version", "published", "updated"]))


def category_cross_listing(spark, root):
    return P.category_cross_listing(papers_table(spark, root, ["categories"]))


def paper_field_quality(spark, root):
    return P.paper_field_quality(papers_table(spark, root, ["primary_category", "abstract", "authors", "published"]))


def category_trend_7d(spark, root):
    return P.category_trend_7d(papers_table(spark, root, ["published", "categories"]))


def distinct_authors_approx(spark, root):
    return P.distinct_authors_approx(papers_table(spark, root, ["primary_category", "authors"]))


def papers_raw_zone_export(spark, root):
    """Store the papers table in the raw zone, partitioned by primary category, and read it back."""
    path = new_run_dir(spark, "raw_zone") + "/papers"
    return raw_zone_roundtrip(papers_table(spark, root), path, partition_by="primary_category")


# Chat -----------------------------------------------------------------------


def thread_messages(spark, root):
    return C.thread_messages(_t(spark, root, "chat_turns"))


def clean_turn_text(spark, root):
    return C.clean_turn_text(_t(spark, root, "chat_turns"))


def repeated_turns(spark, root):
    return C.repeated_turns(_t(spark, root, "chat_turns"))


def build_chat_requests(spark, root):
    return C.build_chat_requests(_t(spark, root, "prompt_jobs"), _t(spark, root, "chat_turns"))


def prompt_budget_check(spark, root):
    return C.prompt_budget_check(_t(spark, root, "prompt_jobs"), _t(spark, root, "chat_turns"))


def requests_within_context(spark, root):
    """Requests that fit the context, for the jobs whose own request is too long."""
    return C.requests_within_context(_t(spark, root, "prompt_jobs"), _t(spark, root, "chat_turns"))


def prompt_size_by_model(spark, root):
    return C.prompt_size_by_model(_t(spark, root, "prompt_jobs"), _t(spark, root, "chat_turns"))


def prompt_token_counts(spark, root, tokenizer_path: str | None = None, context: int = C.CONTEXT_TOKENS):
    """Model tokens per job over all its message contents, with the context check.

    ``tokenizer_path`` is the served model's ``tokenizer.json``; without it a public
    byte-level BPE vocabulary stands in, so counts differ from the served model's.
    """
    from feedloom.operators.tokens import count_message_tokens

    if tokenizer_path is None:
        tokenizer_path = default_tokenizer_path()
    jobs = _t(spark, root, "prompt_jobs")
    df = C.with_defaults(C.job_messages(jobs, _t(spark, root, "chat_turns")))
    df = count_message_tokens(df.select("job_id", "model", "messages", "max_tokens"), tokenizer_path)
    return C.context_budget(df, context=context).select(
        "job_id", "model", F.size("messages").cast("int").alias("n_messages"), "tokens", "max_tokens", "fits", "overflow"
    )


def default_tokenizer_path() -> str:
    """The byte-level vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError("pass tokenizer_path, or name the folder of tokenizer files in TOKENIZER_DIR")
    return os.path.join(folder, "byte_bpe_50k.json")


def completion_attempts_parsed(spark, root):
    return C.completion_attempts_parsed(_t(spark, root, "completion_log"))


def batch_chat_inference(spark, root):
    res = C.batch_chat_inference(_t(spark, root, "prompt_jobs"), _t(spark, root, "completion_log"))
    return res.drop("received_at")


def job_outcomes_by_model(spark, root):
    return C.job_outcomes_by_model(_t(spark, root, "prompt_jobs"), _t(spark, root, "completion_log"))


def retry_chains(spark, root):
    return C.retry_chains(_t(spark, root, "completion_log"))


def reply_text_stats(spark, root):
    return C.reply_text_stats(_t(spark, root, "prompt_jobs"), _t(spark, root, "completion_log"))


def reply_latency_quantiles(spark, root):
    return C.reply_latency_quantiles(_t(spark, root, "prompt_jobs"), _t(spark, root, "completion_log"))


# Streamed replies -----------------------------------------------------------


def stream_body_events(spark, root):
    return R.stream_body_events(_t(spark, root, "stream_bodies"))


def streamed_chat_inference(spark, root):
    return R.streamed_chat_inference(_t(spark, root, "stream_bodies")).select(
        "response_id", "job_id", "text", "finish_reason", "n_events", "done", "complete", "error"
    )


def chunk_assemble_batch(spark, root):
    return R.chunk_assemble_batch(_t(spark, root, "chunk_log"))


def late_chunks(spark, root):
    return R.late_chunks(_t(spark, root, "chunk_log"))


def chunk_delivery_quality(spark, root):
    return R.chunk_delivery_quality(_t(spark, root, "chunk_log"))


def time_to_first_token(spark, root):
    return R.time_to_first_token(_t(spark, root, "chunk_log"), _t(spark, root, "prompt_jobs"))


def incomplete_replies(spark, root):
    return R.incomplete_replies(_t(spark, root, "stream_bodies"), _t(spark, root, "chunk_log"))


# Links between papers and inference ------------------------------------------


def _replies(spark, root):
    return RS.all_replies(*(_t(spark, root, name) for name in ("completion_log", "stream_bodies", "chunk_log")))


def inference_results(spark, root):
    """The final result of every job, buffered or streamed, as stored."""
    results = RS.inference_results(_t(spark, root, "prompt_jobs"), _replies(spark, root))
    return written(results, new_run_dir(spark, "results"))


def paper_answers(spark, root):
    """Every paper with the newest answer to each instruction about it, as stored."""
    papers = papers_table(spark, root, ["paper_id", "title", "primary_category"])
    answers = RS.paper_answers(papers, _t(spark, root, "prompt_jobs"), inference_results(spark, root))
    return written(answers, new_run_dir(spark, "paper_answers"))


def serving_queue_replay(spark, root):
    """How long the answered jobs would wait on servers that take one request at a time."""
    return RS.serving_queue_replay(_t(spark, root, "prompt_jobs"), inference_results(spark, root))


def answer_support(spark, root):
    """Words of the answers about papers that their sources lack; unsupported answers are also stored on their own, for review."""
    run = new_run_dir(spark, "answer_support")
    papers = _stored_papers(spark, root, ["paper_id", "title", "abstract"])
    checked = written(RS.answer_support(papers, _t(spark, root, "prompt_jobs"), inference_results(spark, root)), f"{run}/answers")
    written(checked.where(~F.col("supported")), f"{run}/unsupported")
    return checked


def token_usage_by_model_day(spark, root):
    """Tokens spent by answered buffered jobs per model and day."""
    return C.token_usage_by_model_day(_t(spark, root, "prompt_jobs"), _t(spark, root, "completion_log"))


def attempt_failures_by_day(spark, root):
    """Stored buffered responses per model, UTC day and problem kind."""
    return C.attempt_failures_by_day(_t(spark, root, "prompt_jobs"), _t(spark, root, "completion_log"))
