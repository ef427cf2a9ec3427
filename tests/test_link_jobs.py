"""Token counts and the jobs that join papers with inference, against direct computations."""

import collections
import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedloom.operators import chat as C
from feedloom.plans import queries as Q
from tests.compare import diff, norm
from tests.conftest import data_dir


def test_token_counts_equal_the_tokenizer(spark):
    from tokenizers import Tokenizer

    root = data_dir("sf0.01")
    path = Q.default_tokenizer_path()
    tok = Tokenizer.from_file(path)
    tok.no_truncation()
    got = Q.prompt_token_counts(spark, root, tokenizer_path=path)
    msgs = C.job_messages(spark.read.parquet(f"{root}/prompt_jobs.parquet"), spark.read.parquet(f"{root}/chat_turns.parquet"))
    for r in got.join(msgs.select("job_id", "messages"), "job_id").collect():
        expect = sum(len(tok.encode(m["content"], add_special_tokens=False).ids) for m in r["messages"] if m["content"] is not None)
        assert r["tokens"] == expect
        assert r["fits"] == (r["tokens"] + r["max_tokens"] <= 1024)


def test_latency_quantiles_within_rank_tolerance(spark):
    root = data_dir("sf0.1")
    batch = Q.batch_chat_inference(spark, root).where(F.col("error").isNull()).select("job_id", "model")
    from feedloom.operators.chat import final_attempts
    from feedloom.sources.tables import read_table

    final = final_attempts(read_table(spark, root, "completion_log")).select("job_id", "received_at")
    jobs = read_table(spark, root, "prompt_jobs").select("job_id", "submitted_at")
    lat = collections.defaultdict(list)
    for r in batch.join(final, "job_id").join(jobs, "job_id").collect():
        lat[r["model"]].append((r["received_at"] - r["submitted_at"]).total_seconds())
    got = {r["model"]: r for r in Q.reply_latency_quantiles(spark, root).collect()}
    assert set(got) == set(lat)
    for model, values in lat.items():
        values.sort()
        n = len(values)
        assert got[model]["jobs"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = got[model][col]
            lo = sum(1 for x in values if x < v - 1e-6)
            hi = sum(1 for x in values if x <= v + 1e-6)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (model, col, v, lo, hi, target)


def _within_rank(values, v, q):
    n = len(values)
    lo = sum(1 for x in values if x < v - 1e-6)
    hi = sum(1 for x in values if x <= v + 1e-6)
    return lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
