"""The stateful jobs: stores written before parsing, restarts that send only what is missing.

The chunks, replies and feed pages here are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from feedloom.operators.remote import CallPolicy
from feedloom.plans.jobs import run_batch_inference, run_harvest, run_refetch, run_streamed_inference
from tests.test_edges import ATOM_HEAD, T0, entry, jobs_df, turns_df

FAST = CallPolicy(retries=1, backoff_s=0.0)


class Counting:
    """A made-up chat service that answers in upper case; with ``fail_odd`` it is busy for odd job ids."""

    def __init__(self, fail_odd=False):
        self.fail_odd = fail_odd

    def __call__(self, request, timeout):
        req = json.loads(request["request"])
        content = req["messages"][-1]["content"] or ""
        if self.fail_odd and request["job_id"] % 2 == 1:
            return 503, '{"object": "error", "message": "busy"}', None
        if req.get("stream"):
            ev = {"choices": [{"delta": {"content": content.upper()}, "finish_reason": "stop"}]}
            return 200, "data: " + json.dumps(ev) + "\n\ndata: [DONE]\n\n", None
        body = {"choices": [{"message": {"content": content.upper()}, "finish_reason": "stop"}], "usage": {"prompt_tokens": 1, "completion_tokens": 1}}
        return 200, json.dumps(body), None


def test_batch_inference_restarts_only_failed_jobs(spark, tmp_path):
    jobs = jobs_df(spark, [(i, None, None, f"p{i}", "m", None, None, False, T0) for i in range(6)])
    turns = turns_df(spark, [])
    store = str(tmp_path / "replies")
    first = {r["job_id"]: r for r in run_batch_inference(spark, jobs, turns, Counting(fail_odd=True), store, policy=CallPolicy(retries=0)).collect()}
    assert {k for k, r in first.items() if r["error"] is None} == {0, 2, 4}
    assert {first[k]["error"] for k in (1, 3, 5)} == {"busy"}
    second = {r["job_id"]: r for r in run_batch_inference(spark, jobs, turns, Counting(), store, policy=FAST).collect()}
    assert all(r["error"] is None and r["content"] == f"P{k}" for k, r in second.items())
    stored = spark.read.parquet(store)
    # three jobs answered at once, three answered on restart: the first ones were not sent again
    assert stored.count() == 9
    assert {r["job_id"]: r["attempts"] for r in second.values()} == {0: 1, 1: 2, 2: 1, 3: 2, 4: 1, 5: 2}


def test_streamed_inference_stores_bodies_then_replies(spark, tmp_path):
    jobs = jobs_df(spark, [(i, None, None, f"s{i}", "m", None, None, True, T0) for i in range(4)])
    store, replies = str(tmp_path / "bodies"), str(tmp_path / "replies")
    run_streamed_inference(spark, jobs, turns_df(spark, []), Counting(fail_odd=True), store, replies, policy=CallPolicy(retries=0))
    out = run_streamed_inference(spark, jobs, turns_df(spark, []), Counting(), store, replies, policy=FAST)
    done = {r["job_id"]: r["text"] for r in out.where("complete").collect()}
    assert done == {0: "S0", 1: "S1", 2: "S2", 3: "S3"}
    assert spark.read.parquet(store).count() == 6


class Feed:
    """A made-up feed that serves a one-entry Atom page for every URL, except offset 5 which is down."""

    def __call__(self, request, timeout):
        if "&start=5&" in request["url"]:
            return 503, b"<html/>", "HTTP Error 503"
        body = ATOM_HEAD + entry(request["url"][-40:].replace("&", "_") + "v1", "2024-01-01T00:00:00Z", "2024-01-01T00:00:00Z") + "</feed>"
        return 200, body.encode(), None


def test_refetch_appends_only_missing_pages(spark, tmp_path):
    specs = spark.createDataFrame([("x.A", 10, 5, T0)], "category string, n_papers bigint, batch_size bigint, requested_at timestamp")
    store = str(tmp_path / "pages")
    first = run_refetch(spark, specs, store, Feed(), policy=CallPolicy(retries=0, min_interval_s=0.0))
    assert sorted((r["start"], r["status"]) for r in first.collect()) == [(0, 200), (5, 503)]
    second = run_refetch(spark, specs, store, Feed(), policy=CallPolicy(retries=0, min_interval_s=0.0))
    assert [(r["start"], r["status"]) for r in second.collect()] == [(5, 503)]
    all_pages = spark.read.parquet(store)
    assert all_pages.count() == 3 and all_pages.select("page_id").distinct().count() == 3
    out = run_harvest(spark, all_pages, str(tmp_path / "harvest"))
    assert out["papers"].count() == 1 and out["quarantine"].count() == 0


class Busy(Counting):
    """A made-up chat service that is busy for the first two calls of every job."""

    def __init__(self, folder):
        super().__init__()
        self.folder = str(folder)

    def __call__(self, request, timeout):
        with open(f"{self.folder}/{request['job_id']}", "a+") as calls:
            calls.write("x")
            calls.seek(0)
            if len(calls.read()) <= 2:
                return 503, '{"object": "error", "message": "busy"}', None
        return super().__call__(request, timeout)


def test_every_attempt_is_stored(spark, tmp_path):
    jobs = jobs_df(spark, [(1, None, None, "p", "m", None, None, False, T0)])
    store = str(tmp_path / "replies")
    got = run_batch_inference(spark, jobs, turns_df(spark, []), Busy(tmp_path), store, policy=CallPolicy(retries=2, backoff_s=0.0), wave_size=1).collect()
    assert [(r["attempts"], r["content"]) for r in got] == [(3, "P")]
    assert sorted((r["attempt"], r["status"]) for r in spark.read.parquet(store).collect()) == [(1, 503), (2, 503), (3, 200)]


def test_a_run_that_dies_keeps_its_earlier_waves(spark, tmp_path):
    jobs = jobs_df(spark, [(i, None, None, f"p{i}", "m", None, None, False, T0) for i in range(10)])
    wave = F.pmod(F.xxhash64("job_id"), F.lit(4))
    last = jobs.orderBy(wave.desc(), "job_id").first()["job_id"]
    store = str(tmp_path / "replies")

    class Dying(Counting):
        def __call__(self, request, timeout):
            return (None, None, "gone") if request["job_id"] == last else super().__call__(request, timeout)

    with pytest.raises(Exception, match="call failed"):
        run_batch_inference(spark, jobs, turns_df(spark, []), Dying(), store, policy=CallPolicy(retries=0, on_error="raise"), wave_size=3)
    kept = spark.read.parquet(store).count()
    assert 0 < kept < 10
    got = run_batch_inference(spark, jobs, turns_df(spark, []), Counting(), store, policy=FAST, wave_size=3).collect()
    assert all(r["attempts"] == 1 and r["error"] is None for r in got) and len(got) == 10
    assert spark.read.parquet(store).count() == 10


def test_streamed_and_fetched_waves_survive_a_run_that_dies(spark, tmp_path):
    jobs = jobs_df(spark, [(i, None, None, f"s{i}", "m", None, None, True, T0) for i in range(10)])
    last = jobs.orderBy(F.pmod(F.xxhash64("job_id"), F.lit(4)).desc(), "job_id").first()["job_id"]
    store, replies = str(tmp_path / "bodies"), str(tmp_path / "replies")
    strict = CallPolicy(retries=0, on_error="raise", min_interval_s=0.0)

    class Dying(Counting):
        def __call__(self, request, timeout):
            return (None, None, "gone") if request["job_id"] == last else super().__call__(request, timeout)

    with pytest.raises(Exception, match="call failed"):
        run_streamed_inference(spark, jobs, turns_df(spark, []), Dying(), store, replies, policy=strict, wave_size=3)
    assert 0 < spark.read.parquet(store).count() < 10
    out = run_streamed_inference(spark, jobs, turns_df(spark, []), Counting(), store, replies, policy=FAST, wave_size=3)
    assert out.where("complete").count() == out.count() == 10

    specs = spark.createDataFrame([("x.A", 50, 5, T0)], "category string, n_papers bigint, batch_size bigint, requested_at timestamp")
    pages = str(tmp_path / "pages")

    class DyingFeed(Feed):
        def __call__(self, request, timeout):
            return (None, None, "gone") if request["page_id"] % 10 == 9 else (200, b"<feed xmlns='http://www.w3.org/2005/Atom'/>", None)

    with pytest.raises(Exception, match="call failed"):
        run_refetch(spark, specs, pages, DyingFeed(), policy=strict, wave_size=1)
    kept = spark.read.parquet(pages)
    assert 0 < kept.count() < 10 and kept.select("page_id").distinct().count() == kept.count()
