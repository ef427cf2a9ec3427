"""Final results of jobs, answers to papers, and requests cut to the context, from rows written by hand.

All prompts, turns and replies are made up for the tests.
"""

import collections
import datetime as dt
import json
import unicodedata

import pytest

from feedloom.operators import chat as C
from feedloom.operators import results as RS
from feedloom.plans import queries as Q
from feedloom.sources.tables import SCHEMAS
from tests import feed_bruteforce as R
from tests.compare import norm
from tests.conftest import data_dir
from tests.test_feed_jobs import raw
from tests.test_search import words

START = dt.datetime(2025, 1, 6, 12)


def at(minutes):
    return START + dt.timedelta(minutes=minutes)


def completion(text, reason="stop"):
    return json.dumps({"choices": [{"message": {"content": text}, "finish_reason": reason}]})


def event(text=None, reason=None):
    return json.dumps({"choices": [{"delta": {} if text is None else {"content": text}, "finish_reason": reason}]})


def body(*texts, done=True):
    return "".join(f"data: {event(t)}\n\n" for t in texts) + f"data: {event(reason='stop')}\n\n" + ("data: [DONE]\n\n" if done else "")


@pytest.fixture(scope="module")
def stores(spark):
    jobs = [(i, None, f"p{i % 3}", "Ask\nabout", "m", None, None, i >= 10, START) for i in (1, 2, 3, 4, 10, 11, 12, 13, 14)]
    log = [
        (1, 1, 1, 503, at(1), None, None), (2, 1, 2, 200, at(2), completion("old"), None), (3, 1, 3, 200, at(4), completion(" new "), None),
        (4, 1, 4, 500, at(9), None, "broken"),
        (5, 2, 1, 200, at(1), completion(None), None),
        (6, 3, 1, 200, at(1), '{"choices": []}', None),
        (7, 10, 1, 200, at(99), completion("a buffered reply to a streamed job"), None),
    ]
    bodies = [
        (20, 10, 200, at(3), body("from ", "body"), None), (21, 10, 200, at(3), body("higher id"), None), (22, 11, 200, at(3), body("cut", done=False), None),
        (23, 1, 200, at(50), body("a streamed reply to a buffered job"), None), (24, 13, 200, at(5), body("same time"), None),
    ]
    # Job 12's reply pauses for ten minutes, and its last chunk arrives an hour late; job 13's ends when its body arrived.
    chunks = [
        ("r12", 12, 0, at(1), event("slow "), at(1)), ("r12", 12, 1, at(11), event("reply", "length"), at(11)), ("r12", 12, 2, at(12), "[DONE]", at(72)),
        ("r12", 12, 0, at(1), event("slow "), at(1)), ("r13", 13, 0, at(4), event("log"), at(4)), ("r13", 13, 1, at(5), "[DONE]", at(5)),
    ]
    tables = {"prompt_jobs": jobs, "completion_log": log, "stream_bodies": bodies, "chunk_log": chunks}
    return [spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in tables.items()]


def test_results_take_the_newest_successful_reply(stores):
    jobs, *replies = stores
    got = {r["job_id"]: tuple(r)[2:] for r in RS.inference_results(jobs, RS.all_replies(*replies)).collect()}
    none = (None, None, None, None)
    assert {k: v[:-1] for k, v in got.items()} == {k: v[:-1] for k, v in {
        1: ("answered", "completion_log", " new ", "stop", at(4)),
        2: ("answered", "completion_log", None, "stop", at(1)),
        3: ("failed", *none),
        4: ("never_sent", *none),
        10: ("answered", "stream_bodies", "higher id", "stop", at(3)),
        11: ("failed", *none),
        12: ("answered", "chunk_log", "slow reply", "length", at(12)),
        13: ("answered", "stream_bodies", "same time", "stop", at(5)),
        14: ("never_sent", *none),
    }.items()}


def test_answers_are_the_newest_of_each_instruction(spark):
    papers = spark.createDataFrame([("p", "T", "c"), ("q", "U", None)], "paper_id string, title string, primary_category string")
    asked = [(1, None, "p", " Sum  up\nold text"), (2, None, "p", "Sum up\nnew text"), (3, None, "p", "sum up"), (4, 9, "p", "thread"), (5, None, "x", "gone"), (6, None, "p", None)]
    jobs = spark.createDataFrame([(*j, "m", None, None, False, START) for j in asked], SCHEMAS["prompt_jobs"])
    results = spark.createDataFrame(
        [(i, "m", "answered", c, at(t)) for i, c, t in ((1, "one", 5), (2, "two", 5), (3, "", 1), (4, "four", 9), (5, "five", 1), (6, "six", 1))],
        "job_id long, model string, outcome string, content string, replied_at timestamp",
    )
    got = {r["paper_id"]: (r["jobs"], [tuple(a) for a in r["answers"]]) for r in RS.paper_answers(papers, jobs, results).collect()}
    assert got == {"p": (5, [("Sum up", "two", "m", 2), ("sum up", "", "m", 3)]), "q": (0, [])}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_paper_has_its_answers(spark, folder):
    root = data_dir(folder)
    results = {r["job_id"]: r for r in Q.inference_results(spark, root).collect()}
    jobs = [j for j in raw(folder, "prompt_jobs") if j["paper_id"] is not None]
    newest = collections.defaultdict(dict)
    for j in sorted(jobs, key=lambda j: (results[j["job_id"]]["replied_at"] or START.replace(year=1), j["job_id"])):
        r = results[j["job_id"]]
        if r["outcome"] == "answered" and r["content"] is not None and j["prompt"] is not None and j["thread_id"] is None:
            newest[j["paper_id"]][R.clean(j["prompt"].split("\n")[0])] = (r["content"], j["model"], j["job_id"])
    counts = collections.Counter(j["paper_id"] for j in jobs)
    got = {r["paper_id"]: (r["title"], r["jobs"], [tuple(a) for a in r["answers"]]) for r in Q.paper_answers(spark, root).collect()}
    papers = R.papers(raw(folder, "feed_pages"))
    assert got == {p["paper_id"]: (p["title"], counts[p["paper_id"]], sorted((k, *v) for k, v in newest[p["paper_id"]].items())) for p in papers}


def plain_requests(messages, prompt, room):
    """Lists of (messages, words) for one job by the rules as they read."""
    count = lambda text: len((text or "").split())
    if messages is not None:
        head = messages[:1] if messages and messages[0][0] == "system" else []
        for kept in range(len(messages) - len(head), 0, -1):
            some = head + messages[len(messages) - kept :]
            if sum(count(c) for _, c in some) <= room:
                return [(some, sum(count(c) for _, c in some))]
        return [(None, None)]
    first, mark, rest = (prompt or "").partition("\n")
    instruction, rest = (first + mark, rest.split()) if mark else ("", first.split())
    room -= count(instruction)
    if room <= 0 or not rest:
        return [(None, None)]
    parts = [rest[i : i + room] for i in range(0, len(rest), room)]
    return [([("user", instruction + " ".join(p))], count(instruction) + len(p)) for p in parts]


@pytest.mark.parametrize("folder, context", [("sf0.01", 1024), ("odd", 1024), ("odd", 150)])
def test_long_requests_are_cut_to_the_context(spark, folder, context):
    root = data_dir(folder)
    turns, jobs = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("chat_turns", "prompt_jobs"))
    sent = {r["job_id"]: [tuple(m) for m in r["messages"]] for r in C.build_chat_requests(jobs, turns).collect()}
    expected = {}
    for j in raw(folder, "prompt_jobs"):
        room = context - (128 if j["max_tokens"] is None else j["max_tokens"])
        if sum(len((c or "").split()) for _, c in sent[j["job_id"]]) > room:
            parts = plain_requests(sent[j["job_id"]] if j["thread_id"] is not None else None, j["prompt"], room)
            expected |= {(j["job_id"], i): p for i, p in enumerate(parts)}
    got = {(r["job_id"], r["part"]): (r["messages"] and [tuple(m) for m in r["messages"]], r["words"]) for r in C.requests_within_context(jobs, turns, context).collect()}
    assert got == expected and expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_a_server_takes_one_job_at_a_time(spark, folder):
    root = data_dir(folder)
    replied = {r["job_id"]: norm(r["replied_at"]) for r in Q.inference_results(spark, root).collect() if r["outcome"] == "answered"}
    free, expected = {}, {}
    for j in sorted(raw(folder, "prompt_jobs"), key=lambda j: (j["submitted_at"], j["job_id"])):
        if j["job_id"] in replied:
            started = max(j["submitted_at"], free.get(j["model"], j["submitted_at"]))
            free[j["model"]] = started + max(replied[j["job_id"]] - j["submitted_at"], dt.timedelta(0))
            expected[j["job_id"]] = (j["model"], started, free[j["model"]], (started - j["submitted_at"]) // dt.timedelta(milliseconds=1))
    got = {r["job_id"]: tuple(norm(c) for c in r[1:]) for r in Q.serving_queue_replay(spark, root).collect()}
    assert got == expected and expected


def test_a_backlog_lasts_for_days(spark):
    jobs = [(i, None, None, "", "m", None, None, False, at(60 * h)) for i, h in enumerate((0, 1, 30, 80))]
    results = spark.createDataFrame([(i, "answered", at(60 * h)) for i, h in enumerate((40, 6, 29, 81))], "job_id long, outcome string, replied_at timestamp")
    got = {r["job_id"]: r["waited_ms"] / 3_600_000 for r in RS.serving_queue_replay(spark.createDataFrame(jobs, SCHEMAS["prompt_jobs"]), results).collect()}
    assert got == {0: 0, 1: 39, 2: 15, 3: 0}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_answers_are_held_against_their_sources(spark, folder):
    root = data_dir(folder)
    papers = {p["paper_id"]: set(words(p["title"]) + words(p["abstract"])) for p in R.papers(raw(folder, "feed_pages"))}
    used = collections.Counter(w for own in papers.values() for w in own)
    jobs = {j["job_id"]: j for j in raw(folder, "prompt_jobs")}
    expected = {}
    for r in Q.inference_results(spark, root).collect():
        job = jobs[r["job_id"]]
        if r["outcome"] == "answered" and r["content"] is not None and job["paper_id"] in papers:
            missing = sorted(set(words(r["content"])) - papers[job["paper_id"]] - set(words(job["prompt"])))
            figures = [w for w in missing if any(unicodedata.category(c)[0] == "N" for c in w)]
            terms = [w for w in missing if w not in figures and 100 * used[w] <= len(papers)]
            expected[r["job_id"]] = (job["paper_id"], figures, terms, not figures and not terms)
    assert {r["job_id"]: tuple(r)[1:] for r in Q.answer_support(spark, root).collect()} == expected and expected
