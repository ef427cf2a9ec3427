"""Edge cases of the operators on small rows built here.

All feed pages, chat turns, replies and event bodies in this module are made up
for the tests, including the deliberately broken XML and JSON.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from feedloom.functions import clean_text, word_count
from feedloom.operators import chat as C
from feedloom.operators import papers as P
from feedloom.operators import replies as RP
from feedloom.operators.remote import CallPolicy, chat_complete, feed_fetch

T0 = dt.datetime(2025, 1, 6, 12, 0, 0)


def test_clean_text_matches_python_split(spark):
    samples = [None, "", " \t\n", "  a\r\n\tb ", "a  b", "a\u001fb", "a​b", "x　 y\u0085z", " a "]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r[0] for r in df.select(clean_text("s")).collect()]
    assert got == [" ".join((s or "").split()) for s in samples]
    assert got[:6] == ["", "", "", "a b", "a b", "a b"] and got[6] == "a​b"
    twice = [r[0] for r in df.select(clean_text(clean_text("s"))).collect()]
    assert twice == got
    words = [r[0] for r in df.select(word_count("s")).collect()]
    assert words == [len((s or "").split()) for s in samples]


ATOM_HEAD = '<?xml version="1.0" encoding="UTF-8"?>\n<feed xmlns="http://www.w3.org/2005/Atom" xmlns:os="http://a9.com/-/spec/opensearch/1.1/" xmlns:px="https://feed.example.org/schemas/atom">'


def entry(pid, published, updated, cats=("x.A",), title="T", authors=("A",)):
    a = "".join(f"<author><name>{n}</name></author>" for n in authors)
    c = "".join(f'<category term="{t}"/>' for t in cats)
    return (
        f"<entry><id>https://papers.example.org/abs/{pid}</id><updated>{updated}</updated><published>{published}</published>"
        f"<title>{title}</title><summary> s &amp; t </summary>{a}<px:primary_category term=\"{cats[0]}\"/>{c}</entry>"
    )


def pages_df(spark, rows):
    return spark.createDataFrame(
        [(i, "x.A", 0, T0 + dt.timedelta(hours=i), s, None if b is None else b.encode()) for i, (s, b) in enumerate(rows)],
        "page_id bigint, category string, start bigint, fetched_at timestamp, status int, body binary",
    )


def test_bad_date_keeps_page_and_latest_copy_wins(spark):
    p1 = ATOM_HEAD + entry("2v1", "not a date", "2024-02-01T00:00:00Z") + entry("3v1", "2024-01-05T00:00:00Z", "2024-01-05T00:00:00Z", title="old") + "</feed>"
    p2 = ATOM_HEAD + entry("3v2", "2024-01-05T00:00:00Z", "2024-03-01T00:00:00Z", cats=("y.B", "x.A"), title=" new\tone ") + "</feed>"
    pages = pages_df(spark, [(200, p1), (200, p2)])
    papers = {r["paper_id"]: r for r in P.harvest_papers(pages).collect()}
    assert set(papers) == {"2", "3"}
    assert papers["2"]["published"] is None and papers["2"]["updated"] == dt.datetime(2024, 2, 1)
    assert papers["3"]["version"] == 2 and papers["3"]["title"] == "new one" and papers["3"]["abstract"] == "s & t"
    assert [r["paper_id"] for r in P.papers_in_category(P.harvest_papers(pages), "x.A").collect()] != []
    second_only = P.papers_in_category(P.harvest_papers(pages), "y.B").collect()
    assert [r["paper_id"] for r in second_only] == ["3"]
    q = P.quarantined_entries(pages).collect()
    assert [(r["page_id"], r["position"], r["raw_published"]) for r in q] == [(0, 0, "not a date")]


def test_order_ties_nulls_and_pages(spark):
    rows = [("b", dt.datetime(2024, 1, 2)), ("a", dt.datetime(2024, 1, 2)), ("c", None), ("d", dt.datetime(2024, 1, 3))]
    papers = spark.createDataFrame(rows, "paper_id string, published timestamp").withColumn("title", F.col("paper_id"))
    assert [r["paper_id"] for r in P.newest_papers(papers, 10).collect()] == ["d", "a", "b", "c"]
    pages = [r["paper_id"] for s in range(0, 4, 3) for r in P.papers_page(papers, s, 3).orderBy("position").collect()]
    assert pages == ["d", "a", "b", "c"]
    assert P.papers_page(papers, 10, 3).count() == 0


def test_budget_edges(spark):
    df = spark.createDataFrame([(1, 896, 128), (2, 897, 128), (3, None, 128)], "job_id long, tokens long, max_tokens long")
    got = {r["job_id"]: (r["fits"], r["overflow"]) for r in C.context_budget(df).collect()}
    assert got == {1: (True, 0), 2: (False, 1), 3: (None, None)}


def jobs_df(spark, rows):
    return spark.createDataFrame(
        rows,
        "job_id bigint, thread_id bigint, paper_id string, prompt string, model string, temperature double, "
        "max_tokens bigint, stream boolean, submitted_at timestamp",
    )


def turns_df(spark, rows):
    return spark.createDataFrame(rows, "thread_id bigint, turn int, role string, content string, sent_at timestamp")


def test_requests_json_shape(spark):
    jobs = jobs_df(
        spark,
        [
            (1, None, None, 'say "hi"\nü', "m", None, None, False, T0),
            (2, 7, None, None, "m", 0.0, 5, True, T0),
            (3, 8, None, None, "m", 1.5, 9, None, T0),
            (4, None, None, None, "m", None, None, False, T0),
        ],
    )
    turns = turns_df(spark, [(7, 1, "assistant", "b", T0), (7, 0, "user", None, T0), (7, 0, "user", None, T0)])
    got = {r["job_id"]: r for r in C.build_chat_requests(jobs, turns).collect()}
    assert got[1]["request"] == '{"model":"m","messages":[{"role":"user","content":"say \\"hi\\"\\nü"}],"temperature":0.7,"max_tokens":128}'
    assert got[2]["request"] == '{"model":"m","messages":[{"role":"user","content":null},{"role":"assistant","content":"b"}],"temperature":0.0,"max_tokens":5,"stream":true}'
    assert json.loads(got[3]["request"])["messages"] == [] and "stream" not in json.loads(got[3]["request"])
    assert json.loads(got[4]["request"])["messages"] == [{"role": "user", "content": None}]


def test_thread_roles(spark):
    turns = turns_df(
        spark,
        [(1, 0, "system", "s", T0), (1, 1, "user", "u", T0), (1, 2, "assistant", "a", T0), (2, 0, "assistant", "a", T0), (3, 1, "user", None, T0), (3, 1, "user", "", T0)],
    )
    got = {r["thread_id"]: r for r in C.thread_messages(turns).collect()}
    assert got[1]["roles_ok"] and not got[2]["roles_ok"] and not got[3]["roles_ok"]
    assert [m["content"] for m in got[3]["messages"]] == [None, ""]


def log_df(spark, rows):
    return spark.createDataFrame(rows, "response_id bigint, job_id bigint, attempt int, status int, received_at timestamp, body string, error string")


def test_reply_errors(spark):
    ok = json.dumps({"choices": [{"message": {"content": " kept "}, "finish_reason": "stop"}], "usage": {"prompt_tokens": 3, "completion_tokens": 2}})
    rows = [
        (1, 1, 1, 200, T0, '{"choices": [{"message": {"content": "x"}', None),
        (2, 2, 1, 200, T0, '{"choices": []}', None),
        (3, 3, 1, 500, T0, '{"error": {"message": "boom"}}', None),
        (4, 4, 1, 503, T0, '{"object": "error", "message": "busy"}', None),
        (5, 5, 1, None, T0, None, "timed out"),
        (6, 6, 1, 200, T0, ok, None),
        (7, 6, 2, 200, T0 - dt.timedelta(seconds=1), '{"choices": []}', None),
    ]
    got = {r["response_id"]: r for r in C.completion_attempts_parsed(log_df(spark, rows)).collect()}
    assert [got[i]["error"] for i in range(1, 8)] == ["invalid_json", "empty_choices", "boom", "busy", "timed out", None, "empty_choices"]
    assert got[6]["content"] == " kept " and got[1]["content"] is None
    assert [got[i]["retryable"] for i in (3, 4, 5, 6)] == [True, True, True, False]
    jobs = jobs_df(spark, [(6, None, None, "p", "m", None, None, False, T0)])
    final = C.batch_chat_inference(jobs, log_df(spark, rows)).where("job_id = 6").collect()[0]
    assert final["attempts"] == 2 and final["error"] == "empty_choices"


def sse(*events, crlf=False):
    nl = "\r\n" if crlf else "\n"
    return "".join(f"{e}{nl}{nl}" for e in events)


def ev(content=None, finish=None, role=False):
    delta = {"role": "assistant"} if role else ({} if content is None else {"content": content})
    return "data: " + json.dumps({"model": "m", "choices": [{"delta": delta, "finish_reason": finish}]})


def test_stream_bodies(spark):
    b1 = sse(ev(role=True), ": keep-alive", ev(" a "), ev("b", "stop"), "data: [DONE]", crlf=True)
    # made-up bodies: b2 carries a truncated JSON event, b3 an error event
    b2 = sse(ev(role=True), ev("x"), 'data: {"choices": [', "data: [DONE]")
    b3 = sse(ev(role=True), 'data: {"error": {"message": "overloaded"}}')
    bodies = spark.createDataFrame(
        [(1, 1, 200, T0, b1, None), (2, 2, 200, T0, b2, None), (3, 3, 200, T0, b3, None), (4, 4, 502, T0, "bad gateway", None)],
        "response_id bigint, job_id bigint, status int, received_at timestamp, body string, error string",
    )
    events = RP.stream_body_events(bodies).where("response_id = 1").orderBy("seq").collect()
    assert [(e["seq"], e["delta"], e["done"]) for e in events] == [(0, None, False), (1, " a ", False), (2, "b", False), (3, None, True)]
    got = {r["response_id"]: r for r in RP.streamed_chat_inference(bodies).collect()}
    assert (got[1]["text"], got[1]["finish_reason"], got[1]["n_events"], got[1]["complete"]) == (" a b", "stop", 4, True)
    assert got[2]["error"] == "invalid_json" and not got[2]["complete"]
    assert got[3]["error"] == "overloaded" and not got[3]["done"]
    assert got[4]["error"] == "http 502" and got[4]["text"] == "" and got[4]["n_events"] == 0
    reasons = {r["reply_id"]: r["reason"] for r in RP.incomplete_replies(bodies, spark.createDataFrame([], "request_id string, job_id bigint, seq int, ts timestamp, payload string, ingested_at timestamp")).collect()}
    assert reasons == {"2": "invalid_json", "3": "error_event", "4": "http"}


def chunk_rows(rid, texts, start=T0, done=True, skip=(), lag=dt.timedelta(milliseconds=20)):
    payloads = [ev(role=True)[6:]] + [ev(t)[6:] for t in texts] + ([ "[DONE]"] if done else [])
    return [
        (rid, 1, i, start + dt.timedelta(seconds=i), p, start + dt.timedelta(seconds=i) + lag)
        for i, p in enumerate(payloads)
        if i not in skip
    ]


CHUNK_SCHEMA = "request_id string, job_id bigint, seq int, ts timestamp, payload string, ingested_at timestamp"


def test_chunk_assembly_ignores_order_and_repeats(spark):
    rows = chunk_rows("r1", ["ab", "c ", "d"]) + chunk_rows("r2", ["x"], skip=(1,)) + chunk_rows("r3", ["y"], done=False)
    shuffled = list(reversed(rows)) + rows[:3]
    a = {r["request_id"]: r for r in RP.chunk_assemble_batch(spark.createDataFrame(rows, CHUNK_SCHEMA)).collect()}
    b = {r["request_id"]: r for r in RP.chunk_assemble_batch(spark.createDataFrame(shuffled, CHUNK_SCHEMA).repartition(5)).collect()}
    assert a == b
    assert a["r1"]["text"] == "abc d" and a["r1"]["complete"] and a["r1"]["n_chunks"] == 5
    assert not a["r2"]["complete"] and not a["r3"]["complete"] and not a["r3"]["done"]


def test_sessions_split_on_pause_and_drop_late(spark):
    rows = chunk_rows("r1", ["a", "b"])
    rows += [("r2", 2, 0, T0, ev("late")[6:], T0 + dt.timedelta(minutes=40))]
    paused = chunk_rows("r3", ["p", "q"])
    paused = paused[:2] + [(r, j, s, ts + dt.timedelta(minutes=9), p, ing + dt.timedelta(minutes=9)) for r, j, s, ts, p, ing in paused[2:]]
    s = RP.chunk_sessions(spark.createDataFrame(rows + paused, CHUNK_SCHEMA)).collect()
    by = {}
    for r in s:
        by.setdefault(r["request_id"], []).append(r)
    assert "r2" not in by
    assert len(by["r1"]) == 1 and by["r1"][0]["complete"]
    assert by["r1"][0]["session_end"] == T0 + dt.timedelta(seconds=3, minutes=5)
    assert len(by["r3"]) == 2 and not any(r["complete"] for r in by["r3"])
    late = RP.late_chunks(spark.createDataFrame(rows, CHUNK_SCHEMA)).collect()
    assert [(r["request_id"], r["lateness_s"]) for r in late] == [("r2", 2400)]


class Flaky:
    """Fails the first call for each url with 503, then answers; 'dead' urls always fail."""

    def __init__(self):
        self.seen = set()

    def __call__(self, request, timeout):
        url = request["url"]
        if "dead" in url:
            return 503, b"busy", None
        if url not in self.seen:
            self.seen.add(url)
            return 503, b"busy", None
        return 200, b"<feed/>", None


def test_fetch_retries_then_succeeds_or_reports(spark):
    reqs = spark.createDataFrame([("u1",), ("dead",)], "url string")
    got = {r["url"]: r for r in feed_fetch(reqs, Flaky(), parallelism=1, policy=CallPolicy(retries=2, backoff_s=0.0)).collect()}
    assert got["u1"]["status"] == 200 and got["u1"]["attempts"] == 2 and got["u1"]["body"] == b"<feed/>"
    assert got["dead"]["status"] == 503 and got["dead"]["attempts"] == 3
    with pytest.raises(Exception):
        feed_fetch(reqs, Flaky(), policy=CallPolicy(retries=0, backoff_s=0.0, on_error="raise")).collect()


def test_chat_complete_one_row_per_request(spark):
    def backend(request, timeout):
        if request["job_id"] == 2:
            raise ConnectionError("refused")
        return 200, '{"choices": [{"message": {"content": "ok"}, "finish_reason": "stop"}]}', None

    reqs = spark.createDataFrame([(1, "{}"), (2, "{}"), (3, "{}")], "job_id long, request string")
    out = chat_complete(reqs, backend, parallelism=2, policy=CallPolicy(retries=1, backoff_s=0.0)).collect()
    got = {r["job_id"]: r for r in out}
    assert len(out) == 3 and got[2]["status"] is None and got[2]["error"] == "refused" and got[2]["attempts"] == 2
    assert got[1]["status"] == 200 and got[1]["body"].startswith("{")


def test_generic_forms(spark):
    from feedloom.functions import normalize_whitespace
    from feedloom.operators.chat import chat_messages

    df = spark.createDataFrame([(" a\t b ", None)], "x string, y string")
    assert normalize_whitespace(df, ["x", "y"]).collect()[0].asDict() == {"x": "a b", "y": ""}
    turns = spark.createDataFrame(
        [(1, 2, "user", "b"), (1, 1, "user", "a"), (1, 1, "user", "a"), (2, 5, "assistant", None)],
        "conv long, pos long, role string, content string",
    )
    got = {r["conv"]: [m["content"] for m in r["messages"]] for r in chat_messages(turns, "conv", ["pos"]).collect()}
    assert got == {1: ["a", "b"], 2: [None]}
    papers = spark.createDataFrame([("a", T0, "x"), ("b", None, "y")], "paper_id string, published timestamp, title string")
    assert [(r["rank"], r["paper_id"], r["title"]) for r in P.papers_latest(papers, 5).collect()] == [(1, "a", "x"), (2, "b", "y")]


def test_raw_zone_json_round_trip(spark, tmp_path):
    from feedloom.sources.raw_zone import raw_zone_roundtrip

    rows = [("p1", None, "", None, None, None, [], [], None), ("p2", 3, "ü", "a\nb", T0, T0, ["a", ""], ["c"], "x")]
    df = spark.createDataFrame(rows, P.PAPERS_SCHEMA)
    back = raw_zone_roundtrip(df, str(tmp_path / "z"), partition_by="primary_category", fmt="json")
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


def test_pages_anywhere_follow_the_order(spark):
    rows = [(f"p{i:04d}", None if i % 17 == 0 else T0 - dt.timedelta(hours=i % 50), f"t{i}") for i in range(700)]
    papers = spark.createDataFrame(rows, "paper_id string, published timestamp, title string").repartition(7)
    order = sorted(rows, key=lambda r: (r[1] is None, r[1] and -r[1].timestamp(), r[0]))
    for start, size in [(0, 10), (95, 30), (0, 0), (640, 100), (690, 5), (800, 5)]:
        got = [tuple(r) for r in P.papers_page(papers, start, size).orderBy("position").collect()]
        assert [(r[0], r[1], r[3]) for r in got] == [(start + i, r[0], r[2]) for i, r in enumerate(order[start : start + size])]
    assert P.papers_page(papers.limit(0)).count() == 0


def test_revision_delay_with_missing_dates(spark):
    day = dt.timedelta(days=1)
    rows = [
        ("a", 1, "t", "s", T0, T0, [], ["x"], "x"),
        ("b", 2, "t", "s", T0, T0 + 3 * day, [], ["x"], "x"),
        ("c", 3, "t", "s", None, T0 + day, [], ["x"], "x"),
        ("d", None, "t", "s", T0, T0 + day, [], ["x"], "x"),
        ("e", 1, "t", "s", T0, T0, [], ["y"], "y"),
    ]
    got = {r["primary_category"]: r.asDict() for r in P.revision_delay_by_category(spark.createDataFrame(rows, P.PAPERS_SCHEMA)).collect()}
    assert got["x"] == dict(primary_category="x", papers=4, revised=2, mean_days=3.0, max_days=3.0, median_days=3.0)
    assert got["y"] == dict(primary_category="y", papers=1, revised=0, mean_days=None, max_days=None, median_days=None)


def test_attempt_failures_by_kind(spark):
    ok = json.dumps({"choices": [{"message": {"content": "x"}, "finish_reason": "stop"}]})
    day2 = T0 + dt.timedelta(days=1)
    rows = [
        (1, 1, 1, 200, T0, ok, None),
        (2, 1, 2, 200, T0, ok, None),
        (3, 2, 1, 429, T0, '{"error": {"message": "slow down"}}', None),
        (4, 2, 2, 502, T0, "<html/>", None),
        (5, 3, 1, 400, T0, '{"error": {"message": "bad"}}', None),
        (6, 3, 2, None, T0, None, "reset"),
        (7, 4, 1, 200, T0, "{", None),
        (8, 4, 2, 200, T0, '{"choices": []}', None),
        (9, 4, 3, 200, T0, '{"error": {"message": "oops"}}', None),
        (10, 9, 1, 200, day2, ok, None),
    ]
    jobs = jobs_df(spark, [(j, None, None, "p", "m", None, None, False, T0) for j in (1, 2, 3, 4)])
    got = {(r["model"], r["day"], r["problem"]): (r["responses"], r["jobs"]) for r in C.attempt_failures_by_day(jobs, log_df(spark, rows)).collect()}
    d1, d2 = T0.date(), day2.date()
    assert got == {
        ("m", d1, None): (2, 1),
        ("m", d1, "rate_limited"): (1, 1),
        ("m", d1, "server_error"): (1, 1),
        ("m", d1, "client_error"): (1, 1),
        ("m", d1, "transport"): (1, 1),
        ("m", d1, "invalid_json"): (1, 1),
        ("m", d1, "empty_choices"): (1, 1),
        ("m", d1, "error_body"): (1, 1),
        (None, d2, None): (1, 1),
    }


def test_flagship_from_pages_follows_the_winning_copy(spark):
    d = "2024-01-0{}T00:00:00Z"
    # Paper 1 left x.A in its newer copy; paper 2's newer copy has a new title; paper 3 is only on the first page.
    first = ATOM_HEAD + entry("1v1", d.format(1), d.format(1)) + entry("2v1", d.format(2), d.format(2), title="Old") + entry("3v1", d.format(3), d.format(3)) + "</feed>"
    second = ATOM_HEAD + entry("1v2", d.format(1), d.format(5), cats=("y.B",)) + entry("2v2", d.format(2), d.format(6), title="New") + "</feed>"
    pages = pages_df(spark, [(200, first), (200, second)])
    got = [(r["rank"], r["paper_id"], r["title"]) for r in P.latest_papers_in_category_from_pages(pages, "x.A", 10).orderBy("rank").collect()]
    assert got == [(1, "3", "T"), (2, "2", "New")]
    stored = P.latest_papers_in_category(P.harvest_papers(pages), "x.A", 10)
    assert sorted(tuple(r) for r in stored.collect()) == sorted(
        tuple(r) for r in P.latest_papers_in_category_from_pages(pages, "x.A", 10).collect()
    )
    preview = sorted(tuple(r) for r in P.papers_preview_from_pages(pages, 2, 2).collect())
    assert preview == sorted(tuple(r) for r in P.papers_preview(P.harvest_papers(pages), 2, 2).collect())
    assert [r[1] for r in preview] == ["3", "2"]
    assert P.latest_papers_in_category_from_pages(pages, "z.Z", 10).count() == 0


def test_tokenizer_files_of_one_name_work_in_one_session(spark, tmp_path):
    from tokenizers import Tokenizer, models, pre_tokenizers

    from feedloom.operators.tokens import count_tokens

    df = spark.createDataFrame([("a-b c",)], "text string")
    for folder, splitter, expected in (("one", pre_tokenizers.WhitespaceSplit(), 2), ("two", pre_tokenizers.Whitespace(), 4)):
        tok = Tokenizer(models.WordLevel({"?": 0}, unk_token="?"))
        tok.pre_tokenizer = splitter
        (tmp_path / folder).mkdir()
        tok.save(str(tmp_path / folder / "tokenizer.json"))
        assert count_tokens(df, "text", str(tmp_path / folder / "tokenizer.json")).first()["tokens"] == expected
