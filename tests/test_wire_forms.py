"""Valid and broken forms of pages and replies, made up for the tests."""

from feedloom.operators.chat import parse_completion
from feedloom.operators.replies import stream_body_events
from feedloom.sources.feed_xml import parse_pages

ATOM, SEARCH = "http://www.w3.org/2005/Atom", "http://a9.com/-/spec/opensearch/1.1/"
ENTRY = "<entry><id>http://x/abs/1v1</id></entry>"
FEED = f'<feed xmlns="{ATOM}" xmlns:o="{SEARCH}"><o:totalResults>7</o:totalResults>{ENTRY}</feed>'


def test_page_forms(spark):
    forms = {
        FEED: (None, 1, 7),
        "﻿" + FEED: (None, 1, 7),
        f'<?xml version="1.0"?>\n<!DOCTYPE feed [<!ENTITY a "b>">]>\n{FEED}\n<!-- end -->\n': (None, 1, 7),
        f'<a:feed xmlns:a="{ATOM}">{ENTRY.replace("</", "</a:").replace("<e", "<a:e").replace("<i", "<a:i")}</a:feed>': (None, 1, None),
        f'<feed xmlns="{ATOM}"><o:totalResults xmlns:o="{SEARCH}">8</o:totalResults></feed>': (None, 0, 8),
        f'<feed xmlns="{ATOM}"><totalResults xmlns="{SEARCH}">9</totalResults></feed>': (None, 0, 9),
        f'<feed xmlns="{ATOM}"/>': (None, 0, None),
        f"{FEED}<!-- a comment with </feed> in it - --><?end?>\n": (None, 1, 7),
        f'<feed xmlns="{ATOM}" note="a > b" other=\'"/>\'>{ENTRY}</feed>': (None, 1, None),
        f'<feed xmlns="{ATOM}"/> text': ("not_xml", None, None),
        f'<feed xmlns="{ATOM}"/><!-- end -->': (None, 0, None),
        FEED + " and more": ("not_xml", None, None),
        FEED + "<more/>": ("not_xml", None, None),
        FEED[:-9]: ("not_xml", None, None),
        '<feed xmlns="http://other/"></feed>': ("not_feed", None, None),
        "<html><body></body></html>": ("not_feed", None, None),
    }
    pages = spark.createDataFrame([(i, 200, f.encode()) for i, f in enumerate(forms)], "page_id int, status int, body binary")
    got = {r.page_id: (r.problem, r.n_entries, r.total_results) for r in parse_pages(pages).collect()}
    assert got == dict(enumerate(forms.values()))


def test_reply_forms(spark):
    good = '{"choices":[{"message":{"content":" hi "},"finish_reason":"stop"}],"usage":{"prompt_tokens":3.0,"completion_tokens":1}}'
    forms = [
        (good, (" hi ", 3, None)),
        ("", (None, None, "invalid_json")),
        (None, (None, None, "invalid_json")),
        ('{"error":"overloaded"}', (None, None, "empty_choices")),
        ('{"error":{"message":"busy"}}', (None, None, "busy")),
        (good + " junk", (None, None, "invalid_json")),
        (good + good, (None, None, "invalid_json")),
        ('{"choices":[{"message":{"content":null}}]}', (None, None, None)),
    ]
    raw = spark.createDataFrame([(i, 200, b, None) for i, (b, _) in enumerate(forms)], "i int, status int, body string, error string")
    got = {r.i: (r.content, r.prompt_tokens, r.error) for r in parse_completion(raw).collect()}
    assert got == {i: e for i, (_, e) in enumerate(forms)}


def test_event_forms(spark):
    body = 'data: {"choices":[{"delta":{"content":"a"}}],"usage":{"prompt_tokens":1.0}}\n\ndata: {"choices":[]} x\n\ndata: \n\ndata: [DONE]\n'
    bodies = spark.createDataFrame([(1, 200, body)], "response_id long, status int, body string")
    got = [(r.seq, r.delta, r.done, r.error) for r in stream_body_events(bodies).orderBy("seq").collect()]
    assert got == [(0, "a", False, None), (1, None, False, "invalid_json"), (2, None, False, "invalid_json"), (3, None, True, None)]
