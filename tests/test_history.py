"""The history of papers, and requests for new ones as pages arrive."""

import json

import pandas as pd
import pytest

from feedloom.plans import queries as Q
from feedloom.sources.tables import read_table
from tests import feed_bruteforce as R
from tests.compare import norm
from tests.conftest import data_dir
from tests.test_feed_jobs import raw

COLUMNS = ["paper_id", "version", "title", "abstract", "published", "updated", "authors", "categories", "primary_category"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_holds_the_papers_of_every_moment(spark, folder):
    pages = raw(folder, "feed_pages")
    states = [{k: norm(v) for k, v in r.asDict().items()} for r in Q.paper_history(spark, data_dir(folder)).collect()]
    moments = sorted({p["fetched_at"] for p in pages})
    for at in [moments[0], *moments[5 :: max(len(moments) // 12, 1)], moments[-1]]:
        expected = R.papers([p for p in pages if p["fetched_at"] <= at])
        held = [s for s in states if s["valid_from"] <= at and (s["valid_to"] is None or s["valid_to"] > at)]
        assert sorted([tuple(norm(p[c]) for c in COLUMNS) for p in expected], key=str) == sorted([tuple(s[c] for c in COLUMNS) for s in held], key=str)
    spans = {}
    for s in sorted(states, key=lambda s: (s["paper_id"], s["valid_from"])):
        before = spans.get(s["paper_id"])
        assert before is None or (before["valid_to"] == s["valid_from"] and any(before[c] != s[c] for c in COLUMNS))
        spans[s["paper_id"]] = s
    assert all(s["valid_to"] is None for s in spans.values())


class KeptState:
    """Stands for the state that Spark keeps for a group."""

    exists, get = False, None

    def update(self, value):
        self.exists, self.get = True, value
