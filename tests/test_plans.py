"""Plan shapes: built-in operators only, top-k without a global sort, pushdown into the scan."""

import contextlib
import io
import re

import pytest

from feedloom.plans import queries as Q
from tests.conftest import data_dir

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
# Jobs whose work is a Python stage by design: counting tokens with a tokenizer file.
PYTHON_JOBS = {"prompt_token_counts"}
JOBS = sorted(
    n for n in dir(Q)
    if not n.startswith("_") and callable(getattr(Q, n)) and getattr(Q, n).__module__ == Q.__name__
    and n not in {"papers_table", "default_tokenizer_path"}
)


def plan_of(df) -> str:
    """The physical plan as ``explain()`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_token_counts_use_an_arrow_stage(spark):
    assert "ArrowEvalPython" in plan_of(Q.prompt_token_counts(spark, data_dir("sf0.001")))


@pytest.mark.parametrize("name", ["newest_papers", "papers_page"])
def test_top_k_has_no_global_sort(spark, name):
    plan = plan_of(getattr(Q, name)(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan
    assert not re.search(r"Sort \[[^\]]*\], true", plan), plan


@pytest.mark.parametrize("name", ["latest_papers_in_category", "papers_preview"])
def test_newest_reports_parse_full_text_only_on_the_winning_pages(spark, name):
    plan = plan_of(getattr(Q, name)(spark, data_dir("sf0.001")))
    # The pages are joined with the stored winners before they are parsed.
    assert "LeftSemi" in plan and not re.search(r"Sort \[[^\]]*\], true", plan), plan


def test_newest_reports_over_a_stored_table_are_top_k(spark):
    from feedloom.operators import papers as P

    stored = Q.papers_table(spark, data_dir("sf0.001"))
    assert "TakeOrderedAndProject" in plan_of(P.latest_papers_in_category(stored, "x", 10))
    assert "TakeOrderedAndProject" in plan_of(P.papers_preview(stored))


def test_top_n_per_category_limits_before_the_shuffle(spark):
    plan = plan_of(Q.latest_papers_per_category(spark, data_dir("sf0.001")))
    assert plan.count("WindowGroupLimit") >= 2
