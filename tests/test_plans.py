"""Physical plans of the batch jobs: no cartesian products or nested-loop joins, no Python
evaluation, and filters that reach the Parquet scan."""

import inspect

import pytest

from reviewlens.jobs import business, dialog, reviews
from tests.helpers import plan_text

JOBS = [
    (module.__name__.rsplit(".", 1)[-1], name, fn)
    for module in (business, reviews, dialog)
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if fn.__module__ == module.__name__ and not name.startswith("_") and name != "reply_transcripts"
]

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


@pytest.mark.parametrize("module,name,fn", JOBS, ids=[f"{m}.{n}" for m, n, _ in JOBS])
def test_plan_has_no_pairwise_join_or_python(spark, data_root, module, name, fn):
    plan = plan_text(fn(spark, f"{data_root}/sf0.001"))
    for word in FORBIDDEN:
        assert word not in plan, f"{name} plan holds {word}"


@pytest.mark.parametrize(
    "fn,pushed",
    [
        (business.search_businesses, "EqualTo(city,North Las Vegas)"),
        (business.businesses_per_city, "EqualTo(state,GA)"),
        (business.compliment_histogram, "GreaterThan(compliment_count,0)"),
        (reviews.positive_reviews, "GreaterThan(stars,3.0)"),
        (reviews.rating_triples, "GreaterThanOrEqual(stars,1.0)"),
    ],
)
def test_filters_reach_the_scan(spark, data_root, fn, pushed):
    plan = plan_text(fn(spark, f"{data_root}/sf0.001"))
    pushed_lines = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert any(pushed in line for line in pushed_lines)


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = plan_text(reviews.positive_reviews(spark, f"{data_root}/sf0.001"))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas == [schemas[0]] and "useful" not in schemas[0] and "text" in schemas[0]


@pytest.mark.parametrize(
    "fn", [business.city_category_leaders, business.top_complimented_tips_per_business]
)
def test_per_group_top_k_is_partial_before_the_shuffle(spark, data_root, fn):
    plan = plan_text(fn(spark, f"{data_root}/sf0.001"))
    physical = plan.split("\n\n")[0]
    limits = [i for i, line in enumerate(physical.splitlines()) if "WindowGroupLimit" in line]
    exchanges = [i for i, line in enumerate(physical.splitlines()) if "Exchange" in line]
    assert len(limits) == 2 and exchanges and min(exchanges) < max(limits)


def test_global_top_k_takes_ordered_rows(spark, data_root):
    plan = plan_text(business.top_states(spark, f"{data_root}/sf0.001"))
    assert "TakeOrderedAndProject" in plan
