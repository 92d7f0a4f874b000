import pytest

from reviewlens.jobs import business as jobs
from tests.helpers import plan_text

QUERIES = [
    "businesses_per_state",
    "top_states",
    "businesses_per_city",
    "search_businesses",
    "top_business_names",
    "business_star_counts",
    "businesses_by_state_desc",
    "category_counts",
    "category_counts_matching",
    "price_range_counts",
    "unpriced_category_counts",
    "category_tag_counts",
    "city_category_leaders",
    "repeated_business_records",
    "business_name",
    "most_tipped_businesses",
    "compliment_histogram",
    "complimented_tips",
    "top_complimented_tips_per_business",
    "most_tipped_named",
    "orphan_tips",
    "tip_activity_by_business",
    "tip_date_quality",
]


def test_entry_query_has_rows(spark, data_root):
    rows = jobs.top_business_names(spark, f"{data_root}/sf0.001").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert 0 < len(rows) <= 3


def test_search_filter_reaches_scan(spark, data_root):
    plan = plan_text(jobs.search_businesses(spark, f"{data_root}/sf0.01"))
    assert "PushedFilters: [IsNotNull(state), IsNotNull(city)" in plan
    assert "EqualTo(state,NV)" in plan
