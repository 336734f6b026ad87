"""Check every plan that has reference SQL against that query on the sample, edge-case and empty datasets."""

import pytest

from civiclake.plans.registry import PLANS
from tests.support.compare import assert_matches_sql, query

RANKINGS = [
    "top_complaint_types",
    "top_agencies_share",
    "borough_counts",
    "top_zips_labeled",
    "zip_top_complaints",
    "repeat_addresses",
    "daily_status_counts",
    "partition_counts",
    *(name for name in PLANS if name.startswith("yearly_")),
]


@pytest.mark.parametrize("name", [name for name, plan in PLANS.items() if plan.sql])
def test_plan_matches_reference_sql(spark, data_dir, empty_dir, name):
    rows = assert_matches_sql(
        PLANS[name].run(spark, data_dir), data_dir, PLANS[name].sql
    )
    assert rows or data_dir == empty_dir


@pytest.mark.parametrize("name", RANKINGS)
def test_ranking_order_matches_reference_sql(spark, awkward_dir, name):
    labels = [row[:2] for row in PLANS[name].run(spark, awkward_dir).collect()]
    assert labels == [row[:2] for row in query(awkward_dir, PLANS[name].sql)]


def test_recent_requests_are_sorted_newest_first(spark, awkward_dir):
    created_dates = [
        row.created_date
        for row in PLANS["recent_requests_view"].run(spark, awkward_dir).collect()
    ]
    assert created_dates and created_dates == sorted(created_dates, reverse=True)
