"""Test the physical plan properties that determine whether a job scales to large tables."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from civiclake.operators.joins import null_safe_join
from civiclake.plans.registry import PLANS
from civiclake.reports.dashboard import build_all_panels
from civiclake.reports.filters import RequestFilter
from civiclake.sources import tables
from civiclake.sources.records import normalize
from tests.support.compare import get_physical_plan
from tests.support.rows import create_df, make_request_row


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir, capsys):
    plan = get_physical_plan(
        PLANS["top_complaint_types"].run(spark, sample_dir), capsys
    )
    assert re.search(
        r"PushedFilters: .*In\(borough.*In\(status.*GreaterThanOrEqual\(created_date",
        plan,
    )
    assert (
        "ReadSchema: struct<created_date:timestamp_ntz,complaint_type:string,status:string,borough:string>"
        in plan
    )
    assert "TakeOrderedAndProject" in plan


def test_date_range_prunes_month_partitions(spark, lake, tmp_path):
    rows = [
        make_request_row(created=day)
        for day in ("2024-11-30", "2024-12-31", "2025-01-01")
    ]
    lake.table.append(create_df(spark, "requests", rows))
    # Corrupt this file so the read fails unless its partition is pruned.
    next(tmp_path.rglob("month=11/*.parquet")).write_text("not Parquet")
    assert (
        RequestFilter(start=date(2024, 12, 5), end=date(2025, 1, 2))
        .read(lake.table)
        .count()
        == 2
    )


def test_payload_is_parsed_once_regardless_of_filters(spark, sample_dir, capsys):
    df = normalize(tables.feed_records(spark, sample_dir))
    df = df.where("status = 'Open' AND year = '2025' AND latitude > 40")
    assert get_physical_plan(df, capsys).count("from_json") == 1


def test_only_repeat_addresses_panel_rescans_requests(spark, sample_dir, capsys):
    plan = get_physical_plan(
        build_all_panels(tables.read_requests(spark, sample_dir), "10001"), capsys
    )
    scans = re.findall("ReadSchema: .*", plan)
    assert [
        "incident_address" in scan for scan in scans if "breakdown" not in scan
    ] == [True]


def test_paged_feed_read_does_not_reparse_validated_page_bodies(
    spark, sample_dir, capsys
):
    plan = get_physical_plan(PLANS["paged_feed_read"].run(spark, sample_dir), capsys)
    assert "body" not in plan and "from_json" not in plan


def test_aqe_splits_skewed_partition_in_join_with_own_aggregate(
    spark, configure, capsys
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    df = spark.range(100_000, numPartitions=8).select(
        F.least("id", F.lit(5_000)).alias("key"), F.xxhash64("id")
    )
    joined_df = null_safe_join(df, df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 100_000
    assert "skew=true" in get_physical_plan(joined_df, capsys)


@pytest.mark.parametrize(
    "name", ["all_zip_top_complaints", "saved_filter_zip_drilldown"]
)
def test_per_group_limits_apply_before_the_shuffle(spark, sample_dir, capsys, name):
    assert re.search(
        r"row_number\(\), \d+, Partial",
        get_physical_plan(PLANS[name].run(spark, sample_dir), capsys),
    )


def test_heavy_hitter_aggregation_avoids_single_partition_exchange(
    spark, sample_dir, capsys
):
    plan = get_physical_plan(
        PLANS["approx_heavy_addresses"].run(spark, sample_dir), capsys
    )
    assert "hashpartitioning(incident_address" in plan and "partial_count" in plan
    assert "SinglePartition" not in plan


def test_report_plans_avoid_cross_joins_and_row_wise_python_udfs(
    spark, empty_dir, capsys
):
    slow_operators = re.compile(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
    )
    report_plans = [
        plan
        for plan in PLANS.values()
        if not plan.run.__module__.endswith(("loads", "streams", "models"))
    ]
    assert [
        plan.run.__name__
        for plan in report_plans
        if slow_operators.search(get_physical_plan(plan.run(spark, empty_dir), capsys))
    ] == []
