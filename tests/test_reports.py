"""Test report edge cases and reports that return sampled or approximate results."""

import math
from collections import Counter
from datetime import date, timedelta

import pytest

from civiclake.plans import sql_parts
from civiclake.plans.addresses import approx_distinct_addresses
from civiclake.plans.catalog import partition_preview
from civiclake.plans.places import heatmap_fair_sample, heatmap_points
from civiclake.plans.service_levels import approx_resolution_percentiles
from civiclake.reports import addresses, estimates, maps, trends, volumes
from civiclake.reports.filters import RequestFilter
from tests.support.compare import query
from tests.support.rows import to_datetime, create_df, make_request_row, values


def create_requests_df(spark, rows):
    return create_df(spark, "requests", rows)


def to_multiset(rows):
    return Counter(repr(tuple(row)) for row in rows)


def test_empty_borough_list_disables_borough_filter(spark):
    df = create_requests_df(
        spark,
        [
            make_request_row(borough=borough)
            for borough in ("QUEENS", "Unspecified", None)
        ],
    )
    assert (
        RequestFilter().apply(df).count(),
        RequestFilter(boroughs=[]).apply(df).count(),
    ) == (1, 3)


def test_date_range_ends_at_midnight_by_default(spark):
    df = create_requests_df(
        spark,
        [
            make_request_row(created=time)
            for time in ("2025-06-30", "2025-06-30T00:00:01", "2025-07-01")
        ],
    )
    june = {"start": date(2025, 6, 1), "end": date(2025, 6, 30)}
    filters = [
        RequestFilter(**june),
        RequestFilter(**june, whole_end_day=True),
        RequestFilter(end=june["end"]),
    ]
    assert [request_filter.apply(df).count() for request_filter in filters] == [1, 2, 3]


@pytest.mark.parametrize("typed", [None, "", " 10001", "10001' OR '1'='1"])
def test_invalid_zip_input_matches_no_rows(spark, typed):
    df = create_requests_df(
        spark,
        [make_request_row(incident_zip=zip_code) for zip_code in ("10001", "", None)],
    )
    assert volumes.zip_top_complaints(df, typed).count() == 0


def test_ties_break_by_ascending_label_and_null_can_be_most_frequent(spark):
    tied_rows = [
        make_request_row(borough="QUEENS", complaint_type=None, incident_zip="1"),
        make_request_row(borough="BRONX", complaint_type="z", incident_zip="1"),
    ]
    assert (
        volumes.top_zips_labeled(create_requests_df(spark, tied_rows))
        .first()
        .zip_borough
        == "1 (BRONX)"
    )
    assert tuple(
        volumes.compute_key_metrics(create_requests_df(spark, tied_rows)).first()
    ) == (2, "z", 1)
    assert tuple(
        volumes.compute_key_metrics(
            create_requests_df(spark, tied_rows + tied_rows[:1])
        ).first()
    ) == (3, None, 2)


def test_repeat_addresses_count_distinct_days_or_timestamps(spark):
    times = [f"2025-06-01T0{hour}:00" for hour in range(6)]
    rows = [
        make_request_row(created=time, incident_address=str(size))
        for size in (3, 5, 6)
        for time in times[:size]
    ]
    by_day_df = addresses.repeat_addresses(create_requests_df(spark, rows))
    by_timestamp_df = addresses.repeat_addresses(
        create_requests_df(spark, rows), more_than=5, count_instants=True
    )
    assert values(by_day_df, "complaint_count", "days_with_complaints") == [
        (5, 1),
        (6, 1),
    ]
    assert values(by_timestamp_df, "complaint_count", "days_with_complaints") == [
        (6, 6)
    ]


def test_count_exactly_three_stddevs_above_mean_is_not_a_spike(spark):
    day = date(2025, 3, 1)
    # Alternating counts of 0 and 4 give a mean of 2 and a standard deviation of 2, so the spike threshold is 8.
    baseline = [
        to_datetime(str(day - timedelta(days=lag))) for lag in range(1, 29, 2)
    ] * 4
    rows = [
        make_request_row(created=time, complaint_type=str(n))
        for n in (8, 9)
        for time in baseline + [str(day)] * n
    ]
    spikes_df = trends.detect_daily_spikes(create_requests_df(spark, rows), day, day)
    assert values(spikes_df, "count", "baseline_mean", "baseline_stddev") == [
        (9, 2.0, 2.0)
    ]


def test_preview_and_heatmap_return_limited_subset_of_source_rows(spark, data_dir):
    points_sql = f"SELECT latitude, longitude, borough FROM {sql_parts.FILTERED_REQUESTS} WHERE latitude + longitude IS NOT NULL"
    partition_sql = "FROM requests WHERE year = '2025' AND month = '02'"
    for plan, sql, limit in (
        (heatmap_points, points_sql, 10_000),
        (partition_preview, partition_sql, 10),
    ):
        result = to_multiset(plan(spark, data_dir).collect())
        eligible = to_multiset(query(data_dir, sql))
        assert result <= eligible and result.total() == min(limit, eligible.total())


def test_heatmap_respects_point_limit(spark):
    assert (
        maps.get_heatmap_points(
            create_requests_df(
                spark, [make_request_row(latitude=0.0, longitude=0.0)] * 5
            ),
            k=3,
        ).count()
        == 3
    )


def test_stratified_sample_has_exact_stratum_sizes_and_proportional_years(
    spark, data_dir
):
    sample = heatmap_fair_sample(spark, data_dir).collect()
    columns = "unique_key, created_date, borough, latitude, longitude"
    rows = query(
        data_dir,
        f"SELECT {columns} FROM requests WHERE latitude + longitude IS NOT NULL",
    )
    assert to_multiset(row[:5] for row in sample) <= to_multiset(rows)

    stratum_sizes = Counter(row[2] for row in rows)
    sample_sizes = {
        borough: min(size, -(-10_000 * size // len(rows)))
        for borough, size in stratum_sizes.items()
    }
    expected = {
        (borough, stratum_sizes[borough] / count): count
        for borough, count in sample_sizes.items()
    }
    assert Counter((row.borough, row.weight) for row in sample) == expected
    year_counts = Counter(row.created_date.year for row in sample)
    for year, count in Counter(row[1].year for row in rows).items():
        assert year_counts[year] / len(sample) == pytest.approx(
            count / len(rows), abs=0.005
        )


def test_approx_distinct_addresses_are_within_tolerance(spark, data_dir):
    exact = query(
        data_dir,
        """SELECT borough, period, count(*), count(DISTINCT incident_address)
           FROM (SELECT *, unnest([strftime(created_date, '%Y-%m'), strftime(created_date, '%Y'), 'all']) AS period
                 FROM requests WHERE borough IS NOT NULL AND incident_address IS NOT NULL) GROUP BY ALL""",
    )
    estimated = values(
        approx_distinct_addresses(spark, data_dir),
        "borough",
        "period",
        "row_count",
        "addresses",
    )
    assert estimated == [
        (*row[:3], pytest.approx(row[3], rel=0.03)) for row in sorted(exact)
    ]


def test_high_cardinality_address_sketches_roll_up_and_update_by_month(spark, tmp_path):
    def create_month_df(month, start_id, end_id):
        created_expr = f"TIMESTAMP_NTZ '2025-{month}-01' AS created_date"
        columns = ["string(id) AS incident_address", "'BRONX' AS borough", created_expr]
        return spark.range(start_id, end_id).selectExpr(*columns)

    sketches = estimates.AddressSketches(spark, str(tmp_path))
    sketches.update(create_month_df(1, 0, 200_000).union(create_month_df(2, 0, 10)))
    sketches.update(create_month_df(2, 100_000, 300_000))
    year_row = sketches.estimates().where("period = '2025'").first()
    assert (year_row.row_count, year_row.addresses) == (
        400_000,
        pytest.approx(300_000, rel=0.03),
    )


def test_finds_heavy_hitter_among_many_infrequent_addresses(spark):
    address_expr = "if(id % 500 = 0, 'heavy', if(id % 501 = 1, 'nearly', string(id))) AS incident_address"
    result_df = estimates.find_heavy_hitter_addresses(
        spark.range(500_000, numPartitions=16).selectExpr(address_expr)
    )
    assert values(result_df, *result_df.columns) == [("heavy", 1000, 500_000)]


def test_approx_percentiles_are_within_rank_error_bounds(spark, data_dir):
    hours_expr = "(epoch_us(closed_date) - epoch_us(created_date)) / 3600000000"
    sql = f"SELECT complaint_type, list({hours_expr}) FROM requests WHERE {hours_expr} >= 0 GROUP BY 1"
    durations = dict(query(data_dir, sql))
    result = approx_resolution_percentiles(spark, data_dir).collect()
    assert dict(row[:2] for row in result) == {
        complaint_type: len(hours) for complaint_type, hours in durations.items()
    }
    for row in result:
        ordered = sorted(durations[row.complaint_type])
        n = row.closed_count
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[2:]):
            low = max(1, math.floor((quantile - 0.005) * n))
            high = min(n, math.ceil((quantile + 0.005) * n + 1))
            assert ordered[low - 1] <= estimate <= ordered[high - 1]
