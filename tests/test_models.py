"""Models against simple baselines on held-out requests, and on tables with almost nothing to learn from."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from civiclake.models.clusters import (
    LONGITUDE_SCALE,
    find_geo_centers,
    cluster_zip_codes,
)
from civiclake.models.forecast import forecast_daily_volume
from civiclake.models.resolution_time import ResolutionTimeModel
from civiclake.models.routing import RoutingModel
from civiclake.models.topics import resolution_topics
from civiclake.plans import models, sql_parts
from civiclake.schema import BOROUGHS
from civiclake.sources import tables
from tests.support.compare import query
from tests.support.rows import create_df, make_request_row, values

CUTOFF = datetime(2025, 7, 1)


def create_requests_df(spark, rows):
    return create_df(spark, "requests", rows)


def squared_distances(points, centers):
    return ((points[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)


def total_sum_of_squares(points):
    return ((points - points.mean(axis=0)) ** 2).sum()


def test_geo_centers_are_centroids_of_assigned_requests(spark, data_dir):
    result = models.geo_cluster_centers(spark, data_dir).collect()
    coords = query(
        data_dir, f"SELECT latitude, longitude FROM requests WHERE {sql_parts.IN_CITY}"
    )
    south_to_north = sorted(result, key=lambda row: row[1:3])
    assert [row.cluster_id for row in south_to_north] == list(
        range(min(20, len(set(coords))))
    )
    if not result:
        return
    points, centers = (
        np.array(rows) * [1, LONGITUDE_SCALE]
        for rows in (coords, [row[1:3] for row in sorted(result)])
    )
    distances = squared_distances(points, centers)
    for row in result:
        members = points[distances.argmin(axis=1) == row.cluster_id]
        assert len(members) == row["count"] > 0
        assert math.dist(members.mean(axis=0), centers[row.cluster_id]) <= 0.005
    assert distances.min(axis=1).sum() <= 0.06 * total_sum_of_squares(points)


@pytest.mark.parametrize("places", [1, 3, 20, 22])
def test_one_geo_center_per_distinct_point_up_to_twenty(spark, places):
    rows = [
        make_request_row(latitude=40.5 + n * 1e-7, longitude=-73.9)
        for n in range(places)
    ]
    counts = values(
        find_geo_centers(create_requests_df(spark, rows + rows[:1] * 5000)), "count"
    )
    assert (len(counts), sum(counts)) == (min(places, 20), places + 5000)
    assert counts[0] > 0


def test_zip_clusters_explain_complaint_profile_variance(spark, data_dir):
    result = sorted(models.zip_profile_clusters(spark, data_dir).collect())
    counts_by_zip = defaultdict(Counter)
    sql = "SELECT incident_zip, complaint_type FROM requests WHERE incident_zip || complaint_type IS NOT NULL"
    for zip_code, complaint_type in query(data_dir, sql):
        counts_by_zip[zip_code][complaint_type] += 1
    assert [row[:2] for row in result] == sorted(
        (zip_code, counts.total())
        for zip_code, counts in counts_by_zip.items()
        if counts.total() >= 20
    )
    if not result:
        return
    complaint_types = sorted(set().union(*counts_by_zip.values()))
    profiles = np.array(
        [
            [
                counts_by_zip[zip_code][complaint_type] / count
                for complaint_type in complaint_types
            ]
            for zip_code, count, _ in result
        ]
    )
    clusters = np.array([row.cluster_id for row in result])
    assert list(dict.fromkeys(clusters)) == [0, 1, 2, 3, 4]
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    assert (
        squared_distances(profiles, centroids).argmin(axis=1) == clusters
    ).mean() >= 0.95
    assert ((profiles - centroids[clusters]) ** 2).sum() <= 0.85 * total_sum_of_squares(
        profiles
    )


def test_zips_with_equal_profiles_share_a_cluster(spark):
    types_by_zip = {"1": "b" * 20, "2": "ab" * 10, "3": "ab" * 30, "4": "a" * 19}
    rows = [
        make_request_row(incident_zip=zip_code, complaint_type=complaint_type)
        for zip_code, types in types_by_zip.items()
        for complaint_type in types
    ]
    result_df = cluster_zip_codes(create_requests_df(spark, rows))
    assert values(result_df, "incident_zip", "cluster_id") == [
        ("1", 0),
        ("2", 1),
        ("3", 1),
    ]


def test_rare_complaint_types_separate_zips_at_high_cardinality(spark):
    rows = [
        make_request_row(incident_zip="0", complaint_type=f"common {n}")
        for n in range(1500)
    ] * 21
    rows += [
        make_request_row(incident_zip=f"{n:02d}", complaint_type=f"rare {n}")
        for n in range(1, 30)
    ] * 20
    assert values(
        cluster_zip_codes(create_requests_df(spark, rows), k=30), "cluster_id"
    ) == list(range(30))


def test_forecast_outperforms_seasonal_naive_baseline(spark, data_dir, sample_dir):
    result = models.daily_volume_forecast(spark, data_dir).collect()
    counts = Counter(
        query(data_dir, "SELECT borough, created_date::DATE FROM requests")
    )
    start_date = date(2025, 12, 4)
    borough_dates = [
        (borough, start_date + timedelta(days=n))
        for borough in BOROUGHS
        for n in range(28)
    ]
    assert sorted(row[:3] for row in result) == [
        (*key, counts[key]) for key in borough_dates
    ]
    assert all(
        0 <= row.forecast <= 2 * max(counts.values(), default=0) for row in result
    )
    if data_dir == sample_dir:
        baseline = [
            counts[
                row.borough,
                start_date + timedelta(days=(row.date - start_date).days % 7 - 7),
            ]
            for row in result
        ]
        errors = [
            (abs(row.forecast - row.actual), abs(naive - row.actual))
            for row, naive in zip(result, baseline)
        ]
        assert np.mean(errors, axis=0)[0] < np.mean(errors, axis=0)[1]


def test_forecast_does_not_leak_future_data(spark, sample_dir):
    requests_df = tables.read_requests(spark, sample_dir)
    train_df = requests_df.where(F.to_date("created_date") <= date(2025, 12, 3))
    with_future, without_future = (
        [
            row.forecast
            for row in sorted(
                forecast_daily_volume(df, date(2023, 1, 1), date(2025, 12, 3)).collect()
            )
        ]
        for df in (requests_df, train_df)
    )
    assert with_future == pytest.approx(without_future, rel=1e-9)


@pytest.mark.parametrize("days", [1, 60, 1000])
def test_forecast_is_robust_to_single_day_outlier(spark, days):
    train_end = date(2025, 12, 3)
    baseline_rows = [
        make_request_row(created=str(train_end - timedelta(days=lag)))
        for lag in range(days)
    ] * 5
    outlier_rows = [make_request_row(created=str(train_end - timedelta(days=9)))] * (
        len(baseline_rows) // 2 if days > 9 else 0
    )
    forecasts = forecast_daily_volume(
        create_requests_df(spark, baseline_rows + outlier_rows),
        date(2023, 1, 1),
        train_end,
    ).collect()
    assert all(
        row.forecast == pytest.approx(5 * (row.borough == "QUEENS"), rel=0.15)
        for row in forecasts
    )


def test_resolution_model_outperforms_per_type_mean_baseline(
    spark, data_dir, sample_dir
):
    result = models.resolution_time_model(spark, data_dir).collect()
    columns = "complaint_type, created_date, closed_date"
    closed_rows = query(
        data_dir, f"SELECT {columns} FROM requests WHERE closed_date >= created_date"
    )
    durations = [
        (complaint_type, start, end, (end - start) / timedelta(hours=1))
        for complaint_type, start, end in closed_rows
    ]
    held_out = Counter(
        (start, complaint_type, hours)
        for complaint_type, start, _, hours in durations
        if start >= CUTOFF
    )
    assert Counter(row[1:4] for row in result) == held_out
    assert all(0 <= row.predicted_hours < math.inf for row in result)
    if data_dir == sample_dir:
        train_log_hours = defaultdict(list)
        for complaint_type, _, end, hours in durations:
            if end < CUTOFF:
                train_log_hours[complaint_type].append(math.log1p(hours))
        global_mean = np.concatenate(list(train_log_hours.values())).mean()
        means = defaultdict(
            lambda: global_mean,
            {
                complaint_type: np.mean(log_hours)
                for complaint_type, log_hours in train_log_hours.items()
            },
        )
        actual, predicted = np.log1p([row[3:] for row in result]).T
        assert (
            abs(actual - predicted).mean()
            < abs(actual - [means[row.complaint_type] for row in result]).mean()
        )


def test_resolution_model_requires_only_intake_features(spark):
    model = ResolutionTimeModel.fit(
        create_requests_df(
            spark, [make_request_row(closed_date=datetime(2025, 6, 2))] * 3
        )
    )
    test_df = create_requests_df(
        spark,
        [make_request_row(), make_request_row(complaint_type="New", borough=None)],
    )
    features_df = test_df.select("created_date", "complaint_type", "agency", "borough")
    assert values(model.predict(features_df), "predicted_hours") == pytest.approx(
        [24, 24]
    )


def test_resolution_model_matches_exact_types_at_high_cardinality(spark):
    hours_by_type = {"Noise": 1, "NOISE": 500, None: 7} | {
        f"type {n}": 1 + 499 * (n % 2) for n in range(3000)
    }
    closed_dates = {
        complaint_type: datetime(2025, 6, 1) + timedelta(hours=hours)
        for complaint_type, hours in hours_by_type.items()
    }
    df = create_requests_df(
        spark,
        [
            make_request_row(complaint_type=complaint_type, closed_date=time)
            for complaint_type, time in closed_dates.items()
        ]
        * 2,
    )
    predictions_df = ResolutionTimeModel.fit(df).predict(df)
    assert dict(
        values(predictions_df, "complaint_type", "predicted_hours")
    ) == pytest.approx(hours_by_type)


def test_routing_maps_exact_types_to_agencies_at_high_cardinality(spark):
    agency_by_type = {"Noise": "A", "NOISE": "B", None: "C"} | {
        f"type {n}": f"agency {n}" for n in range(6000)
    }
    df = create_requests_df(
        spark,
        [
            make_request_row(complaint_type=complaint_type, agency=agency)
            for complaint_type, agency in agency_by_type.items()
        ],
    )
    assert (
        dict(
            values(
                RoutingModel.fit(df).predict(df), "complaint_type", "predicted_agency"
            )
        )
        == agency_by_type
    )


def test_routing_overrides_majority_agency_only_with_sufficient_support(spark):
    train_rows = [make_request_row(agency="USUAL")] * 50 + [
        make_request_row(agency="LOCAL", borough="BRONX")
    ] * 9
    train_rows += [make_request_row(agency="STRAY", descriptor="rare")] * 2 + [
        make_request_row(agency="ROADS", complaint_type="Pothole")
    ]
    test_rows = [
        make_request_row("a", borough="BRONX"),
        make_request_row("b", descriptor="rare"),
    ]
    test_rows += [
        make_request_row("c", complaint_type=" POTHOLE"),
        make_request_row("d", complaint_type="New"),
    ]
    predictions_df = RoutingModel.fit(create_requests_df(spark, train_rows)).predict(
        create_requests_df(spark, test_rows)
    )
    expected = [("a", "LOCAL"), ("b", "USUAL"), ("c", "ROADS"), ("d", "USUAL")]
    assert values(predictions_df, "unique_key", "predicted_agency") == expected


def test_routing_outperforms_per_type_majority_baseline(spark, data_dir, sample_dir):
    result = models.agency_routing_model(spark, data_dir).collect()
    rows = query(
        data_dir,
        "SELECT unique_key, created_date, complaint_type, agency FROM requests",
    )
    train_counts = Counter(
        row[2:] for row in rows if row[1] < CUTOFF and row[3] is not None
    )
    assert Counter(row[:4] for row in result) == Counter(
        row for row in rows if row[1] >= CUTOFF
    )
    assert {row.predicted_agency for row in result} <= {
        agency for _, agency in train_counts
    }
    if data_dir == sample_dir:
        top_agency_by_type = dict(
            pair for pair, _ in reversed(train_counts.most_common())
        )
        fallback = Counter(agency for _, agency in train_counts.elements()).most_common(
            1
        )[0][0]
        baseline = sum(
            row.agency == top_agency_by_type.get(row.complaint_type, fallback)
            for row in result
        )
        assert sum(row.agency == row.predicted_agency for row in result) > baseline


@pytest.mark.parametrize("agency", [None, "ONLY"])
def test_routing_handles_zero_or_one_training_agency(spark, agency):
    features_df = create_requests_df(spark, [make_request_row()]).select(
        "complaint_type", "descriptor", "borough"
    )
    model = RoutingModel.fit(
        create_requests_df(spark, [make_request_row(agency=agency)])
    )
    assert values(model.predict(features_df), "predicted_agency") == [agency]


def test_topics_group_by_outcome_not_agency(spark):
    # These resolution notes are synthetic.
    outcomes = {
        "The {} repaired the damage": 30,
        "The {} could not gain access": 20,
        "The {} referred the matter elsewhere": 10,
    }
    rows = [
        make_request_row(
            agency_name=agency, resolution_description=note.format(agency) + suffix
        )
        for agency in ("Parks (North) Office", "Water & Drains Board")
        for note, count in outcomes.items()
        for suffix in ["."] * (count - 2) + [" today.", "!\n" + " " * 20_000 + "Thanks"]
    ]
    topics_df = resolution_topics(
        create_requests_df(
            spark,
            rows + [make_request_row(resolution_description="?!"), make_request_row()],
        ),
        k=3,
    )
    expected = [
        (n, note.format("agency") + ".", count, count / 60)
        for n, (note, count) in enumerate(outcomes.items())
    ]
    assert values(topics_df, "topic_id", "typical_note", "count", "share") == [
        *sorted(expected * 2),
        (3, "?!", 1, 1),
    ]
    assert "access" in topics_df.where("topic_id = 1").first().topic_terms


def test_topics_keep_rare_terms_and_mask_all_agency_names(spark):
    # These resolution notes are synthetic. The first has more than 20,000 distinct words.
    long_note = " ".join(
        "zz" + "".join(letters) for letters in product("abcdefghijklm", repeat=4)
    )
    rows = [make_request_row(resolution_description=long_note)] * 5
    rows += [
        make_request_row(resolution_description=note)
        for note in ("pothole repaired", "inspector denied entry")
    ]
    rows += [
        make_request_row(
            agency_name=f"Office {n}", resolution_description=f"Ask Office {299 - n}"
        )
        for n in range(300)
    ]
    labels = dict(
        values(
            resolution_topics(create_requests_df(spark, rows), k=4),
            "typical_note",
            "topic_terms",
        )
    )
    assert labels.keys() == {
        long_note,
        "pothole repaired",
        "inspector denied entry",
        "Ask agency",
    }
    assert labels["pothole repaired"] == "pothole, repaired"
    assert labels["inspector denied entry"] == "denied, entry, inspector"


def test_topic_counts_sum_to_note_count_per_agency(spark, data_dir):
    totals_df = (
        models.resolution_text_topics(spark, data_dir)
        .groupBy("agency_name")
        .sum("count")
    )
    sql = "SELECT agency_name, count(*) FROM requests WHERE resolution_description IS NOT NULL GROUP BY 1"
    assert dict(totals_df.collect()) == dict(query(data_dir, sql))
