"""Test distributed operators against brute force, with thresholds lowered to exercise their large-scale code paths."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations, groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from civiclake.functions.geo import CITY_BOUNDS
from civiclake.operators import joins, neighbor_search, neighbor_tree
from civiclake.operators.asof import with_next_event
from civiclake.operators.components import connected_components
from civiclake.operators.joins import null_safe_join, salted_join
from civiclake.operators.ordering import (
    top_n_rows,
    build_validity_periods,
    sort_into_blocks,
    with_running_total,
)
from civiclake.operators.percentiles import compute_exact_stats
from civiclake.operators.proximity import latest_earlier_neighbor, build_proximity_edges
from civiclake.operators.sampling import stratified_sample
from tests.support.rows import values

START = datetime(2025, 3, 8)
REPORT_SCHEMA = (
    "key string, time timestamp_ntz, kind string, latitude double, longitude double"
)


@pytest.fixture(autouse=True)
def keys_are_soon_hot(monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 4)


@pytest.fixture
def many_blocks(configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "24",
        }
    )


def find_connected_components(edges):
    """Return the connected components that have at least two nodes."""
    components = {}
    for a, b in edges:
        if a != b and (a not in components or b not in components[a]):
            merged = components.get(a, {a}) | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
    return {frozenset(members) for members in components.values()}


def distance_meters(left, right):
    def to_unit_vector(latitude, longitude):
        lat_rad = math.radians(latitude)
        lon_rad = math.radians(longitude)
        return (
            math.cos(lat_rad) * math.cos(lon_rad),
            math.cos(lat_rad) * math.sin(lon_rad),
            math.sin(lat_rad),
        )

    return (
        2
        * 6_371_000
        * math.asin(
            math.dist(to_unit_vector(*left[3:]), to_unit_vector(*right[3:])) / 2
        )
    )


def generate_reports(seed, num_keys, num_points, spread, hours, step_minutes):
    rng = random.Random(seed)
    min_latitude = rng.choice([40.0, 40.7, 41 - spread])
    coords = [
        (min_latitude + rng.uniform(0, spread), -74 + rng.uniform(0, spread))
        for _ in range(num_points)
    ]
    times = [
        START + timedelta(minutes=minute)
        for minute in range(0, hours * 60, step_minutes)
    ]
    return [
        (
            str(rng.randrange(num_keys)),
            rng.choice(times),
            rng.choice("aab"),
            *rng.choice(coords),
        )
        for _ in range(500)
    ]


REPORT_SCENARIOS = {
    "crowded": (1, 10_000, 500, 0.003, 30, 1),
    "sparse": (2, 10_000, 500, 0.012, 24 * 8, 60),
    "one instant": (3, 10_000, 400, 0.012, 2, 60),
    "few keys": (4, 3, 30, 0.003, 24 * 5, 30),
    "one point": (5, 2, 1, 0.001, 24 * 200, 360),
    "midnights": (6, 200, 60, 0.004, 24 * 7, 24 * 60),
}


@pytest.fixture(
    params=[
        *REPORT_SCENARIOS,
        "crowded, in parts",
        "few keys, in parts",
        "one instant, in parts",
    ]
)
def scattering(request, monkeypatch):
    scenario, _, partitioned = request.param.partition(", ")
    if partitioned:
        monkeypatch.setattr(neighbor_search, "PART_ROWS", 3)
    return scenario


def test_latest_earlier_neighbor_matches_brute_force(spark, scattering):
    reports = generate_reports(*REPORT_SCENARIOS[scattering])
    expected = []
    for probe in set(reports):
        candidates = [
            (probe[1] - other[1], other[0], other[1])
            for other in reports
            if other[2] == probe[2]
            and other[0] != probe[0]
            and timedelta(0) < probe[1] - other[1] <= timedelta(days=1)
            if distance_meters(probe, other) <= 100
        ]
        if candidates:
            expected.append((*probe, *min(candidates)[1:]))
    result_df = latest_earlier_neighbor(
        spark.createDataFrame(reports, REPORT_SCHEMA),
        CITY_BOUNDS,
        100,
        timedelta(days=1),
    )
    assert expected and values(result_df, *result_df.columns) == sorted(expected)


def test_proximity_edges_yield_same_components_as_brute_force(spark, scattering):
    reports = generate_reports(*REPORT_SCENARIOS[scattering])
    pairs = [
        (left[0], right[0])
        for left, right in combinations(reports, 2)
        if left[2] == right[2]
        and abs(left[1] - right[1]) <= timedelta(hours=1)
        and distance_meters(left, right) <= 100
    ]
    edges_df = build_proximity_edges(
        spark.createDataFrame(reports, REPORT_SCHEMA),
        CITY_BOUNDS,
        100,
        timedelta(hours=1),
    )
    assert pairs and find_connected_components(
        edges_df.collect()
    ) == find_connected_components(pairs)


def test_colocated_reports_yield_at_most_one_edge_per_key(spark):
    colocated_df = spark.createDataFrame(
        [(str(key), START, "a", 40.7, -73.9) for key in range(2000)], REPORT_SCHEMA
    )
    assert (
        build_proximity_edges(
            colocated_df, CITY_BOUNDS, 100, timedelta(hours=1)
        ).count()
        <= 2000
    )


@pytest.mark.parametrize("crowd", ["own key all around", "others just out of reach"])
def test_neighbor_search_comparisons_scale_near_linearly(monkeypatch, crowd):
    original_distance = neighbor_tree.meters_between
    comparison_counts = []

    def distance_spy(left, right):
        comparison_counts[-1] += len(left)
        return original_distance(left, right)

    monkeypatch.setattr(neighbor_tree, "meters_between", distance_spy)
    for size in (20_000, 40_000):
        # Probes and candidates lie along two parallel diagonals, which are 102 meters apart if their keys differ.
        is_candidate = np.arange(size) % 2 == 0
        positions = np.random.RandomState(1).uniform(0, 60, size)
        is_shifted = is_candidate & (crowd == "others just out of reach")
        columns = {
            "part": ["all"] * size,
            "offers": is_candidate,
            **dict.fromkeys(["asker", "tick"], np.arange(size)),
            "since": np.zeros(size, int),
            "key": is_shifted * (1 + np.arange(size)),
            "latitude": 40.7 + (positions + is_shifted * 72.2) / 111_195,
            "longitude": -73.9 + (positions - is_shifted * 72.2) / 84_300,
        }
        comparison_counts.append(0)
        assert len(neighbor_tree.search_partitions(pa.table(columns), 100)) == 0
    assert comparison_counts[1] <= 2.2 * comparison_counts[0] <= 100 * 20_000


@pytest.mark.parametrize("remainder_edges", [0, 1_000_000])
def test_connected_components_handles_long_chains_stars_and_cycles(
    spark, remainder_edges
):
    rng = random.Random(7)
    edges = list(pairwise(rng.sample(range(300), 300))) + list(
        pairwise(range(300, 500))
    )
    edges += [(999, leaf) for leaf in range(600, 800)] + [
        (5, 5),
        (5000, 5000),
        (-1, -2),
        (-2, -1),
    ]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(200)
    ]
    labels = connected_components(
        spark.createDataFrame(edges, "x long, y long"), remainder_edges
    ).collect()
    members = defaultdict(set)
    for node, component in labels:
        members[component].add(node)
    assert {
        frozenset(nodes) for nodes in members.values()
    } == find_connected_components(edges)
    assert all(component in nodes for component, nodes in members.items())
    assert len(labels) == sum(map(len, members.values()))


@pytest.mark.parametrize("stickiness", [0.3, 0.97])
def test_validity_periods_span_block_boundaries(spark, many_blocks, stickiness):
    rng, rows, status = random.Random(3), [], None
    for row_id in range(600):
        status = status if rng.random() < stickiness else rng.choice([None, "a", "b"])
        rows.append(
            (
                "hot" if rng.random() < 0.8 else str(rng.randrange(20)),
                status,
                row_id // 7,
                row_id,
            )
        )
    expected = []
    for key, versions in groupby(
        sorted(rows, key=lambda row: (row[0], row[3])), lambda row: row[0]
    ):
        starts = [next(run) for _, run in groupby(versions, lambda row: row[1])]
        ends = [start[2] for start in starts[1:]] + [None]
        expected += [
            (key, n, start[1], start[2], end)
            for n, (start, end) in enumerate(zip(starts, ends), 1)
        ]

    df = spark.createDataFrame(rows, "key string, status string, time long, id long")
    assert (
        sort_into_blocks(df, ["key", "time", "id"])
        .where("key = 'hot'")
        .select("block")
        .distinct()
        .count()
        > 10
    )
    result_df = build_validity_periods(df, "key", "status", "time", "id")
    assert values(result_df, *result_df.columns) == expected


@pytest.mark.parametrize("n", [0, 1, 333, 1000, 2_000_000_000])
def test_top_n_rows_supports_any_limit(spark, many_blocks, n):
    df = spark.range(1000).withColumn("tied", F.col("id") < 600)
    expected = sorted([*range(600, 1000), *range(600)][:n])
    assert values(top_n_rows(df, ["tied", "id"], n, top_k_rows=0), "id") == expected


def test_running_total_crosses_block_boundaries(spark, many_blocks):
    totals_df = with_running_total(
        spark.range(500), [F.desc("id")], F.col("id"), "before"
    )
    assert values(totals_df, "id", "before") == [
        (n, sum(range(n + 1, 500))) for n in range(500)
    ]


@pytest.mark.parametrize("sort_limit", [20, 100_000])
def test_percentiles_are_exact(spark, sort_limit):
    rng = random.Random(5)
    groups = {
        "long tail": [int(rng.lognormvariate(10, 4)) for _ in range(1000)],
        "mostly equal": [-5] * 3 + [8] * 500 + [2**55],
        "single": [4],
        None: list(range(30)),
    }
    df = spark.createDataFrame(
        [(key, n) for key, numbers in groups.items() for n in numbers],
        "key string, n long",
    )
    percents = (0, 10, 50, 90, 100)
    result = compute_exact_stats(
        df, ["key"], "n", percents, sort_limit, slices=256
    ).collect()
    assert {row.key for row in result} == set(groups)
    for row in result:
        ordered = sorted(groups[row.key])
        assert (row["count"], row["max"]) == (len(ordered), ordered[-1])
        assert [row[f"p{p}"] for p in percents] == [
            ordered[max(-(-p * len(ordered) // 100), 1) - 1] for p in percents
        ]


def test_next_event_is_strictly_later_and_spans_multi_day_gaps(spark):
    rng = random.Random(11)

    def generate_events(count):
        times = [START + timedelta(hours=6 * step) for step in range(80)]
        return [(rng.choice(["a", "b", None]), rng.choice(times)) for _ in range(count)]

    probes = generate_events(300) + [("lonely", START)]
    events = generate_events(40)
    expected = {
        (
            key,
            time,
            count,
            min(
                (
                    event_time
                    for event_key, event_time in events
                    if event_key == key and event_time > time
                ),
                default=None,
            ),
        )
        for (key, time), count in Counter(probes).items()
    }
    dfs = (
        spark.createDataFrame(rows, "key string, time timestamp_ntz")
        for rows in (probes, events)
    )
    assert Counter(
        map(tuple, with_next_event(*dfs, ["key"], "time", "next").collect())
    ) == Counter(expected)


def test_sample_is_proportional_and_independent_of_order_and_partitioning(spark):
    rows = (
        [("big", 2023 + n // 1000, n) for n in range(3000)]
        + [("big", 2023, -1)] * 1500
        + [(None, 2024, 1)] * 7
    )
    df = spark.createDataFrame(rows, "stratum string, year int, n int")

    def draw_sample(input_df, seed=0):
        sample_df = stratified_sample(
            input_df, "stratum", F.col("year"), 300, seed, slots=16
        )
        return values(sample_df, *df.columns, "weight")

    sample = draw_sample(df)
    assert Counter((row[0], row[3]) for row in sample) == {
        ("big", 15.0): 300,
        (None, 7.0): 1,
    }
    assert not Counter(row[:3] for row in sample) - Counter(rows)
    assert sum(row[2] == -1 for row in sample) == 100
    assert sum(row[1] == 2025 for row in sample) in (66, 67)
    assert draw_sample(df.orderBy(F.desc("n")).repartition(3)) == sample
    assert draw_sample(df, seed=1) != sample


def test_null_safe_join_matches_null_keys(spark):
    df = spark.createDataFrame([("a",), (None,), ("",)], "key string")
    lookup_df = spark.createDataFrame([(None, 1), ("a", 2)], "key string, n int")
    assert values(null_safe_join(df, lookup_df, ["key"], "left"), "key", "n") == [
        ("", None),
        ("a", 2),
        (None, 1),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    keys = (
        ["listed"] * 50
        + ["unlisted"] * 40
        + [None] * 30
        + ["twice", "twice", "once", "other"]
    )
    df = spark.createDataFrame(list(enumerate(keys)), "n long, key string")
    lookup_df = spark.createDataFrame(
        [("listed", 1), ("twice", 2), ("once", 3), ("absent", 4)],
        "key string, found int",
    )
    salted_df = salted_join(df, lookup_df, ["key"], "n", how)
    unsalted_df = null_safe_join(df, lookup_df, ["key"], how)
    assert values(salted_df, "*", "n") == values(unsalted_df, "*", "n")


def test_salted_join_distributes_hot_key_across_partitions(
    spark, many_blocks, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(3000).withColumn("key", F.least("id", F.lit(2000)))
    joined_df = salted_join(df, df.groupBy("key").count(), ["key"], spread="id")
    partition_sizes = Counter(
        row[0] for row in joined_df.select(F.spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 3000 and max(partition_sizes.values()) < 250
