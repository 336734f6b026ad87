"""Repeat complaint reports by address and building."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civiclake.functions.clock import day_of, month_of
from civiclake.functions.text import WHITE_SPACE, is_non_empty, normalize_upper
from civiclake.operators.components import with_component_totals
from civiclake.operators.joins import null_safe_join, salted_join
from civiclake.operators.ranking import order_by_count_desc
from civiclake.reports.filters import filter_not_null
from civiclake.storage.scratch import materialize

ADDRESS_COMPLAINT_KEYS = ("incident_address", "complaint_type")


def repeat_addresses(
    requests: DataFrame, more_than: int = 3, k: int = 20, count_instants: bool = False
) -> DataFrame:
    """Return the top `k` (address, complaint type) pairs with more than `more_than` requests.

    days_with_complaints counts distinct dates, or distinct creation timestamps if `count_instants` is set.
    """
    time_key = F.col("created_date") if count_instants else day_of("created_date")
    return (
        filter_not_null(requests, "incident_address")
        .groupBy(*ADDRESS_COMPLAINT_KEYS)
        .agg(
            F.count("*").alias("complaint_count"),
            F.count_distinct(time_key).alias("days_with_complaints"),
        )
        .where(F.col("complaint_count") > more_than)
        .orderBy(*order_by_count_desc("complaint_count", *ADDRESS_COMPLAINT_KEYS))
        .limit(k)
    )


def find_normalized_repeat_addresses(
    requests: DataFrame, more_than: int = 3
) -> DataFrame:
    """Return all repeat (address, complaint type) pairs, normalizing ASCII case and whitespace in addresses."""
    return (
        requests.where(F.btrim("incident_address", F.lit(WHITE_SPACE)) != "")
        .groupBy(
            normalize_upper(F.col("incident_address")).alias("address"),
            "complaint_type",
        )
        .agg(
            F.count("*").alias("complaint_count"),
            # The set size is bounded by the date range, and a second count_distinct would triple the shuffle.
            F.size(F.collect_set(day_of("created_date")))
            .cast("long")
            .alias("days_with_complaints"),
            F.count_distinct("incident_address").alias("spellings"),
        )
        .where(F.col("complaint_count") > more_than)
    )


def find_repeat_episodes(
    requests: DataFrame, gap_days: int = 7, more_than: int = 3
) -> DataFrame:
    """Sessionize requests by address and complaint type, keeping episodes with more than `more_than` requests.

    A gap longer than `gap_days` starts a new episode. Requests on the same day always share an
    episode, so they are pre-aggregated by day. Each window partition then has at most one row per
    day, even for high-volume addresses.
    """
    if gap_days < 1:
        raise ValueError("gap_days must be at least 1")
    daily_counts = (
        filter_not_null(requests, "incident_address")
        .groupBy(*ADDRESS_COMPLAINT_KEYS, day_of("created_date").alias("day"))
        .agg(
            F.min("created_date").alias("first"),
            F.max("created_date").alias("last"),
            F.count("*").alias("count"),
        )
    )
    window = Window.partitionBy(*ADDRESS_COMPLAINT_KEYS).orderBy("day")
    exceeds_gap = F.col("first") - F.lag("last").over(window) > F.lit(
        timedelta(days=gap_days)
    )
    return (
        daily_counts.withColumn("after_gap", exceeds_gap)
        .withColumn("episode", F.count_if("after_gap").over(window))
        .groupBy(*ADDRESS_COMPLAINT_KEYS, "episode")
        .agg(
            F.min("first").alias("first_created"),
            F.max("last").alias("last_created"),
            F.sum("count").alias("complaint_count"),
            F.count("*").alias("days_with_complaints"),
        )
        .where(F.col("complaint_count") > more_than)
        .drop("episode")
    )


def find_cooccurring_types(requests: DataFrame, min_support: int = 3) -> DataFrame:
    """Find pairs of complaint types that co-occur in at least `min_support` baskets, with their lift.

    A basket is the set of complaint types for one address in one month. Requests are never
    self-joined. Types below the minimum support are pruned, then identical baskets and identical
    basket suffixes are aggregated before each suffix is exploded into pairs with the preceding type.
    """
    basket_keys = ["incident_address", "month_start"]
    with_month = filter_not_null(requests, *ADDRESS_COMPLAINT_KEYS).select(
        *ADDRESS_COMPLAINT_KEYS, month_of("created_date").alias("month_start")
    )
    items = materialize(with_month.distinct(), "basket-items")
    support = materialize(
        items.groupBy("complaint_type").count().where(F.col("count") >= min_support),
        "support",
    )

    frequent_type = F.when(F.col("count").isNotNull(), F.col("complaint_type"))
    grouped_items = null_safe_join(items, support, ["complaint_type"], "left").groupBy(
        *basket_keys
    )
    baskets = (
        grouped_items.agg(F.sort_array(F.collect_set(frequent_type)).alias("types"))
        .groupBy("types")
        .count()
    )
    baskets = materialize(baskets, "baskets")

    pairs = (
        baskets.select("types", "count", F.posexplode("types").alias("place", "type_a"))
        .groupBy(
            "type_a",
            F.slice("types", F.col("place") + 2, F.size("types")).alias("tail"),
        )
        .agg(F.sum("count").alias("count"))
        .withColumn("type_b", F.explode("tail"))
        .groupBy("type_a", "type_b")
        .agg(F.sum("count").alias("together"))
        .where(F.col("together") >= min_support)
    )
    for side in ("a", "b"):
        pairs = pairs.join(
            support.toDF(f"type_{side}", f"baskets_{side}"), f"type_{side}"
        )

    expected_count = (
        F.col("baskets_a") / baskets.agg(F.sum("count")).scalar() * F.col("baskets_b")
    )
    lift = (F.col("together") / expected_count).alias("lift")
    return pairs.select("type_a", "type_b", "together", "baskets_a", "baskets_b", lift)


def group_addresses_by_building(requests: DataFrame) -> DataFrame:
    """Return each address with its request count and building.

    A building is a connected component of addresses linked by shared tax lots.
    """
    address_lot_counts = (
        requests.where(is_non_empty("incident_address"))
        .groupBy("incident_address", "bbl")
        .count()
    )
    address_lot_counts = materialize(address_lot_counts, "address-lots")
    with_lot = address_lot_counts.where(is_non_empty("bbl"))
    lot_hubs = with_lot.groupBy("bbl").agg(
        F.min("incident_address").alias("hub"), F.count("*").alias("addresses")
    )
    edges = salted_join(
        with_lot,
        lot_hubs.where(F.col("addresses") > 1),
        ["bbl"],
        spread="incident_address",
    )
    return with_component_totals(
        address_lot_counts.groupBy("incident_address").agg(
            F.sum("count").alias("complaint_count")
        ),
        "incident_address",
        edges.select("incident_address", "hub"),
        building=F.min("incident_address"),
        building_addresses=F.count("*"),
        building_complaints=F.sum("complaint_count"),
    )
