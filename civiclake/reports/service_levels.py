"""Agency service-level metrics: resolution times, status transitions, backlog, aging and recurrence."""

from datetime import date, datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake.functions.clock import (
    MICROS_PER_HOUR,
    day_of,
    timestamp_ntz_literal,
    to_micros,
    micros_between,
    start_of_day,
)
from civiclake.operators.asof import with_next_event
from civiclake.operators.percentiles import compute_exact_stats
from civiclake.operators.series import fill_gaps
from civiclake.reports.filters import filter_not_null
from civiclake.sources.window import is_active
from civiclake.storage.scratch import materialize

# Lower bound of each age band for active requests, in whole days.
AGE_BANDS = (0, 7, 30, 365)


def get_closed_requests(requests: DataFrame) -> DataFrame:
    """Return requests closed at or after their creation time, with `duration` in microseconds."""
    created = F.col("created_date")
    closed = F.col("closed_date")
    return requests.where(closed >= created).withColumn(
        "duration", micros_between(created, closed)
    )


def compute_resolution_times(requests: DataFrame) -> DataFrame:
    """Compute the closed count and exact mean, median, p90 and max hours to close per agency and complaint type."""
    return _summarize_duration_hours(
        get_closed_requests(requests), ["agency_name", "complaint_type"], "closed_count"
    )


def compute_transition_times(periods: DataFrame) -> DataFrame:
    """Count each status transition per agency, with exact statistics on the hours spent in the previous status."""
    previous_version_no = (F.col("version_no") - 1).alias("version_no")
    next_statuses = periods.select(
        "unique_key", previous_version_no, F.col("status").alias("to_status")
    )
    transitions = periods.withColumnRenamed("status", "from_status").join(
        next_statuses, ["unique_key", "version_no"]
    )
    group_keys = ["agency_name", "from_status", "to_status"]
    durations = transitions.select(
        *group_keys,
        micros_between(F.col("valid_from"), F.col("valid_to")).alias("duration"),
    )
    return _summarize_duration_hours(
        materialize(durations, "transitions"), group_keys, "transitions"
    )


def _summarize_duration_hours(
    durations: DataFrame, group_keys: list[str], count_alias: str
) -> DataFrame:
    stats = compute_exact_stats(durations, group_keys, "duration", percents=(50, 90))
    stat_aliases = {
        "mean": "mean_hours",
        "p50": "median_hours",
        "p90": "p90_hours",
        "max": "max_hours",
    }
    return stats.select(
        *group_keys,
        F.col("count").alias(count_alias),
        *(
            (F.col(stat) / MICROS_PER_HOUR).alias(name)
            for stat, name in stat_aliases.items()
        ),
    )


def estimate_resolution_times(
    requests: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate p50, p90 and p99 hours to close per complaint type, using one scan and a bounded-size sketch."""
    percents = (50, 90, 99)
    approx_percentiles = F.percentile_approx(
        "duration", [percent / 100 for percent in percents], round(1 / rank_error)
    )
    by_type = get_closed_requests(requests).groupBy("complaint_type")
    estimates = by_type.agg(
        F.count("*").alias("closed_count"), approx_percentiles.alias("at")
    )
    hour_columns = (
        (F.col("at")[i] / MICROS_PER_HOUR).alias(f"p{percent}_hours")
        for i, percent in enumerate(percents)
    )
    return estimates.select("complaint_type", "closed_count", *hour_columns)


def compute_daily_backlog(
    requests: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count requests opened, closed and still open at end of day per agency and day, including earlier backlog."""
    opening_balance_date = start_date - timedelta(days=1)
    created = F.col("created_date")
    closed = F.col("closed_date")
    valid_requests = filter_not_null(requests, "agency_name").where(
        (created < timestamp_ntz_literal(start_of_day(end_date + timedelta(days=1))))
        & (closed.isNull() | (closed >= created))
    )

    # Roll all earlier events into the day before start_date to form the opening balance.
    events = valid_requests.select(
        "agency_name",
        F.posexplode(F.array(day_of("created_date"), day_of("closed_date"))).alias(
            "closing", "day"
        ),
    ).where(F.col("day") <= end_date)
    counts = events.groupBy(
        "agency_name", F.greatest("day", F.lit(opening_balance_date)).alias("date")
    ).agg(
        F.count_if(F.col("closing") == 0).alias("opened"),
        F.count_if(F.col("closing") == 1).alias("closed"),
    )
    backlog = F.sum(F.col("opened") - F.col("closed")).over(
        Window.partitionBy("agency_name").orderBy("date")
    )
    daily_counts = fill_gaps(
        counts,
        "agency_name",
        "date",
        F.sequence(F.lit(opening_balance_date), F.lit(end_date)),
    )
    return daily_counts.withColumn("backlog", backlog).where(
        F.col("date") >= start_date
    )


def compute_request_aging(requests: DataFrame, now: datetime) -> DataFrame:
    """Count active requests by age band (in whole days) per agency and borough, with the oldest creation time."""

    def age_at_least(days: int) -> Column:
        return F.col("created_date") <= timestamp_ntz_literal(
            now - timedelta(days=days)
        )

    return (
        requests.where(is_active() & age_at_least(0))
        .groupBy("agency_name", "borough")
        .agg(
            F.count("*").alias("active_count"),
            *(
                F.count_if(age_at_least(low) & ~age_at_least(high)).alias(
                    f"days_{low}_{high - 1}"
                )
                for low, high in pairwise(AGE_BANDS)
            ),
            F.count_if(age_at_least(AGE_BANDS[-1])).alias(f"days_{AGE_BANDS[-1]}_up"),
            F.min("created_date").alias("oldest_created"),
        )
    )


def compute_recurrence_after_closure(
    requests: DataFrame, max_gap: timedelta = timedelta(days=30)
) -> DataFrame:
    """Compute each agency's rate of closures followed within `max_gap` by a request of the same type and address."""
    join_keys = ["incident_address", "complaint_type"]
    valid_requests = filter_not_null(requests, *join_keys)
    closures = get_closed_requests(valid_requests).select(
        *join_keys, F.col("closed_date").alias("time"), "agency_name"
    )
    reports = valid_requests.select(*join_keys, F.col("created_date").alias("time"))
    closures_with_next = with_next_event(
        closures, reports, join_keys, "time", "successor"
    )

    is_recurrence = F.col("gap") <= to_micros(max_gap)
    recurrence_count = F.sum(F.when(is_recurrence, F.col("count")).otherwise(0))
    total_gap_hours = F.sum(
        F.when(is_recurrence, F.col("gap") / MICROS_PER_HOUR * F.col("count"))
    )
    return (
        closures_with_next.withColumn(
            "gap", micros_between(F.col("time"), F.col("successor"))
        )
        .groupBy("agency_name")
        .agg(
            F.sum("count").alias("closures"),
            recurrence_count.alias("recurred"),
            (recurrence_count / F.sum("count")).alias("recurrence_rate"),
            F.try_divide(total_gap_hours, recurrence_count).alias("mean_gap_hours"),
        )
    )
