"""Request volume trends: seasonality, monthly growth, daily spikes and weekly patterns."""

import calendar
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake.functions.clock import day_of, month_of
from civiclake.functions.numbers import floor_div
from civiclake.operators.series import fill_gaps
from civiclake.reports.filters import created_between, filter_not_null
from civiclake.schema import BOROUGHS


def build_borough_series(
    requests: DataFrame, period: Column, all_periods: Column, period_alias: str
) -> DataFrame:
    """Count requests per borough in `BOROUGHS` and `period`, zero-filling every borough across `all_periods`."""
    boroughs = requests.sparkSession.tvf.explode(F.lit(list(BOROUGHS))).toDF("borough")
    zero_counts = boroughs.select(
        "borough", F.explode(all_periods).alias(period_alias), F.lit(0).alias("count")
    )
    unit_counts = requests.where(F.col("borough").isin(*BOROUGHS)).select(
        "borough", period, F.lit(1)
    )
    return (
        zero_counts.union(unit_counts)
        .groupBy("borough", period_alias)
        .agg(F.sum("count").alias("count"))
    )


def compute_seasonal_index(
    requests: DataFrame, start_year: int, end_year: int
) -> DataFrame:
    """Compute each calendar month's daily rate relative to the complaint type's overall rate, and flag the peak."""
    years = range(start_year, end_year + 1)
    days_per_month = [
        sum(calendar.monthrange(year, month)[1] for year in years)
        for month in range(1, 13)
    ]
    filtered = filter_not_null(requests, "complaint_type").where(
        _created_in_years(start_year, end_year)
    )
    counts = filtered.groupBy(
        "complaint_type", F.month("created_date").alias("month_no")
    ).count()

    type_window = Window.partitionBy("complaint_type")
    daily_rate = F.col("count") / F.element_at(F.lit(days_per_month), F.col("month_no"))
    return fill_gaps(
        counts, "complaint_type", "month_no", F.sequence(F.lit(1), F.lit(12))
    ).withColumns(
        {
            "seasonal_index": daily_rate
            / (F.sum("count").over(type_window) / sum(days_per_month)),
            "is_peak": F.row_number().over(
                type_window.orderBy(daily_rate.desc(), "month_no")
            )
            == 1,
        }
    )


def compute_monthly_growth(
    requests: DataFrame, start_year: int, end_year: int
) -> DataFrame:
    """Compute volume, MoM and YoY growth, and year-to-date total per borough and month, including empty months."""
    filtered = requests.where(_created_in_years(start_year, end_year))
    months = F.sequence(
        F.lit(date(start_year, 1, 1)),
        F.lit(date(end_year, 12, 1)),
        F.expr("INTERVAL 1 MONTH"),
    )
    counts = build_borough_series(
        filtered, month_of("created_date"), months, "month_start"
    )

    def growth_rate(lag_months: int) -> Column:
        previous_count = F.lag("count", lag_months).over(
            Window.partitionBy("borough").orderBy("month_start")
        )
        return F.try_divide(F.col("count") - previous_count, previous_count)

    ytd_window = Window.partitionBy("borough", F.year("month_start")).orderBy(
        "month_start"
    )
    return counts.withColumns(
        {
            "month_growth": growth_rate(1),
            "year_growth": growth_rate(12),
            "year_to_date": F.sum("count").over(ytd_window),
        }
    )


def detect_daily_spikes(
    requests: DataFrame,
    start_date: date,
    end_date: date,
    baseline_days: int = 28,
    z_threshold: int = 3,
    min_count: int = 5,
) -> DataFrame:
    """Find days when a complaint type's count is more than `z_threshold` standard deviations above its trailing mean.

    Days without requests contribute nothing to the rolling sums, so gap filling is unnecessary. The comparison
    uses integer arithmetic, scaled by `baseline_days`, so rounding errors cannot affect borderline days.
    """
    filtered = filter_not_null(requests, "complaint_type").where(
        created_between(start_date - timedelta(baseline_days), end_date)
    )
    counts = filtered.groupBy(
        "complaint_type", day_of("created_date").alias("date")
    ).count()

    baseline_window = (
        Window.partitionBy("complaint_type")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-baseline_days, -1)
    )
    count = F.col("count").cast("decimal(15,0)")
    rolling_sums = {
        "total": F.sum(count).over(baseline_window),
        "squares": F.sum(count * count).over(baseline_window),
    }
    total, sum_of_squares = (F.coalesce(name, F.lit(0)) for name in rolling_sums)
    scaled_deviation = baseline_days * count - total
    scaled_variance = baseline_days * sum_of_squares - total * total
    is_spike = (
        (F.col("count") >= min_count)
        & (scaled_deviation > 0)
        & (scaled_deviation * scaled_deviation > z_threshold**2 * scaled_variance)
    )
    return (
        counts.withColumns(rolling_sums)
        .where((F.col("date") >= start_date) & is_spike)
        .select(
            *counts.columns,
            (total.cast("double") / baseline_days).alias("baseline_mean"),
            (F.sqrt(scaled_variance) / baseline_days).alias("baseline_stddev"),
        )
    )


def compute_weekday_hour_profile(requests: DataFrame) -> DataFrame:
    """Compute each agency's request count and share for all 168 hours of the week (weekday 1 is Monday)."""
    hour_of_week = (F.weekday("created_date") * 24 + F.hour("created_date")).alias(
        "slot"
    )
    counts = (
        filter_not_null(requests, "agency_name")
        .groupBy("agency_name", hour_of_week)
        .count()
    )
    return fill_gaps(
        counts, "agency_name", "slot", F.sequence(F.lit(0), F.lit(7 * 24 - 1))
    ).select(
        "agency_name",
        (floor_div(F.col("slot"), 24) + 1).cast("int").alias("weekday"),
        F.pmod("slot", F.lit(24)).alias("hour_of_day"),
        "count",
        (F.col("count") / F.sum("count").over(Window.partitionBy("agency_name"))).alias(
            "share"
        ),
    )


def _created_in_years(start_year: int, end_year: int) -> Column:
    return created_between(date(start_year, 1, 1), date(end_year, 12, 31))
