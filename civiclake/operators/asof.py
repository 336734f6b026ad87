"""A forward as-of join that avoids a per-key Cartesian product."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civiclake.functions.clock import day_of
from civiclake.operators.joins import null_safe_join


def with_next_event(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
) -> DataFrame:
    """Return distinct `probes` with their `count` and, in `output_col`, the key's first strictly later event time.

    Timestamps must not be null. Probes and events are unioned and partitioned by key and day, so a hot
    key is spread over as many tasks as it has days. A probe with no later event on the same day falls
    back to the first event on a subsequent day.
    """
    tagged_events = events.select(*keys, time_col, F.lit(True).alias("_is_event"))
    combined_df = probes.withColumn("_is_event", F.lit(False)).unionByName(
        tagged_events, allowMissingColumns=True
    )
    timeline = (
        combined_df.groupBy(*combined_df.columns)
        .count()
        .withColumn("_day", day_of(time_col))
    )
    event_time = F.when(F.col("_is_event"), F.col(time_col))

    later_days_window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc("_day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    later_day_events = (
        timeline.groupBy(*keys, "_day")
        .agg(
            F.min(event_time).alias("_first"),
            F.sum(F.when(~F.col("_is_event"), F.col("count"))).alias("_probes"),
        )
        .withColumn("_after_day", F.min("_first").over(later_days_window))
        .where((F.col("_probes") > 0) & F.col("_after_day").isNotNull())
        .select(*keys, "_day", "_after_day")
    )

    # Sort by time descending, with probes before events on ties, so a probe's frame has only strictly later events.
    same_day_window = (
        Window.partitionBy(*keys, "_day")
        .orderBy(F.desc(time_col), "_is_event")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    same_day_df = timeline.withColumn(
        "_same_day", F.min(event_time).over(same_day_window)
    ).where(~F.col("_is_event"))
    return null_safe_join(
        same_day_df, later_day_events, [*keys, "_day"], "left"
    ).select(
        *probes.columns,
        "count",
        F.coalesce("_same_day", "_after_day").alias(output_col)
    )
