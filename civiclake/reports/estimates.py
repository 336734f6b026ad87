"""Approximate distinct address counts and heavy hitter detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.clock import format_month, format_year
from civiclake.reports.filters import filter_not_null
from civiclake.storage.keyed_table import KeyedTable

# A sketch has 2^14 registers: 16 KB at most, and a standard error under 1%.
_HLL_LG_CONFIG_K = 14


class AddressSketches:
    """Persisted HyperLogLog sketches of incident addresses, one per borough and month."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, ["borough", "year", "month"])

    def update(self, requests: DataFrame) -> None:
        """Upsert a sketch for each (borough, month) in `requests`.

        Existing sketches are replaced, so `requests` must contain all rows for each of those groups.
        """
        by_borough_month = filter_not_null(
            requests, "borough", "incident_address"
        ).groupBy(
            "borough",
            format_year("created_date").alias("year"),
            format_month("created_date").alias("month"),
        )
        # Hash addresses first because the sketch would otherwise ignore empty strings.
        sketch = F.hll_sketch_agg(F.xxhash64("incident_address"), _HLL_LG_CONFIG_K)
        self._table.merge(
            by_borough_month.agg(
                F.count("*").alias("row_count"), sketch.alias("sketch")
            )
        )

    def estimates(self) -> DataFrame:
        """Return exact row counts and approximate distinct address counts per borough and period.

        A period is a month ("2025-02"), a year ("2025") or "all".
        """
        periods = F.array(F.concat_ws("-", "year", "month"), "year", F.lit("all"))
        return (
            self._table.read()
            .withColumn("period", F.explode(periods))
            .groupBy("borough", "period")
            .agg(
                F.sum("row_count").alias("row_count"),
                F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("addresses"),
            )
        )


def find_heavy_hitter_addresses(
    requests: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return addresses accounting for at least `min_share` of requests with a non-null address, plus that total.

    Counts are partially aggregated in each task and then shuffled by address, so they are exact
    and no single task has to process every address.
    """
    addresses = filter_not_null(requests, "incident_address").select("incident_address")
    total_rows = addresses.count()
    counts = addresses.groupBy("incident_address").agg(
        F.count("*").alias("estimated_count")
    )
    is_heavy_hitter = F.col("estimated_count") / max(total_rows, 1) >= min_share
    return counts.where(is_heavy_hitter).withColumn(
        "total_rows", F.lit(total_rows).cast("long")
    )
