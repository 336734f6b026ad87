"""Request volume rolled up by agency, complaint type and descriptor."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake.operators.joins import null_safe_join
from civiclake.sources.window import is_active
from civiclake.storage.scratch import materialize

ROLLUP_LEVELS = ("agency_name", "complaint_type", "descriptor")


def compute_category_rollup(requests: DataFrame) -> DataFrame:
    """Compute request counts, distinct addresses and share of parent from depth 0 (total) to 3 (descriptor).

    Distinct counts are not additive across levels. Instead, each address's categories are sorted,
    and a change in the path prefix flags its first occurrence in a group. These flags are additive,
    so rows can be aggregated to one per category before being exploded by depth.
    """
    address_counts = requests.groupBy("incident_address", *ROLLUP_LEVELS).agg(
        F.count("*").alias("count"), F.count_if(is_active()).alias("active_count")
    )
    path = F.array(*ROLLUP_LEVELS)
    # Null addresses are excluded from the distinct counts, so they can be salted to avoid skew.
    null_salt = F.when(F.isnull("incident_address"), F.xxhash64(*ROLLUP_LEVELS))
    previous_path = F.lag(path).over(
        Window.partitionBy("incident_address", null_salt).orderBy(*ROLLUP_LEVELS)
    )

    def count_new_addresses(depth: int) -> Column:
        is_new = ~F.slice("previous", 1, depth).eqNullSafe(F.slice(path, 1, depth))
        return F.count_if(F.col("incident_address").isNotNull() & is_new)

    sums = [F.sum(name).alias(name) for name in ("count", "active_count")]
    leaf_counts = (
        address_counts.withColumn("previous", previous_path)
        .groupBy(*ROLLUP_LEVELS)
        .agg(
            *sums,
            F.array(*map(count_new_addresses, range(len(ROLLUP_LEVELS) + 1))).alias(
                "by_depth"
            ),
        )
        .select("*", F.posexplode("by_depth").alias("depth", "addresses"))
        .select(
            F.slice(path, 1, F.col("depth")).alias("path"),
            "count",
            "active_count",
            "addresses",
        )
    )
    # Ensure a grand total row exists even when the input is empty.
    root = requests.sparkSession.sql(
        "SELECT CAST(array() AS array<string>), 0L, 0L, 0L"
    )
    groups = (
        leaf_counts.union(root)
        .groupBy("path")
        .agg(*sums, F.sum("addresses").alias("addresses"))
    )
    groups = materialize(groups, "categories")

    depth = F.size("path")
    children = groups.withColumn(
        "parent", F.when(depth > 0, F.slice("path", 1, depth - 1))
    )
    parents = groups.select(
        F.col("path").alias("parent"), F.col("count").alias("parent_count")
    )
    return null_safe_join(children, parents, ["parent"], "left").select(
        depth.alias("depth"),
        *(
            F.get("path", index).alias(level)
            for index, level in enumerate(ROLLUP_LEVELS)
        ),
        "count",
        "active_count",
        "addresses",
        (F.col("count") / F.col("parent_count")).alias("parent_share"),
    )
