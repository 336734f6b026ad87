"""Dashboard panels for a filtered set of requests, computed together and published atomically."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.clock import day_of
from civiclake.operators.ranking import order_by_count_desc
from civiclake.reports import addresses, maps, volumes
from civiclake.reports.filters import filter_not_null
from civiclake.storage.journal import Journal
from civiclake.storage.paths import generate_unique_name
from civiclake.storage.scratch import materialize

_PANEL_TYPES = {"label": "string", "detail": "string", "count": "long", "days": "long"}
_DASHBOARD_COLUMNS = (
    "created_date",
    "agency_name",
    "complaint_type",
    "incident_zip",
    "incident_address",
    "status",
    "borough",
    "latitude",
    "longitude",
)


def build_overview_panels(requests: DataFrame) -> DataFrame:
    """Build the total, boroughs, types and agencies panels as (panel, label, detail, count, days) rows."""
    return _build_overview(
        *_count_by_grouping_sets(
            requests, ["borough"], ["complaint_type"], ["agency_name"]
        )
    )


def build_all_panels(requests: DataFrame, zip_code: str | None) -> DataFrame:
    """Build the overview panels plus top_type, zips, zip_detail, repeats, heatmap (point count) and daily.

    All panels share one scan of the requests except repeats, which needs a second scan.
    """
    derived_columns = {
        "date": day_of("created_date"),
        "in_zip": F.col("incident_zip") == (zip_code or None),
        "located": F.isnotnull("latitude") & F.isnotnull("longitude"),
    }
    location_counts, type_counts, agency_counts, daily_counts = _count_by_grouping_sets(
        requests.withColumns(derived_columns),
        ["borough", "incident_zip"],
        ["complaint_type", "in_zip", "located"],
        ["agency_name"],
        ["date", "status"],
    )
    top_zips = volumes.label_top_zips(
        filter_not_null(location_counts, "incident_zip", "borough")
    )
    top_zip_types = _rank_labels(type_counts.where("in_zip"), "complaint_type").limit(
        volumes.TOP_TYPES_OF_ZIP
    )
    point_count = _sum_counts(type_counts.where("located")).select(
        F.least("count", F.lit(maps.HEATMAP_POINTS)).alias("count")
    )
    return _stack(
        _build_overview(location_counts, type_counts, agency_counts),
        _build_panel(
            "top_type",
            _rank_labels(type_counts, "complaint_type").limit(1),
            label="complaint_type",
        ),
        _build_panel("zips", top_zips, label="incident_zip", detail="primary_borough"),
        _build_panel("zip_detail", top_zip_types, label="complaint_type"),
        _build_panel(
            "repeats",
            addresses.repeat_addresses(requests),
            label="incident_address",
            detail="complaint_type",
            count="complaint_count",
            days="days_with_complaints",
        ),
        _build_panel("heatmap", point_count),
        _build_panel("daily", daily_counts, label="date", detail="status"),
    )


class PublishedDashboard:
    """The latest dashboard snapshot under `path`. Panels and heatmap points are published atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = path
        self._journal = Journal(spark, f"{path}/journal")

    def refresh(self, requests: DataFrame, zip_code: str | None) -> None:
        """Publish a new snapshot. The input is read once, so concurrent loads cannot make panels inconsistent."""
        snapshot = materialize(requests.select(*_DASHBOARD_COLUMNS), "dashboard-rows")
        refresh_dir = f"refreshes/{generate_unique_name()}"
        build_all_panels(snapshot, zip_code).hint("rebalance").write.parquet(
            f"{self._folder}/{refresh_dir}/panels"
        )
        maps.get_heatmap_points(snapshot).write.parquet(
            f"{self._folder}/{refresh_dir}/points"
        )
        self._journal.append({"refresh": refresh_dir})

    def panels(self) -> DataFrame:
        return self._read("panels")

    def points(self) -> DataFrame:
        return self._read("points")

    def _read(self, dataset: str) -> DataFrame:
        entry = self._journal.latest()
        if entry is None:
            raise FileNotFoundError(
                f"no dashboard has been published in {self._folder}"
            )
        return self._spark.read.parquet(f"{self._folder}/{entry['refresh']}/{dataset}")


def _count_by_grouping_sets(
    requests: DataFrame, *grouping_sets: list[str]
) -> list[DataFrame]:
    """Return request counts for each grouping set, computed in one pass. The sets must be disjoint."""
    columns = [column for keys in grouping_sets for column in keys]
    set_index = F.coalesce(
        *(F.when(F.grouping(keys[0]) == 0, i) for i, keys in enumerate(grouping_sets))
    )
    counts = requests.groupingSets(grouping_sets, *columns).agg(
        set_index.alias("breakdown"), F.count("*").alias("count")
    )
    counts = materialize(counts, "panel-counts")
    return [
        counts.where(F.col("breakdown") == i).select(*keys, "count")
        for i, keys in enumerate(grouping_sets)
    ]


def _build_overview(
    location_counts: DataFrame, type_counts: DataFrame, agency_counts: DataFrame
) -> DataFrame:
    ranked_agencies = _rank_labels(
        filter_not_null(agency_counts, "agency_name"), "agency_name"
    )
    return _stack(
        _build_panel("total", _sum_counts(type_counts)),
        _build_panel(
            "boroughs",
            _rank_labels(filter_not_null(location_counts, "borough"), "borough"),
            label="borough",
        ),
        _build_panel(
            "types",
            _rank_labels(type_counts, "complaint_type").limit(volumes.TOP_TYPES),
            label="complaint_type",
        ),
        _build_panel(
            "agencies", ranked_agencies.limit(volumes.TOP_AGENCIES), label="agency_name"
        ),
    )


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.agg(F.zeroifnull(F.sum("count")).alias("count"))


def _rank_labels(counts: DataFrame, label: str) -> DataFrame:
    return (
        counts.groupBy(label)
        .agg(F.sum("count").alias("count"))
        .orderBy(*order_by_count_desc("count", label))
    )


def _build_panel(
    name: str, report: DataFrame, count: str = "count", **source_columns: str
) -> DataFrame:
    """Project a report onto the shared panel schema, filling unmapped columns with null."""
    exprs = {
        column: F.col(source)
        for column, source in {**source_columns, "count": count}.items()
    }
    return report.select(
        F.lit(name).alias("panel"),
        *(
            exprs.get(column, F.lit(None)).cast(data_type).alias(column)
            for column, data_type in _PANEL_TYPES.items()
        ),
    )


def _stack(*panels: DataFrame) -> DataFrame:
    return reduce(DataFrame.union, panels)
