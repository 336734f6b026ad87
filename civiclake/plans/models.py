"""Plans that train models on the request table. Predictions are made on held-out requests."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from civiclake.models.clusters import find_geo_centers, cluster_zip_codes
from civiclake.models.forecast import forecast_daily_volume
from civiclake.models.resolution_time import backtest_resolution_time
from civiclake.models.routing import backtest_routing
from civiclake.models.topics import resolution_topics
from civiclake.plans.settings import FIRST_YEAR, MIDYEAR, YEAR_END
from civiclake.sources import tables

FORECAST_DAYS = 28


def geo_cluster_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster complaint locations and return the 20 cluster centers."""
    return find_geo_centers(tables.read_requests(spark, data_dir))


def zip_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ZIP codes into five clusters by complaint type distribution."""
    return cluster_zip_codes(tables.read_requests(spark, data_dir))


def daily_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily counts per borough for the year's last four weeks, training on earlier days."""
    training_end = YEAR_END - timedelta(days=FORECAST_DAYS)
    return forecast_daily_volume(
        tables.read_requests(spark, data_dir),
        date(FIRST_YEAR, 1, 1),
        training_end,
        FORECAST_DAYS,
    )


def resolution_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual resolution hours for requests from July onward, training on those closed earlier."""
    return backtest_resolution_time(tables.read_requests(spark, data_dir), MIDYEAR)


def agency_routing_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual agency for requests from July onward, training on those created earlier."""
    return backtest_routing(tables.read_requests(spark, data_dir), MIDYEAR)


def resolution_text_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract recurring topics from resolution notes and count them per agency."""
    return resolution_topics(tables.read_requests(spark, data_dir))
