"""Forecasts daily volume per borough."""

import math
from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake.functions.clock import day_of
from civiclake.reports.filters import created_between
from civiclake.reports.trends import build_borough_series
from civiclake.storage.scratch import materialize

_DAYS_PER_YEAR = 365.25
_HARMONICS = 4
_NEIGHBOR_DAYS = 14
_REG_PARAM = 1e-4
_SHRINKAGE_STRENGTH = 12


def forecast_daily_volume(
    requests: DataFrame, train_start: date, train_end: date, horizon_days: int = 28
) -> DataFrame:
    """Train on `train_start` through `train_end`; return actual and forecast counts per borough and horizon day.

    The model is a Poisson regression with a per-borough intercept and trend, plus weekly and yearly
    seasonality shared across boroughs. The trend and yearly seasonality need one and two years of data
    to be identifiable, so they are regularized more strongly the shorter the history is.
    """
    forecast_end = train_end + timedelta(days=horizon_days)
    days = F.sequence(F.lit(train_start), F.lit(forecast_end))
    series = build_borough_series(
        requests.where(created_between(train_start, forecast_end)),
        day_of("created_date"),
        days,
        "date",
    )
    series = materialize(series, "daily-volume")
    is_train = F.col("date") <= train_end

    # Days before a borough's first request are missing data, not zero volume.
    start_dates = dict(
        series.where(is_train & (F.col("count") > 0))
        .groupBy("borough")
        .agg(F.min("date"))
        .collect()
    )
    horizon_df = series.where(~is_train)
    if not start_dates:
        return horizon_df.select(
            "borough",
            "date",
            F.col("count").alias("actual"),
            F.lit(0.0).alias("forecast"),
        )

    start_date = F.try_element_at(
        F.map_from_arrays(F.lit(list(start_dates)), F.lit(list(start_dates.values()))),
        "borough",
    )
    features = array_to_vector(F.array(*_predictors(start_dates, train_end)))
    train_df = _replace_outliers(series.where(is_train & (F.col("date") >= start_date)))
    regression = GeneralizedLinearRegression(
        family="poisson", regParam=_REG_PARAM, maxIter=10, tol=1e-3
    )
    model = regression.fit(
        materialize(train_df, "volume-history").withColumn("features", features)
    )

    forecast = F.when(start_date.isNotNull(), F.col("prediction")).otherwise(0.0)
    predictions = model.transform(horizon_df.withColumn("features", features))
    return predictions.select(
        "borough", "date", F.col("count").alias("actual"), forecast.alias("forecast")
    )


def _replace_outliers(history: DataFrame) -> DataFrame:
    """Return counts as `label`, replacing spikes with the rolling median so they are not fitted as seasonality."""
    borough_window = Window.partitionBy("borough")
    count = F.col("count")
    median = F.col("usual")
    dispersion = F.col("burstiness")
    # About 1 when requests arrive independently, and about the burst size when they arrive in bursts.
    raw_dispersion = (
        F.percentile((count - median) ** 2 / (count + median + 1), 0.95).over(
            borough_window
        )
        / 2
    )
    is_outlier = count > 1.25 * median + 4 * F.sqrt(dispersion * (median + dispersion))
    rolling_window = borough_window.orderBy("date").rowsBetween(
        -_NEIGHBOR_DAYS, _NEIGHBOR_DAYS
    )
    return (
        history.withColumn("usual", F.percentile(count, 0.5).over(rolling_window))
        .withColumn("burstiness", F.greatest(raw_dispersion, F.lit(1.0)))
        .select(
            "borough",
            "date",
            F.when(is_outlier, median).otherwise(count).alias("label"),
        )
    )


def _predictors(start_dates: dict[str, date], train_end: date) -> list[Column]:
    def shrinkage_factor(start_date: date, years_needed: int) -> float:
        """Return a predictor's scale factor; the penalty on its coefficient grows by the factor's inverse square."""
        return (
            min((train_end - start_date).days / (years_needed * _DAYS_PER_YEAR), 1)
            ** _SHRINKAGE_STRENGTH
        )

    years = F.datediff("date", F.lit(train_end)) / _DAYS_PER_YEAR
    predictors = [(F.weekday("date") == day).cast("double") for day in range(7)]
    for borough, start_date in sorted(start_dates.items()):
        borough_indicator = (F.col("borough") == borough).cast("double")
        predictors += [
            borough_indicator,
            borough_indicator * years * shrinkage_factor(start_date, 1),
        ]
    fourier_terms = [
        trig_fn(2 * math.pi * n * years)
        for n in range(1, _HARMONICS + 1)
        for trig_fn in (F.sin, F.cos)
    ]
    return predictors + [
        term * shrinkage_factor(min(start_dates.values()), 2) for term in fourier_terms
    ]
