"""Predicts how long a request will take to close."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.clock import MICROS_PER_HOUR, timestamp_ntz_literal
from civiclake.models.features import predict_on_distinct_inputs, with_normalized_type
from civiclake.operators.joins import null_safe_join
from civiclake.reports.service_levels import get_closed_requests
from civiclake.storage.scratch import materialize

_INPUT_COLUMNS = ("complaint_type", "agency", "borough", "weekend")
# Each effect is fitted to the residuals of the complaint type mean and the preceding effects.
_EFFECT_KEYS = (("borough",), ("weekend",), ("complaint_type", "agency"))
# Effects smaller than this many standard errors are treated as noise.
_SIGNIFICANCE_THRESHOLD = 3.0


@dataclass(frozen=True)
class ResolutionTimeModel:
    """Models ln(1 + hours) as the exact complaint type's mean plus significant borough, weekend and agency effects.

    All components are DataFrames, with no limit on the number of distinct training values. `cells` holds
    the count and mean `label` per input combination. With no training data, every prediction is 0.
    """

    cells: DataFrame
    effects: dict[Sequence[str], DataFrame]

    @classmethod
    def fit(cls, requests: DataFrame) -> ResolutionTimeModel:
        """Fit the model on closed requests."""
        log_hours = F.log1p(F.col("duration") / MICROS_PER_HOUR)
        aggregates = (
            F.count("*").alias("count"),
            F.avg(log_hours).alias("label"),
            F.var_pop(log_hours).alias("scatter"),
        )
        group_stats = (
            _with_weekend(get_closed_requests(requests))
            .groupBy(*_INPUT_COLUMNS)
            .agg(*aggregates)
        )
        cells = materialize(with_normalized_type(group_stats), "resolution-cells")

        residuals = _subtract_group_means(
            cells, _compute_group_means(cells, ["complaint_type"]), ["complaint_type"]
        )
        effects = {}
        variance = (
            residuals.agg(
                _weighted_mean(F.col("scatter") + F.col("label") ** 2)
            ).first()[0]
            or 0.0
        )
        for keys in _EFFECT_KEYS:
            mean = _weighted_mean(F.col("label"))
            significant_mean = F.when(
                mean**2 * F.sum("count") > _SIGNIFICANCE_THRESHOLD**2 * variance, mean
            )
            effects[keys] = materialize(
                residuals.groupBy(*keys)
                .agg(significant_mean.alias("mean"))
                .dropna(subset="mean"),
                "effects",
            )
            residuals = _subtract_group_means(residuals, effects[keys], keys)
        return cls(cells, effects)

    def predict(self, requests: DataFrame) -> DataFrame:
        """Add the predicted_hours column."""
        return predict_on_distinct_inputs(
            _with_weekend(requests), _INPUT_COLUMNS, self._estimate
        ).drop("weekend")

    def _estimate(self, inputs: DataFrame) -> DataFrame:
        inputs = with_normalized_type(inputs).withColumn(
            "label", F.lit(_compute_group_means(self.cells, []).first()[0] or 0.0)
        )
        for keys in (["tidy_type"], ["complaint_type"]):
            joined_df = null_safe_join(
                inputs, _compute_group_means(self.cells, keys), keys, "left"
            )
            inputs = joined_df.withColumn("label", F.coalesce("mean", "label")).drop(
                "mean"
            )
        for keys, effect in self.effects.items():
            inputs = _subtract_group_means(
                inputs, effect.withColumn("mean", -F.col("mean")), keys
            )
        return inputs.select(
            *_INPUT_COLUMNS,
            F.greatest(F.expm1("label"), F.lit(0.0)).alias("predicted_hours"),
        )


def backtest_resolution_time(requests: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on requests closed before `cutoff`; return actual and predicted hours for closed ones created since."""
    model = ResolutionTimeModel.fit(
        requests.where(F.col("closed_date") < timestamp_ntz_literal(cutoff))
    )
    holdout_df = get_closed_requests(
        requests.where(F.col("created_date") >= timestamp_ntz_literal(cutoff))
    )
    actual_hours = (F.col("duration") / MICROS_PER_HOUR).alias("actual_hours")
    test_df = holdout_df.select(
        "unique_key",
        "created_date",
        "complaint_type",
        "agency",
        "borough",
        actual_hours,
    )
    return model.predict(test_df).drop("agency", "borough")


def _with_weekend(requests: DataFrame) -> DataFrame:
    return requests.withColumn("weekend", F.weekday("created_date") >= 5)


def _weighted_mean(value: Column) -> Column:
    return F.sum(value * F.col("count")) / F.sum("count")


def _compute_group_means(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(_weighted_mean(F.col("label")).alias("mean"))


def _subtract_group_means(
    df: DataFrame, means: DataFrame, keys: Sequence[str]
) -> DataFrame:
    joined_df = null_safe_join(df, means, keys, "left")
    return joined_df.withColumn("label", F.col("label") - F.zeroifnull("mean")).drop(
        "mean"
    )
