"""Suggests the agency that should handle a request."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.functions.clock import timestamp_ntz_literal
from civiclake.models.features import predict_on_distinct_inputs, with_normalized_type
from civiclake.operators.joins import null_safe_join
from civiclake.operators.ranking import most_frequent
from civiclake.reports.filters import filter_not_null
from civiclake.storage.scratch import materialize

_INPUT_COLUMNS = ("complaint_type", "descriptor", "borough")
# Key sets on which a complaint type's default agency can be overridden, most specific first.
_CONTEXT_KEYS = (
    _INPUT_COLUMNS,
    ("complaint_type", "descriptor"),
    ("complaint_type", "borough"),
)
# An override must lead the type's default agency by this many standard errors in a sign test.
_OVERRIDE_THRESHOLD = 2.0


@dataclass(frozen=True)
class RoutingModel:
    """Decision list that predicts the most frequent agency for the exact complaint type.

    Descriptor and borough override that default when the difference is significant. `examples` holds
    counts for every combination of inputs and agency, so no agency or input value is dropped.
    """

    examples: DataFrame

    @classmethod
    def fit(cls, requests: DataFrame) -> RoutingModel:
        """Fit the model on requests with a non-null agency."""
        agency_counts = (
            filter_not_null(requests, "agency")
            .groupBy(*_INPUT_COLUMNS, "agency")
            .count()
        )
        return cls(materialize(with_normalized_type(agency_counts), "routing-examples"))

    def predict(self, requests: DataFrame) -> DataFrame:
        """Add predicted_agency, null only if the training data had no agency. Ties go to the lowest agency code."""
        return predict_on_distinct_inputs(requests, _INPUT_COLUMNS, self._decide)

    def _decide(self, inputs: DataFrame) -> DataFrame:
        rules = [
            (context_keys, self._exceptions(context_keys))
            for context_keys in _CONTEXT_KEYS
        ]
        rules += [
            (keys, self._usual(keys)) for keys in (["complaint_type"], ["tidy_type"])
        ]
        inputs = with_normalized_type(inputs).withColumn(
            "chosen", F.lit(None).cast("string")
        )
        for keys, lookup in rules:
            joined_df = null_safe_join(inputs, lookup, keys, "left")
            inputs = joined_df.withColumn(
                "chosen", F.coalesce("chosen", "choice")
            ).drop("choice")
        fallback_agency = self._usual([]).first().choice
        return inputs.select(
            *_INPUT_COLUMNS,
            F.coalesce("chosen", F.lit(fallback_agency)).alias("predicted_agency"),
        )

    def _counts(self, keys: Sequence[str]) -> DataFrame:
        return self.examples.groupBy(*keys, "agency").agg(F.sum("count").alias("count"))

    def _usual(self, keys: Sequence[str]) -> DataFrame:
        return (
            self._counts(keys)
            .groupBy(*keys)
            .agg(most_frequent("agency").alias("choice"))
        )

    def _exceptions(self, context_keys: Sequence[str]) -> DataFrame:
        default_agencies = self._usual(["complaint_type"]).withColumnRenamed(
            "choice", "usual"
        )
        top_count = F.max("count")
        default_count = F.max(
            F.when(F.col("agency") == F.col("usual"), F.col("count")).otherwise(0)
        )
        is_significant = top_count - default_count >= _OVERRIDE_THRESHOLD * F.sqrt(
            top_count + default_count
        )
        grouped = null_safe_join(
            self._counts(context_keys), default_agencies, ["complaint_type"]
        ).groupBy(*context_keys)
        return (
            grouped.agg(
                most_frequent("agency").alias("choice"), is_significant.alias("clear")
            )
            .where("clear")
            .drop("clear")
        )


def backtest_routing(requests: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on requests created before `cutoff`; return the actual and predicted agency for those created since."""
    is_train = F.col("created_date") < timestamp_ntz_literal(cutoff)
    test_df = requests.where(~is_train).select(
        "unique_key", "created_date", *_INPUT_COLUMNS, "agency"
    )
    return (
        RoutingModel.fit(requests.where(is_train))
        .predict(test_df)
        .drop("descriptor", "borough")
    )
