"""Scoring helpers for lookup-table models, which can be as large as their training data."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.functions.text import normalize_upper
from civiclake.operators.joins import HotKeys
from civiclake.storage.scratch import materialize


def with_normalized_type(df: DataFrame) -> DataFrame:
    """Add tidy_type, the complaint type with case and whitespace normalized, as a fallback for unseen types."""
    return df.withColumn("tidy_type", normalize_upper(F.col("complaint_type")))


def predict_on_distinct_inputs(
    df: DataFrame, input_cols: Sequence[str], predict: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run `predict` on the distinct combinations of `input_cols` and attach the results with one salted join."""
    input_counts = materialize(df.groupBy(*input_cols).count(), "cases")
    predictions = materialize(predict(input_counts.drop("count")), "predictions")
    # Salt by input partition ID so that exact duplicate rows are also distributed.
    return HotKeys.counted(input_counts, input_cols, "count").join(
        df, predictions, input_cols, spread=F.spark_partition_id()
    )
