"""Schema evolution: promote undeclared feed fields to table columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.strict_json import parse_struct
from civiclake.operators.joins import HotKeys
from civiclake.sources.published_feed import PUBLICATION_ORDER
from civiclake.storage.request_table import (
    RequestTable,
    arranged_by_month,
    in_months,
    collect_months,
)
from civiclake.storage.scratch import materialize


def backfill_columns(
    table: RequestTable, records: DataFrame, names: Sequence[str]
) -> None:
    """Add string columns and backfill each from the latest record per key in which the field is a JSON string.

    Only month partitions with changed values are rewritten. Upserts keep added columns up to date, but
    append loads leave them null in new rows, so rerun this after those loads.
    """
    table.add_columns(names)
    latest = materialize(_latest_string_fields(records, names), "field-values")
    stored = table.read()
    hot_keys = HotKeys.among(stored, ["unique_key"])
    new_values = {name: F.coalesce(F.col("_latest")[name], name) for name in names}

    def join_latest(df: DataFrame) -> DataFrame:
        return hot_keys.join(
            df, latest, ["unique_key"], spread="_metadata.row_index", how="left"
        )

    months = collect_months(
        join_latest(stored).where(F.array(*new_values.values()) != F.array(*names))
    )
    if months:
        table.replace_months(
            months,
            arranged_by_month(
                join_latest(stored.where(in_months(months))).withColumns(new_values)
            ),
        )


def extract_string_fields(names: Sequence[str]) -> Column:
    """Extract the named `payload` fields into an array, with null for any that is not a JSON string."""
    if not names:
        return F.array().cast("array<string>")
    return F.transform(
        F.array(_parse_payload(names)),
        lambda fields: F.array(*(_string_or_null(fields[name]) for name in names)),
    )[0]


def _parse_payload(names: Sequence[str]) -> Column:
    # Variants preserve the JSON type. Parsed as strings, numbers and objects would look like JSON strings.
    return parse_struct(
        F.col("payload"),
        ", ".join(["unique_key string", *(f"`{name}` variant" for name in names)]),
    )


def _string_or_null(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def _latest_string_fields(records: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return each field's latest string value per unique_key in the struct `_latest`, omitting keys with none."""
    parsed = records.withColumn("fields", F.explode(F.array(_parse_payload(names))))
    order = F.struct(*PUBLICATION_ORDER).alias("_order")
    values = parsed.select(
        "fields.unique_key",
        order,
        *(_string_or_null(F.col("fields")[name]).alias(name) for name in names),
    )
    latest = (
        F.max_by(name, F.when(F.col(name).isNotNull(), F.col("_order"))).alias(name)
        for name in names
    )
    populated = values.dropna(subset="unique_key").dropna("all", subset=list(names))
    return populated.groupBy("unique_key").agg(F.struct(*latest).alias("_latest"))
