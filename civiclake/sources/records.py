"""Parse JSON payloads into the typed columns of the request schema."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from civiclake.functions.clock import format_month, format_year
from civiclake.functions.parsing import parse_number, parse_timestamp
from civiclake.functions.strict_json import array_objects, parse_object
from civiclake.schema import COORDINATE_FIELDS, FIELDS, REQUEST_SCHEMA, TIME_FIELDS


def cast_field(name: str, text: Column) -> Column:
    """Cast a string field to its schema type. Invalid timestamps and coordinates become null; text is unchanged."""
    if name in TIME_FIELDS:
        return parse_timestamp(text)
    return parse_number(text) if name in COORDINATE_FIELDS else text


def with_parsed_fields(
    records_df: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Add the typed `fields` parsed from `payload`, and a `readable` flag marking well-formed JSON objects."""
    # Wrap the parse in a generator so it runs once per payload. With a plain column, Spark would inline
    # the parse expression into every filter on a parsed field.
    parsed_df = records_df.withColumn(
        "_parsed", F.explode(F.array(parse_object(F.col("payload"), fields)))
    )
    return parsed_df.select(
        *records_df.columns,
        F.col("_parsed").isNotNull().alias("readable"),
        *(cast_field(name, F.col(f"_parsed.{name}")).alias(name) for name in fields),
    )


def parse_readable_records(
    records_df: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Return the records whose payload is a valid JSON object, with the typed `fields` added."""
    return with_parsed_fields(records_df, fields).where("readable").drop("readable")


def with_partition_columns(df: DataFrame) -> DataFrame:
    """Add year and two-digit month columns derived from created_date; both are null if it is null."""
    return df.withColumns(
        {"year": format_year("created_date"), "month": format_month("created_date")}
    )


def normalize(records_df: DataFrame) -> DataFrame:
    """Replace each valid `payload` with the table's 26 columns, keeping records with a null created_date."""
    return with_partition_columns(parse_readable_records(records_df)).drop("payload")


def drop_undated(df: DataFrame) -> DataFrame:
    """Drop rows with a null created_date, which cannot be assigned to a month partition."""
    return df.where(F.col("created_date").isNotNull())


def explode_array_payloads(files_df: DataFrame) -> DataFrame:
    """Explode each JSON array `body` into one (item_no, payload) row per object. Other bodies yield no rows."""
    items = F.posexplode(array_objects(F.col("body"))).alias("item_no", "payload")
    return files_df.select(*files_df.drop("body").columns, items).where(
        F.col("payload").isNotNull()
    )


def explode_array_fields(files_df: DataFrame) -> DataFrame:
    """Explode each JSON array `body` into one row per object, with the schema's fields as string columns."""
    records_df = explode_array_payloads(files_df)
    parsed_df = records_df.withColumn(
        "_parsed", F.explode(F.array(parse_object(F.col("payload"), FIELDS)))
    )
    return parsed_df.select(
        *files_df.drop("body").columns, *(f"_parsed.{name}" for name in FIELDS)
    )


def conform_schema(batch_df: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Conform a parsed batch (e.g. CSV or JSON with an inferred schema) to the table's 26 columns.

    The `carried` columns are passed through and come first. Values are left unchanged if the batch
    already has all 26 columns with the expected types.
    """
    source_types = {field.name: field.dataType for field in batch_df.schema}
    if all(source_types.get(field.name) == field.dataType for field in REQUEST_SCHEMA):
        return batch_df.select(*carried, *REQUEST_SCHEMA.names)
    columns = (
        _conform_column(name, source_types.get(name)).alias(name) for name in FIELDS
    )
    return with_partition_columns(batch_df.select(*carried, *columns))


def union_batches(*batches: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Conform each batch to the table schema and union the results, passing through the `carried` columns."""
    return reduce(
        DataFrame.union, (conform_schema(batch_df, carried) for batch_df in batches)
    )


def _conform_column(name: str, source_type: DataType | None) -> Column:
    target_type = REQUEST_SCHEMA[name].dataType
    if source_type is None:
        return F.lit(None).cast(target_type)
    if isinstance(source_type, (StructType, ArrayType, MapType)):
        return cast_field(name, F.to_json(name))
    if name in TIME_FIELDS and not isinstance(source_type, StringType):
        return F.col(name).cast("string").try_cast(target_type)
    return cast_field(name, F.col(name).cast("string"))
