"""Column helpers for document DataFrames, which have at least `doc_id` and `text` columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.operators.joins import null_safe_join

# In Spark regular expressions, whitespace is the space character and 0x09 to 0x0D.
WORD_PATTERN = r"\S+"


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def row_key() -> Column:
    """Return a 16-byte hash of a row's ID and text, so texts with null or duplicate IDs stay distinguishable."""
    return F.unhex(
        F.md5(
            F.concat(
                F.coalesce(F.col("doc_id").cast("string"), F.lit("")),
                F.lit(":"),
                text_or_empty(),
            )
        )
    )


def join_by_row_key(
    documents: DataFrame,
    matches: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join `matches` to the documents and add `build_columns(match)`, overwriting columns with the same names.

    `matches` must have at most one row per `key` (see `row_key`). A document's match is that row as a
    struct, or null if there is none.
    """
    key_col, match_col = (
        _unique_column_name(documents, name) for name in ("_key", "_finding")
    )
    match_structs = matches.select(
        F.col("key").alias(key_col),
        F.struct(*matches.drop("key").columns).alias(match_col),
    )
    joined = null_safe_join(
        documents.withColumn(key_col, row_key()), match_structs, [key_col], "left"
    )
    return joined.withColumns(build_columns(F.col(match_col))).drop(key_col, match_col)


def with_struct_fields(documents: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as columns, overwriting columns with the same names.

    The struct is wrapped in a generator. The optimizer does not push filters or projections into
    generators, so the struct is evaluated once per row regardless of how its fields are used.
    """
    struct_col = _unique_column_name(documents, "_fields")
    with_struct = documents.withColumn(struct_col, F.explode_outer(F.array(struct)))
    fields = {
        field: F.col(struct_col)[field]
        for field in with_struct.schema[struct_col].dataType.names
    }
    return with_struct.withColumns(fields).drop(struct_col)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise recompute it per call of a lambda using it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def ngrams(tokens: Column, n: int) -> Column:
    """Return the space-joined n-grams of a string array, which should already be bound (see `let`)."""
    first_tokens = F.slice(tokens, 1, F.greatest(F.size(tokens) - (n - 1), F.lit(0)))
    return F.transform(
        first_tokens,
        lambda first, i: F.concat_ws(" ", first, *(tokens[i + j] for j in range(1, n))),
    )


def _unique_column_name(documents: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in documents.columns}
    while name in existing_names:
        name += "_"
    return name
