"""Strict JSON parsing that rejects malformed documents.

By default, `from_json` accepts single quotes and NaN, ignores content after the first value and
returns partial results for truncated documents. To detect corrupt downloads, the text is parsed
as the first element of an array, followed by a sentinel marker that never occurs in the input.
The marker is the second element only if the text is exactly one complete JSON value.
"""

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_MARKER = f"m{uuid.uuid4().hex[:12]}"
_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
_LEADING_BRACE_PATTERN = r'"(\{|\\u007[bB])'


def _parse_strict(
    text: Column, data_type: str, marker: str, is_marker: Callable[[Column], Column]
) -> Column:
    wrapped = F.concat(F.lit(f'{{"{_MARKER}":['), text, F.lit(f",{marker}]}}"))
    envelope = F.from_json(
        wrapped, f"{_MARKER} array<{data_type}>, damage string", _OPTIONS
    )

    def extract_value(parsed: Column) -> Column:
        values = parsed[_MARKER]
        return F.when(
            parsed["damage"].isNull() & is_marker(F.get(values, 1)), F.get(values, 0)
        )

    # Bind the envelope to a lambda argument so that it is parsed once rather than on every reference.
    return F.transform(F.array(envelope), extract_value)[0]


def parse_struct(text: Column, schema_ddl: str) -> Column:
    """Parse a JSON object into a struct. Return null unless `text` is an object matching the `schema_ddl` types."""
    schema_with_marker = f"struct<{schema_ddl}, {_MARKER} boolean>"
    return _parse_strict(
        text, schema_with_marker, f'{{"{_MARKER}":true}}', lambda value: value[_MARKER]
    )


def parse_object(text: Column, fields: Iterable[str]) -> Column:
    """Parse `fields` into a struct of strings, keeping nested values as JSON. Return null for non-objects."""
    return parse_struct(text, ", ".join(f"`{name}` string" for name in fields))


def parse_array(text: Column) -> Column:
    """Parse a JSON array into an array of strings, keeping nested values as JSON. Return null for non-arrays."""
    return _parse_strict(
        text,
        "array<string>",
        f'["{_MARKER}"]',
        lambda value: F.get(value, 0) == _MARKER,
    )


def array_objects(text: Column) -> Column:
    """Parse like `parse_array`, replacing non-object elements with null."""
    elements = parse_array(text)
    # Once unquoted, the string "{}" looks like an object. If the input may contain such strings,
    # use a copy with their leading braces masked to identify the real objects.
    masked_elements = parse_array(F.regexp_replace(text, _LEADING_BRACE_PATTERN, '"_'))
    return F.when(
        text.contains('"{') | text.contains('"\\u007'),
        F.zip_with(
            elements,
            masked_elements,
            lambda element, masked: F.when(masked.startswith("{"), element),
        ),
    ).otherwise(
        F.transform(elements, lambda element: F.when(element.startswith("{"), element))
    )
