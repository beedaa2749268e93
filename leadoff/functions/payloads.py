"""JSON parsing helpers. Malformed input becomes null and never raises.

Each payload is parsed once into a variant, and declared schemas are extracted from that. A field
that does not match its schema becomes null without affecting the other fields.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_END_SENTINEL = "leadoff: end of payload"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"
_NUMERIC_ARRAY_PATTERN = r"^ARRAY<(BIGINT|DOUBLE|DECIMAL)"


def with_parsed_json(
    df: DataFrame, output_col: str, json_text: Column, path: str, schema: str
) -> DataFrame:
    """Add a column with the value at `path`, if `json_text` is exactly one complete JSON document.

    For duplicate keys the last value is used, regardless of the session configuration.
    """
    # The parser ignores trailing content, so wrap the text in an array with a sentinel. The
    # sentinel is the second element only if it follows exactly one complete document.
    wrapped = F.concat(F.lit("["), json_text, F.lit(f',"{_END_SENTINEL}"]'))
    is_complete = F.try_variant_get(output_col, "$[1]", "string") == _END_SENTINEL
    value = F.when(is_complete, F.try_variant_get(output_col, f"$[0].{path}", schema))
    # Unless the session allows duplicate keys, the variant parser rejects documents that have them.
    needs_fallback = F.isnull(output_col) & (
        F.get_json_object(wrapped, "$[1]") == _END_SENTINEL
    )
    value = value.when(needs_fallback, _extract_json_path(json_text, path, schema))
    return df.withColumn(output_col, F.try_parse_json(wrapped)).withColumn(
        output_col, value
    )


def parse_integer(value: Column) -> Column:
    """Parse an integer variant. A plain cast would also accept 1.5 and the string '2'."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a number such as '3.86' or '.312'. A plain cast would also accept 'NaN' and '1d'."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_iso_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd date. A plain cast would also accept a year alone."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def array_mean(value: Column) -> Column:
    """Return the mean of a variant array, or null if it is empty or has non-numeric elements."""
    numbers = value.try_cast("array<double>")
    total = F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)
    mean = F.try_divide(total, F.array_size(numbers))
    return F.when(F.schema_of_variant(value).rlike(_NUMERIC_ARRAY_PATTERN), mean)


def _extract_json_path(json_text: Column, path: str, schema: str) -> Column:
    """Extract the value at `path` with `from_json`, which skips all keys outside the schema."""
    segments = re.findall(r"\w+", path)
    for segment in reversed(segments):
        schema = (
            f"array<{schema}>" if segment.isdigit() else f"struct<{segment}:{schema}>"
        )
    value = F.from_json(json_text, schema, _STRICT_JSON_OPTIONS)
    for segment in segments:
        value = F.get(value, int(segment)) if segment.isdigit() else value[segment]
    return value
