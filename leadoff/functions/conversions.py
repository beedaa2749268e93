"""Lossless column type conversions.

Types are SQL type names, and expressions are SQL strings. A value that the target type cannot
represent exactly fails the query with an error that names its column.
"""

from collections.abc import Iterable, Mapping

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
FLOAT_TYPES = ("float", "double")
_DATETIME_TYPES = ("date", "timestamp", "timestamp_ntz")
_NESTED_TYPES = ("array", "map", "struct")
# A numeric literal. Values with leading zeros or a plus sign are treated as codes and stay strings.
_NUMBER_PATTERN = (
    r"(?i)^(-?((0|[1-9]\d*)(\.\d*)?|\.\d+)(e[+-]?\d+)?|nan|-?inf(inity)?)$"
)
_INTEGER_PATTERN = r"^-?(0|[1-9]\d{0,18})$"


def common_type(first: str, second: str) -> str:
    """Return the common type: the wider integer, double for other numeric mixes, or else string.

    Folding this over several types gives the same result in any order.
    """
    dtypes = {first, second} - {"void"} or {"void"}
    if len(dtypes) == 1:
        return dtypes.pop()
    if dtypes <= {*INTEGER_TYPES}:
        return max(dtypes, key=INTEGER_TYPES.index)
    return "double" if dtypes <= {*INTEGER_TYPES, *FLOAT_TYPES} else "string"


def merge_schemas(schemas: Iterable[Mapping[str, str]]) -> dict[str, str]:
    """Merge schemas case-insensitively into common types, keeping each name's first-seen casing."""
    canonical_names, merged = {}, {}
    for schema in schemas:
        for name, dtype in schema.items():
            name = canonical_names.setdefault(name.lower(), name)
            merged[name] = common_type(merged.get(name, dtype), dtype)
    return merged


def is_convertible(source_type: str, target_type: str) -> bool:
    """Return whether a conversion between the types is supported. Individual values may fail."""
    dtypes = {source_type, target_type}
    all_numeric = all(
        dtype.startswith((*INTEGER_TYPES, *FLOAT_TYPES, "decimal", "boolean"))
        for dtype in dtypes
    )
    return (
        all_numeric
        or dtypes <= {*_DATETIME_TYPES}
        or "string" in dtypes
        or source_type in ("void", target_type)
    )


def cast_sql(expr: str, source_type: str, target_type: str, column_name: str) -> str:
    """Build SQL that casts `expr` to `target_type`. Except in doubles, NaN is cast to null."""
    if source_type == target_type:
        return expr
    if target_type == "string":
        return to_string_sql(expr, source_type)
    is_safe_upcast = (
        source_type != "bigint" and common_type(source_type, target_type) == target_type
    )
    if is_safe_upcast or source_type == "boolean":
        return f"cast({expr} AS {target_type})"
    if source_type == "string":
        expr = f"if(lower(trim({expr})) IN ('', 'nan'), NULL, {expr})"
        converted = _parse_string_sql(expr, target_type)
    else:
        expr = f"nanvl({expr}, NULL)" if source_type in FLOAT_TYPES else expr
        converted = _lossless_cast_sql(expr, source_type, target_type)
    error_message = _sql_string_literal(
        f" in column {column_name} cannot be kept exactly as {target_type}"
    )
    return f"coalesce({converted}, if({expr} IS NULL, NULL, raise_error({expr} || {error_message})))"


def to_string_sql(expr: str, source_type: str) -> str:
    """Build SQL that formats `expr` as a string, normalizing numbers: '7', '0.25', never '7.0'."""
    if source_type.startswith(_NESTED_TYPES):
        return f"to_json({expr})"
    if source_type == "timestamp":
        utc_timestamp = (
            f"timestampadd(MICROSECOND, unix_micros({expr}), TIMESTAMP_NTZ'1970-01-01')"
        )
        return f"string({utc_timestamp}) || 'Z'"
    if source_type not in FLOAT_TYPES:
        return f"string({expr})"
    number = f"nanvl(double({expr}), NULL)"
    integer_str = f"string({_lossless_cast_sql(number, 'double', 'bigint')})"
    # Doubles in this range are formatted without an exponent, so no cast to decimal is needed.
    double_str = (
        f"if(abs({number}) >= 1e-3 AND abs({number}) < 1e7, string({number}), NULL)"
    )
    decimal_str = (
        f"trim(TRAILING '0' FROM string(try_cast({number} AS decimal(38, 22))))"
    )
    exact_decimal_str = (
        f"if(try_cast({decimal_str} AS double) = {number}, {decimal_str}, NULL)"
    )
    return (
        f"coalesce({integer_str}, {double_str}, {exact_decimal_str}, string({number}))"
    )


def infer_type_sql(expr: str) -> str:
    """Build a SQL aggregate that infers a string column's type: bigint, double, boolean or string."""
    is_number = f"{expr} RLIKE r'{_NUMBER_PATTERN}'"
    # A failed cast incurs the cost of an exception, so only cast values that look like integers.
    is_integer = f"{expr} RLIKE r'{_INTEGER_PATTERN}'"
    is_long_integer = rf"{expr} RLIKE r'^-?\d{{16,}}$'"
    predicates = {
        "bigint": f"{is_integer} AND try_cast({expr} AS bigint) IS NOT NULL",
        "double": f"{is_number} AND NOT {is_long_integer}",
        "boolean": f"lower({expr}) IN ('true', 'false')",
    }
    cases = [
        f"WHEN count_if({expr} <> '' AND NOT ({predicate})) = 0 THEN '{dtype}'"
        for dtype, predicate in predicates.items()
    ]
    return f"CASE {' '.join(cases)} ELSE 'string' END"


def _lossless_cast_sql(expr: str, source_type: str, target_type: str) -> str:
    """Build SQL that casts `expr` to `target_type`, or gives null if it does not round-trip."""
    cast = f"try_cast({expr} AS {target_type})"
    round_trips = f"try_cast({cast} AS {source_type}) = {expr}"
    if "bigint" in (source_type, target_type) and {source_type, target_type} & {
        *FLOAT_TYPES
    }:
        # The largest bigint and 2^63 cast to each other, so they would pass the round-trip check.
        round_trips += f" AND double({expr}) < {2**63}D"
    return f"if({round_trips}, {cast}, NULL)"


def _parse_string_sql(expr: str, target_type: str) -> str:
    """Build SQL that parses a string, null on failure. Integers also accept 7.0, True and False."""
    if target_type == "date":
        return _lossless_cast_sql(
            f"try_cast({expr} AS timestamp_ntz)", "timestamp_ntz", target_type
        )
    if target_type not in INTEGER_TYPES:
        return f"try_cast({expr} AS {target_type})"
    candidates = (
        expr,
        rf"regexp_replace({expr}, r'\.0*$', '')",
        f"decode(lower({expr}), 'true', 1, 'false', 0)",
    )
    return f"coalesce({', '.join(f'try_cast({candidate} AS {target_type})' for candidate in candidates)})"


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
