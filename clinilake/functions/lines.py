"""Validate and parse the ``raw_line`` of an intake message.

A line matches its table's schema if splitting on ``|`` yields exactly one field per column, each
empty (null) or valid for its type. Fields are not trimmed or unquoted. Validation uses one regular
expression per table, including numeric ranges, so a line is only split once it is known to match.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinilake.functions.dates import TIME_PATTERN
from clinilake.schema import SPARK_TYPES, TABLES, TableSpec

_SEPARATOR_PATTERN = r"\|"


def _unsigned_integer_pattern(max_value: int) -> str:
    """Build a regex for the integers from 0 to ``max_value``, allowing leading zeros."""
    digits = str(max_value)
    shorter_pattern = f"[0-9]{{1,{len(digits) - 1}}}"
    same_length_patterns = [
        f"{digits[:position]}[0-{int(digit) - 1}][0-9]{{{len(digits) - position - 1}}}"
        for position, digit in enumerate(digits)
        if digit != "0"
    ]
    return f"0*(?:{'|'.join([shorter_pattern, *same_length_patterns, digits])})"


def _signed_integer_pattern(bits: int) -> str:
    limit = 2 ** (bits - 1)
    return rf"\+?{_unsigned_integer_pattern(limit - 1)}|-{_unsigned_integer_pattern(limit)}"


_VALUE_PATTERNS = {
    "bigint": _signed_integer_pattern(64),
    "int": _signed_integer_pattern(32),
    "boolean": "(?i:true|false|t|f)",
    "time": TIME_PATTERN,
    "string": "[^|]+",
}


def is_valid(value: Column, type_name: str) -> Column:
    """Check whether a string value is valid for the given column type."""
    return (
        F.lit(True)
        if type_name == "string"
        else value.rlike(rf"\A(?:{_VALUE_PATTERNS[type_name]})\z")
    )


def _field_patterns(spec: TableSpec) -> list[str]:
    # Atomic groups prevent backtracking into earlier fields when a field is invalid.
    return [
        f"(?>(?:{_VALUE_PATTERNS[type_name]})?(?![^|]))"
        for type_name in spec.columns.values()
    ]


def _count_separators(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit("|")))


def by_target_table(
    build_expr: Callable[[TableSpec], Column], tables: Iterable[str] = TABLES
) -> Column:
    """Evaluate ``build_expr`` for each message's target table, or null if it is not in ``tables``."""
    first_table, *other_tables = tables
    case_expr = F.when(
        F.col("target_table") == first_table, build_expr(TABLES[first_table])
    )
    for name in other_tables:
        case_expr = case_expr.when(
            F.col("target_table") == name, build_expr(TABLES[name])
        )
    return case_expr


def fits(spec: TableSpec) -> Column:
    return F.col("raw_line").rlike(
        rf"\A{_SEPARATOR_PATTERN.join(_field_patterns(spec))}\z"
    )


def matches_target_schema() -> Column:
    """Check whether the line matches its target table's schema. The result is never null."""
    return F.coalesce(by_target_table(fits), F.lit(False))


def split_fields() -> Column:
    return F.split("raw_line", _SEPARATOR_PATTERN)


def _cast_field(text: Column, type_name: str) -> Column:
    return F.when(text != "", text.try_cast(SPARK_TYPES[type_name].simpleString()))


def typed_field(spec: TableSpec, parts: Column, column: str) -> Column:
    """Extract and cast one column from a valid line that has been split into ``parts``."""
    return _cast_field(
        F.get(parts, list(spec.columns).index(column)), spec.columns[column]
    )


def typed_columns(spec: TableSpec) -> list[Column]:
    """Parse a valid line into columns with the schema's names and types."""
    parts = split_fields()
    return [typed_field(spec, parts, column).alias(column) for column in spec.columns]


def supplied_key() -> Column:
    """Parse the key from a valid line's first field. Null means the warehouse generates the key."""
    return _cast_field(F.substring_index("raw_line", "|", 1), "bigint")


def schema_mismatch_reason() -> Column:
    """Return the rejection reason for a line that has already failed schema validation."""
    expected_separators = by_target_table(lambda spec: F.lit(len(spec.columns) - 1))
    return (
        F.when(expected_separators.isNull(), "unknown_table")
        .when(F.col("raw_line").isNull(), "null_line")
        .when(
            _count_separators(F.col("raw_line")) != expected_separators, "field_count"
        )
        .otherwise("bad_value")
    )


def first_bad_column(spec: TableSpec) -> Column:
    """Return the name of the first invalid column in a rejected line with the correct field count."""
    valid_prefix_pattern = ""
    for pattern in reversed(_field_patterns(spec)[:-1]):
        valid_prefix_pattern = (
            f"(?:{pattern}{_SEPARATOR_PATTERN}{valid_prefix_pattern})?"
        )
    valid_field_count = _count_separators(
        F.regexp_extract("raw_line", rf"\A{valid_prefix_pattern}", 0)
    )
    return F.get(F.lit(list(spec.columns)), valid_field_count)
