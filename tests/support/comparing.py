"""Compare query results with expected rows or with their SQL definition."""

import math
from collections.abc import Callable, Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from clinilake.sql import build_sql
from tests.support.building import INPUT_TABLES


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def to_tuples(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return [
        _normalize_value(row)
        for row in (result.to_pylist() if isinstance(result, pa.Table) else result)
    ]


def run_sql(source_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.read_parquet(f"{source_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def _strict_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def _sort_key(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match, including duplicates, in any order and with a small float tolerance."""
    actual, expected = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_strict_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _timestamps_as_text(table: pa.Table) -> pa.Table:
    """Cast timestamps to strings: a UTC offset can shift one to year 0, which ``datetime`` rejects."""
    types = [
        pa.string() if pa.types.is_timestamp(data_type) else data_type
        for data_type in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def assert_matches_sql(
    result: DataFrame | pa.Table, query: Callable, source_dir: str
) -> None:
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(source_dir, build_sql(query))
    assert actual.column_names == expected.column_names
    assert_same_rows(_timestamps_as_text(actual), _timestamps_as_text(expected))
