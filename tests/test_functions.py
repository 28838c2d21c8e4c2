import datetime
import re
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clinilake.functions import dates, lines
from clinilake.functions.measures import percentage
from clinilake.plans.messages import malformed_messages
from clinilake.schema import TABLES, TableSpec
from tests.support.comparing import to_tuples

BIGINTS = st.integers(-(2**63), 2**63 - 1)


def make_df(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def exact_percentage(numerator: int, denominator: int) -> float | None:
    if denominator == 0:
        return None
    basis_points = Fraction(10_000 * numerator, denominator)
    rounded = int(abs(basis_points) + Fraction(1, 2))
    return (rounded if basis_points >= 0 else -rounded) / 100


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(-(10**11), 10**11), BIGINTS), min_size=50, max_size=50
    )
)
@example([(23, 160), (-23, 160), (23, -160), (1, 0), (0, -5), (2**63 - 1, -(2**63))])
@example([(10**14, 2 * 10**18), (10**14 - 1, 2 * 10**18)])
def test_percentage_is_exact_and_rounds_half_away_from_zero(spark, pairs):
    numerators, denominators = zip(*pairs)
    result = make_df(spark, a=numerators, b=denominators).select(
        percentage(F.col("a"), F.col("b"))
    )
    assert to_tuples(result) == [(exact_percentage(*pair),) for pair in pairs]


def test_date_or_null_matches_python_date(spark):
    def expected_date(year, month, day):
        try:
            return datetime.date(year, month, day)
        except (TypeError, ValueError):
            return None

    cases = [
        (year, month, day)
        for year in (
            None,
            -1,
            0,
            1,
            1582,
            1900,
            2000,
            2023,
            2024,
            9999,
            10_000,
            2**31 - 1,
        )
        for month in (None, 0, 2, 10, 12, 13)
        for day in (None, 0, 10, 29, 31, 32)
    ]
    date_parts_df = make_df(spark, **dict(zip("ymd", zip(*cases))))
    result = date_parts_df.select(
        dates.date_or_null(F.col("y"), F.col("m"), F.col("d"))
    )
    assert to_tuples(result) == [(expected_date(*case),) for case in cases]


def test_timestamps_ignore_session_time_zone_and_dst(spark):
    days = [datetime.date(2024, 3, 10)] * 3 + [datetime.date(1969, 12, 31)]
    times = ["02:30:05+00", "23:30:00-03", "00:00:00+15", "10:59:59-00"]
    input_df = make_df(spark, day=days, time=times)
    utc_df = input_df.select(
        dates.utc_timestamp(dates.epoch_seconds("day", "time")).alias("at")
    )
    assert [
        tuple(map(str, row))
        for row in to_tuples(utc_df.select("at", dates.hour_start("at")))
    ] == [
        ("2024-03-10 02:30:05", "2024-03-10 02:00:00"),
        ("2024-03-11 02:30:00", "2024-03-11 02:00:00"),
        ("2024-03-09 09:00:00", "2024-03-09 09:00:00"),
        ("1969-12-31 10:59:59", "1969-12-31 10:00:00"),
    ]


@pytest.mark.parametrize("kind, bits", [("int", 32), ("bigint", 64)])
def test_integer_validation_accepts_only_ascii_integers_in_range(spark, kind, bits):
    limit = 2 ** (bits - 1)
    boundary_values = [
        limit + step * 10**power for power in range(20) for step in (-2, -1, 0, 1)
    ]
    raw_values = [
        f"{sign}{n:0{width}}"
        for n in boundary_values
        for sign in ("", "+", "-")
        for width in (1, 45)
    ]
    # Synthetic malformed numbers.
    raw_values += ["+", "-", "1 ", " 1", "1\n", "1.0", "1e3", "0x1", "1_0", "٣", "１"]
    raw_values += ["0", "-0"]

    def parse_int(text):
        is_valid = re.fullmatch("[+-]?[0-9]+", text) and -limit <= int(text) < limit
        return int(text) if is_valid else None

    spec = TableSpec("numbers", {"n": kind})
    valid_df = make_df(spark, raw_line=raw_values).filter(lines.fits(spec))
    result = valid_df.select("raw_line", *lines.typed_columns(spec))
    assert to_tuples(result) == [
        (text, parse_int(text)) for text in raw_values if parse_int(text) is not None
    ]


def test_malformed_messages_report_first_error_and_leftmost_invalid_column(spark):
    # Synthetic malformed lines.
    cases = [
        (None, None, "unknown_table", None),
        ("Payment", "1|2|3|4", "unknown_table", None),
        ("payment", None, "null_line", None),
        ("payment", "", "field_count", None),
        ("payment", "x|2|3|4|", "field_count", None),
        ("payment", "x|y|3|4", "bad_value", "payment_id"),
        ("payment", "|2|3 |z", "bad_value", "date_id"),
        ("payment", "|||2147483648", "bad_value", "amount"),
        ("patient", "1||a\nb|||fal\u017fe", "bad_value", "has_coverage"),
        (
            "appointment",
            "1|||||||||x|09:00:00-03|09:00:00-16",
            "bad_value",
            "attended_time",
        ),
        (
            "appointment",
            ("0" * 5000 + "|") * 9 + "x|never|",
            "bad_value",
            "scheduled_time",
        ),
    ]
    tables, raw_lines, _, _ = zip(*cases)
    intake_df = make_df(
        spark, message_id=range(len(cases)), target_table=tables, raw_line=raw_lines
    )
    result = malformed_messages(intake_df).orderBy("message_id")
    assert (
        to_tuples(result.select("target_table", "raw_line", "reason", "column_name"))
        == cases
    )


def test_valid_line_preserves_strings_and_parses_empty_fields_as_null(spark):
    long_name = ' "a"\n' * 50_000
    intake_df = make_df(spark, raw_line=[f"+007||{long_name}| ||TRUE", "|||||f"])
    patient_spec = TABLES["patient"]
    result = intake_df.filter(lines.fits(patient_spec)).select(
        lines.typed_columns(patient_spec)
    )
    assert to_tuples(result) == [
        (7, None, long_name, " ", None, True),
        (*[None] * 5, False),
    ]
