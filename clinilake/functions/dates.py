"""Date and timestamp expressions that are independent of the session time zone and ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

# HH:MM:SS followed by a whole-hour UTC offset of at most 15.
TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9][+-](?:0[0-9]|1[0-5])"


def date_or_null(year: Column, month: Column, day: Column) -> Column:
    """Build a Gregorian date, or return null if it is invalid or outside the years 1 to 9999."""
    zero = F.lit(0)
    midnight = F.try_make_timestamp_ntz(year, month, day, zero, zero, zero)
    return F.when(year.between(1, 9999), midnight.cast("date"))


def date_or_raise(date: Column, year: Column, month: Column, day: Column) -> Column:
    """Return ``date``, the parts' ``date_or_null``, raising if all are non-null but form no valid date."""
    has_all_parts = year.isNotNull() & month.isNotNull() & day.isNotNull()
    message = F.format_string(
        "impossible date in the calendar: %d-%d-%d", year, month, day
    )
    return F.when(has_all_parts & date.isNull(), F.raise_error(message)).otherwise(date)


def month_start_or_raise(year_col: str = "year", month_col: str = "month") -> Column:
    """Return the first day of the month, or null if either column is null. Raise if invalid."""
    parts = F.col(year_col), F.col(month_col), F.lit(1)
    return date_or_raise(date_or_null(*parts), *parts)


def month_start(date: Column | str) -> Column:
    return F.trunc(date, "month")


def year_and_month(date: Column | str) -> list[Column]:
    """Extract ``year`` and ``month`` columns from a date."""
    return [F.year(date).alias("year"), F.month(date).alias("month")]


def calendar_months_between(end: Column | str, start: Column | str) -> Column:
    """Count the calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def month_label(date: Column) -> Column:
    """Format a date as a monthly partition name, such as ``2024-03``, or ``undated`` if null."""
    return F.coalesce(F.substring(date.cast("string"), 1, 7), F.lit("undated"))


def is_valid_time(time_col: str) -> Column:
    return F.col(time_col).rlike(rf"\A{TIME_PATTERN}\z")


def epoch_seconds(date_col: str, time_col: str) -> Column:
    """Convert a date and a time to Unix epoch seconds. The time must satisfy ``is_valid_time``."""

    def parse_time_part(position: int, length: int = 2) -> Column:
        return F.substring(time_col, position, length).try_cast("bigint")

    utc_hours = parse_time_part(1) - parse_time_part(9, 3)
    seconds = (
        utc_hours * SECONDS_PER_HOUR + parse_time_part(4) * 60 + parse_time_part(7)
    )
    return F.unix_date(date_col).cast("bigint") * SECONDS_PER_DAY + seconds


def utc_timestamp(seconds: Column) -> Column:
    """Convert Unix epoch seconds to a ``TIMESTAMP_NTZ`` in UTC."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + seconds * F.expr(
        "INTERVAL 1 SECOND"
    )


def hour_start(timestamp_col: str) -> Column:
    """Truncate a ``TIMESTAMP_NTZ`` to the hour. ``date_trunc`` would apply the session time zone."""
    midnight = F.col(timestamp_col).cast("date").cast("timestamp_ntz")
    return midnight + F.hour(timestamp_col) * F.expr("INTERVAL 1 HOUR")
