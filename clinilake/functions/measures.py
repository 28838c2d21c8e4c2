"""Expressions for sums, exactly rounded ratios and binning."""

from collections.abc import Mapping

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from clinilake.functions.ordering import asc_nulls_last


def sum_columns(*col_names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in col_names]


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def rounded_ratio(numerator: Column, denominator: Column, digits: int = 2) -> Column:
    """Divide two integers, rounding half away from zero. Return null if the denominator is zero.

    Rounding uses integer arithmetic. Doubles round some ties incorrectly (23/160 is 14.375%, which
    becomes 14.37), and decimal division rounds twice once the denominator exceeds 10^11.
    """
    scale = 10**digits
    dividend = numerator.cast("decimal(24,0)")
    divisor = denominator.cast("decimal(24,0)")
    scaled_quotient = F.call_function(
        "div", F.abs(dividend) * (2 * scale) + F.abs(divisor), F.abs(divisor) * 2
    )
    sign = F.when((dividend < 0) == (divisor < 0), 1).otherwise(-1)
    return F.when(divisor != 0, sign * scaled_quotient / scale)


def percentage(part: Column, total: Column, digits: int = 2) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded with ``rounded_ratio``."""
    return rounded_ratio(part.cast("decimal(20,0)") * 100, total, digits)


def group_total(measure: str, *partition_cols: str) -> Column:
    """Sum ``measure`` over a window partitioned by ``partition_cols``, or over all rows if omitted.

    Each window partition runs in a single task, so use this on aggregated rows, never a fact table.
    """
    return F.sum(measure).over(Window.partitionBy(*partition_cols))


def percent_of_total(measure: str, *partition_cols: str, digits: int = 2) -> Column:
    """Return each row's rounded percentage of its ``group_total``."""
    return percentage(F.col(measure), group_total(measure, *partition_cols), digits)


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Frame an ordered window from the start of the partition through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def year_to_date_window(partition_col: str) -> WindowSpec:
    """Return a cumulative window partitioned by ``partition_col`` and year, ordered by month."""
    return cumulative_window(
        Window.partitionBy(partition_col, "year").orderBy(asc_nulls_last("month"))
    )


def assign_band(
    value: Column, upper_bounds: Mapping[str, int], otherwise: str
) -> Column:
    """Return the first label whose bound is at least ``value``. Nulls fall through to ``otherwise``."""
    (first_label, first_bound), *other_bands = upper_bounds.items()
    case_expr = F.when(value <= first_bound, first_label)
    for label, bound in other_bands:
        case_expr = case_expr.when(value <= bound, label)
    return case_expr.otherwise(otherwise)
