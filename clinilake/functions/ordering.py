"""Sort keys that treat null as the largest value. By default, Spark treats it as the smallest."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def asc_nulls_last(*col_names: str) -> list[Column]:
    return [F.asc_nulls_last(name) for name in col_names]


def desc_with_tie_breaks(measure: str, *tie_break_cols: str) -> list[Column]:
    """Return sort keys for ``measure`` descending, then ``tie_break_cols`` ascending."""
    return [F.desc_nulls_first(measure), *asc_nulls_last(*tie_break_cols)]
