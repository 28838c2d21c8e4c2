"""Detect hot keys: skewed key values with too many rows for one task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_HOT_KEYS = 1000
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_HITS = 10


def detect_hot_keys(table: DataFrame, key: str) -> list:
    """Return the most frequent values of ``key`` in a random sample of ``table``.

    Hot keys only affect how rows are processed, never the result. An undetected key has at most
    about 1,000 rows, or less than 0.1% of the table.
    """
    counts_df = (
        table.select(key).dropna().sample(_SAMPLE_FRACTION, seed=0).groupBy(key).count()
    )
    return _collect_top_keys(
        counts_df.filter(F.col("count") >= _MIN_SAMPLE_HITS), key, "count"
    )


def is_hot_key(table: DataFrame, key: str) -> Column:
    return null_safe_isin(key, detect_hot_keys(table, key))


def is_top_key(counts_df: DataFrame, key: str, count_col: str) -> Column:
    """Return a predicate matching the top ``MAX_HOT_KEYS`` keys by ``count_col``."""
    return null_safe_isin(key, _collect_top_keys(counts_df, key, count_col))


def null_safe_isin(key: str, values: list) -> Column:
    """Like ``isin``, but evaluates to false instead of null for a null key."""
    return F.col(key).isNotNull() & F.col(key).isin(values) if values else F.lit(False)


def _collect_top_keys(counts_df: DataFrame, key: str, count_col: str) -> list:
    return [
        row[key]
        for row in counts_df.dropna(subset=key)
        .orderBy(F.desc(count_col))
        .take(MAX_HOT_KEYS)
    ]
