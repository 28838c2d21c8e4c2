"""Running totals, row numbers and exact percentiles over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinilake.functions.measures import group_total, cumulative_window, sum_columns


def integer_range_buckets(column: str) -> list[Column]:
    """Bucket 64-bit integers by their high bits, limiting each window partition to 2^24 values."""
    value = F.col(column).cast("bigint")
    return [F.shiftright(value, 40), F.shiftright(value, 16)]


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    slices: Sequence[Column],
) -> DataFrame:
    """Add per-key sums of ``value_col``: ``before`` over preceding rows and ``total`` over all rows.

    ``slices`` are range-bucketing expressions, monotonic in ``order_col``, from coarse to fine.
    Each window covers one slice and starts from an offset computed from the per-slice sums, so no
    task processes an entire key. The key, order and value columns must not be null, and
    ``order_col`` must be unique within a key.
    """
    slice_cols = {f"_slice_{depth}": expr for depth, expr in enumerate(slices)}
    return _compute_prefix_sums(
        df.withColumns(slice_cols), list(keys), [*slice_cols, order_col], value_col
    ).drop(*slice_cols)


def _compute_prefix_sums(
    df: DataFrame, keys: list[str], sort_cols: list[str], value_col: str
) -> DataFrame:
    *slice_cols, order_col = sort_cols
    partition_cols = keys + slice_cols
    local_sum = F.sum(value_col).over(
        cumulative_window(Window.partitionBy(*partition_cols).orderBy(order_col))
    ) - F.col(value_col)
    if not slice_cols:
        return df.withColumns(
            {"before": local_sum, "total": group_total(value_col, *keys)}
        )
    offsets = _compute_prefix_sums(
        df.groupBy(*partition_cols).agg(*sum_columns(value_col)),
        keys,
        slice_cols,
        value_col,
    )
    return df.join(offsets.drop(value_col), partition_cols).withColumn(
        "before", F.col("before") + local_sum
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], row_id: str, output_col: str
) -> DataFrame:
    """Add a gapless 1-based row number per key, ordered by a unique integer, without a global sort."""
    with_ones = df.withColumn("_one", F.lit(1))
    running_counts = with_running_total(
        with_ones, keys, row_id, "_one", integer_range_buckets(row_id)
    )
    return running_counts.select(*df.columns, (F.col("before") + 1).alias(output_col))


def day_percentiles(
    histogram: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Aggregate a histogram of ``days`` into its count, mean and 50th, 90th and 99th percentiles.

    Uses the nearest-rank method: percentile p is the value at rank ceil(p * n / 100). Each key has
    one row per distinct ``days`` value, so its window size is bounded by the calendar's date range.
    """
    cumulative = histogram.withColumns(
        {
            "reached": F.sum(count_col).over(
                cumulative_window(Window.partitionBy(*keys).orderBy("days"))
            ),
            "total": group_total(count_col, *keys),
        }
    )

    def percentile(p: int) -> Column:
        return F.min(
            F.when(F.col("reached") * 100 >= F.col("total") * p, F.col("days"))
        )

    return cumulative.groupBy(*keys).agg(
        *sum_columns(count_col),
        (F.sum(F.col("days") * F.col(count_col)) / F.sum(count_col)).alias("mean_days"),
        *[percentile(p).alias(f"p{p}_days") for p in (50, 90, 99)],
    )
