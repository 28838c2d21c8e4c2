"""Skew-tolerant lag, row numbering and run detection over each key's ordered rows.

Regular keys use a single window. Hot keys are split into contiguous slices that are processed
independently. Only a slice's boundary rows can depend on adjacent slices, so only those rows are
passed to the next coarser level, and finally to a window over the whole key.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinilake.functions.measures import cumulative_window
from clinilake.operators.frames import union_all
from clinilake.operators.ranking import with_running_total

_ID_BLOCK_BITS = 16


@dataclass(frozen=True)
class Timeline:
    """Partitioning and ordering specification for per-key sequences.

    ``order`` must be unique within a key. ``slices`` are expressions over the order columns, from
    coarse to fine, that split a key into contiguous ranges. ``hot`` selects the keys to slice.
    """

    keys: Sequence[str]
    order: Sequence[str]
    slices: Sequence[Column]
    hot: Column

    @classmethod
    def by_day(
        cls, keys: Sequence[str], date_col: str, row_id: str, hot: Column
    ) -> "Timeline":
        """Order by date, then id. Slice by day, then by id range to handle high-volume days."""
        return cls(
            keys,
            (date_col, row_id),
            (F.col(date_col), F.shiftright(row_id, _ID_BLOCK_BITS)),
            hot,
        )

    @classmethod
    def by_instant(
        cls, keys: Sequence[str], timestamp_col: str, hot: Column
    ) -> "Timeline":
        """Order by timestamp, nulls first. Slice by day, then by minute."""
        minute_of_day = F.hour(timestamp_col) * 60 + F.minute(timestamp_col)
        return cls(
            keys,
            (timestamp_col,),
            (F.col(timestamp_col).cast("date"), minute_of_day),
            hot,
        )


def _apply_hierarchically(
    df: DataFrame,
    timeline: Timeline,
    transform: Callable[[DataFrame, list[str]], DataFrame],
) -> DataFrame:
    """Apply ``transform`` from fine to coarse partitions; it flags boundary rows in ``_at_edge``."""
    keys = list(timeline.keys)
    slice_cols = {f"_slice_{depth}": expr for depth, expr in enumerate(timeline.slices)}
    results = [transform(df.filter(~timeline.hot), keys)]
    pending = df.filter(timeline.hot).withColumns(slice_cols)
    for depth in range(len(slice_cols), 0, -1):
        transformed = transform(pending, keys + list(slice_cols)[:depth])
        results.append(transformed.filter(~F.col("_at_edge")))
        pending = transformed.filter("_at_edge")
    results.append(transform(pending, keys))
    return union_all(result.drop("_at_edge", *slice_cols) for result in results)


def with_previous(df: DataFrame, timeline: Timeline, *lag_cols: str) -> DataFrame:
    """Add ``previous``: the order columns and ``lag_cols`` of the key's preceding row, or null."""
    current_row = F.struct(*timeline.order, *lag_cols)

    def fill_previous(pending: DataFrame, partition_cols: list[str]) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*timeline.order)
        previous_row = F.lag(current_row).over(window)
        is_last = F.lead(F.lit(True)).over(window).isNull()
        return pending.withColumns(
            {
                "previous": F.coalesce("previous", previous_row),
                "_at_edge": previous_row.isNull() | is_last,
            }
        )

    initialized = df.withColumn("previous", F.when(F.lit(False), current_row))
    return _apply_hierarchically(initialized, timeline, fill_previous)


def with_position(df: DataFrame, timeline: Timeline, output_col: str) -> DataFrame:
    """Add a 1-based row number within each key."""
    window = Window.partitionBy(*timeline.keys).orderBy(*timeline.order)
    regular_df = df.filter(~timeline.hot).withColumn(
        output_col, F.row_number().over(window)
    )
    hot = df.filter(timeline.hot).withColumns(
        {"_order": F.struct(*timeline.order), "_one": F.lit(1)}
    )
    # Wrap each slice in a struct so that the join to its offset is null-safe.
    slices = [F.struct(expr) for expr in timeline.slices]
    running_counts = with_running_total(hot, timeline.keys, "_order", "_one", slices)
    return regular_df.unionByName(
        running_counts.select(*df.columns, (F.col("before") + 1).alias(output_col))
    )


def find_consecutive_runs(
    df: DataFrame, timeline: Timeline, value_col: str
) -> DataFrame:
    """Return one row per run of consecutive rows with the same ``value_col`` (null-safe).

    The result has the keys, ``value_col``, ``first`` and ``last`` (the order columns at each end of
    the run), ``length``, and ``followed``, which is false only for a key's final run.
    """

    def merge_runs(pending: DataFrame, partition_cols: list[str]) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy("first")
        # A run marked as followed cannot be extended, even if its successor was already finalized.
        continues_run = ~F.lag("followed", 1, True).over(window) & F.col(
            value_col
        ).eqNullSafe(F.lag(value_col).over(window))
        flagged = pending.withColumns(
            {
                "_starts": (~continues_run).cast("int"),
                "_has_next": F.lead(F.lit(True), 1, False).over(window),
            }
        )
        return (
            flagged.withColumn("_run", F.sum("_starts").over(cumulative_window(window)))
            .groupBy(*partition_cols, "_run", value_col)
            .agg(
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                F.sum("length").alias("length"),
                F.bool_and(F.col("followed") | F.col("_has_next")).alias("followed"),
            )
            .withColumn("_at_edge", (F.col("_run") == 1) | ~F.col("followed"))
            .drop("_run")
        )

    sort_key = F.struct(*timeline.order)
    single_row_runs = df.withColumns(
        {
            "first": sort_key,
            "last": sort_key,
            "length": F.lit(1),
            "followed": F.lit(False),
        }
    )
    return _apply_hierarchically(single_row_runs, timeline, merge_runs)
