"""Helpers for creating, unioning, aggregating and deduplicating DataFrames."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*null_cols).filter(F.lit(False))


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], *column_names: str
) -> DataFrame:
    """Create a small DataFrame of literals. Unlike ``createDataFrame``, this starts no Python workers."""
    structs = [
        F.struct(*[F.lit(v).alias(name) for v, name in zip(row, column_names)])
        for row in rows
    ]
    return spark.range(0, 1, numPartitions=1).select(F.inline(F.array(*structs)))


def collect_aggregates(df: DataFrame, /, **aggregates: Column) -> dict:
    """Eagerly compute global aggregates and return them as a dict keyed by name."""
    return (
        df.agg(*[expr.alias(name) for name, expr in aggregates.items()])
        .first()
        .asDict()
    )


def estimate_num_tasks(df: DataFrame, rows_per_task: int) -> int:
    """Return the minimum task count that uses every core and averages at most ``rows_per_task`` rows."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(num_cores, math.ceil(df.count() / rows_per_task))


def null_cells(df: DataFrame) -> Column:
    """Return an aggregate expression that counts null values across all columns of ``df``."""
    return F.count("*") * len(df.columns) - reduce(add, map(F.count, df.columns))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the greatest ``order_by`` values (nulls lowest).

    This uses an aggregate rather than a window, so partial aggregation reduces a key with many
    versions to one row per task before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *value_cols)).alias("latest")
    )
    return latest_df.select(*keys, "latest.*").select(*df.columns)
