"""Join strategies for large dimensions and skewed fact tables."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinilake.operators.frames import estimate_num_tasks
from clinilake.operators.hot_keys import detect_hot_keys, null_safe_isin

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024
NUM_SALTS = 1024
EDGES_PER_TASK = 5_000_000


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for ``df``. It is based on file sizes and triggers no job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(
    df: DataFrame, max_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint if ``df`` fits in ``max_bytes``; larger inputs use a shuffle join."""
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df


def is_auto_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within the session's auto-broadcast join threshold."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def with_salt(facts: DataFrame, is_hot: Column, row_id: str) -> DataFrame:
    """Add ``_salt``, derived from ``row_id`` so that partitioning is stable across task retries."""
    return facts.withColumn(
        "_salt", F.when(is_hot, F.pmod(F.hash(row_id), F.lit(NUM_SALTS))).otherwise(0)
    )


def replicate_hot_rows(dim_df: DataFrame, is_hot: Column) -> DataFrame:
    """Add ``_salt``, replicating rows that match ``is_hot`` once per salt value."""
    max_salt = F.when(is_hot, NUM_SALTS - 1).otherwise(0)
    return dim_df.withColumn("_salt", F.explode(F.sequence(F.lit(0), max_salt)))


def salted_join(
    facts: DataFrame,
    dim_df: DataFrame,
    key: str,
    is_hot: Column,
    row_id: str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join, salting hot and null keys to spread their fact rows across tasks."""
    salted = with_salt(facts, is_hot | F.col(key).isNull(), row_id)
    return salted.join(replicate_hot_rows(dim_df, is_hot), [key, "_salt"], how).drop(
        "_salt"
    )


def streaming_salted_join(
    facts: DataFrame, dim_df: DataFrame, key: str, row_id: str
) -> DataFrame:
    """Run a salted inner join on a stream, whose hot keys are not known in advance.

    Every fact row is salted. Dimension rows are replicated the first time each (key, salt) pair
    appears, and the facts are joined to those replicas. A low-volume key therefore has one replica
    or none, and a key gains replicas in the same micro-batch in which it becomes hot.
    """
    salted = with_salt(facts, F.lit(True), row_id)
    replicas = salted.select(key, "_salt").distinct().join(dim_df, key)
    return salted.join(replicas, [key, "_salt"]).drop("_salt")


@contextmanager
def repeated_join(
    edges: DataFrame, key: str, row_id: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins staged ``edges`` to a DataFrame without reshuffling the edges.

    The edges are salted, partitioned and sorted once, then persisted to executor disk. Partitions
    lost with an executor are recomputed from the staged table.

    Aggregating the joined rows by the opposite endpoint shuffles one row per partition and endpoint
    in every iteration. Partitions are therefore few and large: small ones would shuffle nearly one
    row per edge.
    """
    if is_auto_broadcast(edges):
        yield lambda dim_df: edges.join(dim_df, key)
        return
    hot_values = detect_hot_keys(edges, key)
    is_hot = null_safe_isin(key, hot_values)
    # Spark would constant-fold a fixed salt in the partitioning, which would no longer match the join.
    on = [key, "_salt"] if hot_values else [key]
    partitioned = with_salt(edges, is_hot, row_id).repartition(
        estimate_num_tasks(edges, EDGES_PER_TASK), *on
    )
    cached_edges = partitioned.sortWithinPartitions(*on).persist(StorageLevel.DISK_ONLY)

    def join(dim_df: DataFrame) -> DataFrame:
        return cached_edges.join(replicate_hot_rows(dim_df, is_hot), on).drop("_salt")

    try:
        yield join
    finally:
        cached_edges.unpersist()


def skew_join(
    facts: DataFrame, summary: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join fact rows to an aggregate so that adaptive query execution (AQE) can split hot keys.

    Spark splits a skewed join only if both sides come directly from a shuffle. An aggregate is
    already partitioned by its key, so a plain join would send all rows of a hot key to one task.
    Joining on the bitwise complement of the first key, which must be an integer, matches the same
    rows but forces another shuffle of the aggregate.
    """
    first_key, *other_keys = [on] if isinstance(on, str) else on
    aliases = {key: f"_summary_{key}" for key in (first_key, *other_keys)}
    conditions = [F.bitwise_not(first_key) == F.bitwise_not(aliases[first_key])]
    conditions += [F.col(key) == F.col(aliases[key]) for key in other_keys]
    return facts.join(summary.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def cross_join_distinct(df: DataFrame, values_df: DataFrame, column: str) -> DataFrame:
    """Cross join ``df`` with the distinct values of ``values_df[column]``, including null.

    The values are collected into one array, so the column must have low cardinality (e.g. months).
    """
    distinct_values = values_df.agg(F.collect_set(F.struct(column)))
    return df.select("*", F.inline(distinct_values.scalar()))
