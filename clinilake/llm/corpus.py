"""DataFrame helpers shared by the corpus operators.

Operators read only ``doc_id`` and ``text``, so other input columns cannot collide with theirs. Ids
may be null or duplicated, so rows are looked up by the identity key (``doc_id``, ``text_hash``),
and exact duplicates are distinguished by ``row_no``.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinilake.operators.bloom import BloomFilter
from clinilake.sources.scratch import materialize

IDENTITY_COLUMNS = ("doc_id", "text_hash")
_LOOKUP_COLUMNS = ("found_id", "found_hash")

# Narrow tables (a few numeric columns) are broadcast up to this row count and shuffled above it.
BROADCAST_ROWS = 500_000

# Groups above this size use a broadcast join, largest first, up to a fixed number of groups.
HOT_GROUP_ROWS = 200
MAX_HOT_GROUPS = 100_000

# A skewed key that would put more than this many rows in one task is salted across several tasks.
ROWS_PER_SALT = 50_000
MAX_SALTS = 4096

# Small row groups and no dictionary encoding limit reader and writer memory on large binary values.
WRITER_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 8 * 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce("text", F.lit("")).alias("text")


def select_texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long"), text_or_empty())


def identified(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``text`` for each document."""
    return select_texts(documents).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), "text"
    )


def in_fold(num_folds: int, fold: int = 1) -> Column:
    """Test if the CRC-32 of the ``doc_id`` string mod ``num_folds`` is ``fold``; false for null."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to the shared scratch directory and read them back."""
    return materialize(rows, WRITER_OPTIONS)


def numbered(rows: DataFrame) -> DataFrame:
    """Add a unique ``row_no`` and stage ``rows``, so task retries cannot change the numbering."""
    return stage(rows.withColumn("row_no", F.monotonically_increasing_id()))


def get_num_buckets(spark: SparkSession, work: int | None, per_lane: int) -> int:
    """Return enough buckets to bound the ``work`` per bucket and to keep the cluster busy."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, math.ceil((work or 0) / per_lane))


def hash_bucket(num_buckets: int | Column, *keys: str | Column) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets))


def broadcast_if_few_rows(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, staged table if it has at most ``BROADCAST_ROWS`` rows."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def join_groups(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``groups``, a staged table with one row and a ``group_size`` per key.

    Hot keys use a broadcast join, so their rows are never shuffled. Every other key has at most
    ``HOT_GROUP_ROWS`` rows, or at most 1 / ``MAX_HOT_GROUPS`` of all rows.
    """
    keys = list(keys)
    large_groups = groups.filter(F.col("group_size") > HOT_GROUP_ROWS)
    hot_groups = large_groups.orderBy(F.desc("group_size"), *keys).limit(MAX_HOT_GROUPS)
    cold_joined = rows.join(F.broadcast(hot_groups), keys, "left_anti").join(
        groups, keys, how
    )
    return cold_joined.unionByName(rows.join(F.broadcast(hot_groups), keys))


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    key_loads: DataFrame,
    salt_columns: Sequence[str],
) -> DataFrame:
    """Inner-join with a shuffle, salting each skewed key in proportion to its ``load``.

    ``key_loads`` has one row per key. ``salt_columns`` distinguish rows that share a key. An
    unsalted key has a load of at most ``ROWS_PER_SALT``, or 1 / ``MAX_HOT_GROUPS`` of the total.
    """
    required_salts = F.least(F.ceil(F.col("load") / ROWS_PER_SALT), F.lit(MAX_SALTS))
    skewed_keys = key_loads.select(key, required_salts.alias("salts")).filter(
        F.col("salts") > 1
    )
    hot_keys = F.broadcast(
        stage(skewed_keys.orderBy(F.desc("salts"), key).limit(MAX_HOT_GROUPS))
    )
    num_salts = F.coalesce("salts", F.lit(1))
    salted = rows.join(hot_keys, key, "left").withColumn(
        "salt", hash_bucket(num_salts, *salt_columns)
    )
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    replicated = lookup.join(hot_keys, key, "left").withColumn("salt", all_salts)
    return (
        salted.drop("salts")
        .join(replicated.drop("salts").hint("merge"), [key, "salt"])
        .drop("salt")
    )


class _IdentityFilter:
    """Matches rows on ``found_id`` and ``found_hash`` against a staged table of identity keys.

    A small table is broadcast. For a large one, only a Bloom filter is broadcast, and only rows
    that pass it are shuffled for the join. In both cases, almost no unmatched text is shuffled.
    """

    def __init__(self, identities: DataFrame):
        count = identities.count()
        is_small = count <= BROADCAST_ROWS
        self._identities = F.broadcast(identities) if is_small else identities
        self._screen = (
            None
            if is_small
            else BloomFilter(identities.select(*IDENTITY_COLUMNS), count)
        )
        self._is_found = F.expr("doc_id <=> found_id AND text_hash = found_hash")

    def join(self, rows: DataFrame, how: str) -> DataFrame:
        candidates = (
            self._screen.passing(rows, *_LOOKUP_COLUMNS) if self._screen else rows
        )
        return candidates.join(self._identities, self._is_found, how)

    def others(self, rows: DataFrame) -> DataFrame:
        unmatched = self.join(rows, "left_anti")
        return (
            unmatched.union(self._screen.failing(rows, *_LOOKUP_COLUMNS))
            if self._screen
            else unmatched
        )


def fetch_texts(documents: DataFrame, identities: DataFrame) -> DataFrame:
    """Add ``text`` to a staged table with one row per identity key."""
    matched = _IdentityFilter(identities).join(
        identified(documents).toDF(*_LOOKUP_COLUMNS, "text"), "inner"
    )
    return matched.select(*identities.columns, "text").dropDuplicates(
        list(IDENTITY_COLUMNS)
    )


def keep_rows(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows of ``documents`` that an operator marked as ``kept``, with all columns.

    ``decisions`` has ``doc_id``, ``text_hash`` and ``kept`` for every row. Among rows with the same
    id and text, an operator keeps all, none or one; in the last case an arbitrary one is returned.
    """
    keys_with_drops = stage(
        decisions.groupBy(F.col("doc_id").cast("long"), "text_hash")
        .agg(F.bool_and("kept").alias("all_stay"), F.bool_or("kept").alias("one_stays"))
        .filter(~F.col("all_stay"))
        .drop("all_stay")
    )
    rows = documents.select(
        F.struct("*").alias("row"),
        F.col("doc_id").cast("long").alias("found_id"),
        F.xxhash64(text_or_empty()).alias("found_hash"),
    )
    retained = _IdentityFilter(keys_with_drops).others(rows)
    dedup_keys = keys_with_drops.filter("one_stays")
    if not dedup_keys.isEmpty():
        retained = retained.union(
            _IdentityFilter(dedup_keys)
            .join(rows, "left_semi")
            .dropDuplicates(list(_LOOKUP_COLUMNS))
        )
    return retained.select("row.*")
