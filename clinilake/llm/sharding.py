"""Pack documents into shards by best-fit decreasing, keeping groups of documents together.

Spark sums each group's bytes and counts the groups of each size. Bin packing that histogram gives
every shard a quota of groups per size. Spark then ranks the groups of each size and assigns them to
shards by quota. This yields one global packing at any scale, and only sizes are shuffled.

Only the histogram is processed in a single task. A corpus of n bytes has at most sqrt(2n) distinct
sizes, and real corpora have far fewer.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinilake.llm.best_fit import BinContents, Histogram, pack, pack_evenly
from clinilake.llm.corpus import (
    join_groups,
    get_num_buckets,
    numbered,
    stage,
    text_or_empty,
)
from clinilake.llm.tasks import Columns, map_groups
from clinilake.operators.frames import collect_aggregates
from clinilake.operators.ranking import with_running_total

# Size of the length prefix stored before each document's UTF-8 text.
HEADER_BYTES = 8

# Approximate maximum number of rows that a task sorts for one shard or one size. It does not affect
# shard assignment.
ROWS_PER_SLICE = 100_000


def assign_shards(
    documents: DataFrame,
    *,
    shard_bytes: int | None = None,
    shards: int | None = None,
    group: Column | None = None,
) -> DataFrame:
    """Assign every row to a shard. Specify exactly one of ``shard_bytes`` and ``shards``.

    Rows with the same ``group`` (the text by default) share a shard. With ``shard_bytes``, the
    packing uses as few shards of that capacity as it can, and an oversized group gets its own.
    With ``shards``, it uses the smallest capacity at which that many shards suffice and then
    rebalances them, so that no shard exceeds the smallest by more than its own smallest group.

    Returns one row per input row: ``doc_id``, ``group_key``, ``size``, ``text_crc32``, ``shard``
    and ``slot``. Shards, and the slots within each, are numbered consecutively from 0. Slots are
    ordered by hash, so each shard is already shuffled for training.

    Null text is treated as empty. Rows with null or duplicate ids each get a slot, and ties in size
    are broken by a hash of the group. A shard is empty only if there are fewer groups than shards.
    Empty input returns no rows, and other columns are ignored.
    """
    if (shard_bytes is None) == (shards is None) or (shard_bytes or shards or 0) < 1:
        raise ValueError(
            "give either a positive shard_bytes or a positive number of shards"
        )
    packer = (
        partial(pack_evenly, bins=shards)
        if shards
        else partial(pack, capacity=shard_bytes)
    )
    rows = numbered(
        documents.select(
            F.col("doc_id").cast("long"),
            _group_key(group).alias("group_key"),
            (F.octet_length(text_or_empty()).cast("long") + HEADER_BYTES).alias("size"),
            F.crc32(text_or_empty()).alias("text_crc32"),
        )
    )
    aggregates = F.sum("size").alias("bytes"), F.count("*").alias("group_size")
    groups = _assign_shards(stage(rows.groupBy("group_key").agg(*aggregates)), packer)
    # Salt only very large groups, where even identical rows must be spread across slices.
    salt = F.when(F.col("group_size") > ROWS_PER_SLICE, F.col("row_no"))
    sort_hash = F.xxhash64("doc_id", "group_key", salt)
    assigned_df = stage(
        join_groups(rows, groups, ["group_key"]).withColumn("turn", sort_hash)
    )
    ranked_df = _with_rank(assigned_df, "shard", "row_no").withColumnRenamed(
        "rank", "slot"
    )
    return ranked_df.select(
        "doc_id", "group_key", "size", "text_crc32", "shard", "slot"
    )


def write_shards(
    documents: DataFrame, placement: DataFrame, folder: str, group: Column | None = None
) -> None:
    """Write each shard of ``placement`` as Parquet under ``folder/shard=<n>``, in shuffled order.

    ``group`` must match the one used to compute the placement. An existing ``shard`` column in the
    documents is replaced. The folder must not exist.

    Rows are written unchanged, so null ids, null texts and duplicate rows are preserved. Rows whose
    group is missing from the placement are dropped. Empty input produces a folder with no shards.
    """
    group_shards = stage(
        placement.groupBy("group_key").agg(
            F.min("shard").alias("shard"), F.count("*").alias("group_size")
        )
    )
    rows = documents.select(
        _group_key(group).alias("group_key"),
        F.xxhash64("doc_id", "text").alias("turn"),
        F.struct(*documents.drop("shard").columns).alias("row"),
    )
    sorted_df = join_groups(rows, group_shards, ["group_key"]).orderBy("shard", "turn")
    sorted_df.select("row.*", "shard").write.partitionBy("shard").parquet(folder)


def _group_key(group: Column | None) -> Column:
    value = (
        text_or_empty()
        if group is None
        else F.coalesce(group.cast("string"), F.lit(""))
    )
    return F.unhex(F.sha2(value, 256))


def _assign_shards(
    groups: DataFrame, packer: Callable[[Histogram], Sequence[BinContents]]
) -> DataFrame:
    """Assign each group to a shard, returning ``group_key``, ``group_size`` and ``shard``."""
    histogram = groups.groupBy("bytes").count().withColumn("corpus", F.lit(0))
    schema = "bytes long, first long, last long, shard int"
    quotas = stage(
        map_groups(histogram, "corpus", partial(_compute_shard_quotas, packer), schema)
    )
    num_tasks = get_num_buckets(
        groups.sparkSession, groups.count(), 10 * ROWS_PER_SLICE
    )
    rank_to_shard = quotas.repartition(num_tasks, "bytes", "first").select(
        "bytes", F.explode(F.sequence("first", "last")).alias("rank"), "shard"
    )
    ranked_df = _with_rank(
        groups.withColumn("turn", F.xxhash64("group_key")), "bytes", "group_key"
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it would broadcast.
    assigned_df = ranked_df.join(rank_to_shard.hint("merge"), ["bytes", "rank"])
    return stage(assigned_df.select("group_key", "group_size", "shard"))


def _compute_shard_quotas(packer: Callable, histogram: pa.Table) -> Iterator[Columns]:
    """Yield each shard's rank ranges per group size, with at most ``ROWS_PER_SLICE`` ranks each."""
    size_counts = zip(histogram["bytes"].to_pylist(), histogram["count"].to_pylist())
    next_rank: Counter[int] = Counter()
    for shard, contents in enumerate(
        filter(None, packer(sorted(size_counts, reverse=True)))
    ):
        ranges = [
            (size, first, min(first + ROWS_PER_SLICE, next_rank[size] + count) - 1)
            for size, count in contents.items()
            for first in range(next_rank[size], next_rank[size] + count, ROWS_PER_SLICE)
        ]
        next_rank.update(contents)
        yield dict(zip(("bytes", "first", "last"), np.transpose(ranges))) | {
            "shard": shard
        }


def _with_rank(rows: DataFrame, key: str, tiebreaker: str) -> DataFrame:
    """Add a zero-based ``rank`` within each key, ordered by the hash column ``turn``.

    Each key is split into slices by the hash's leading bits, so that no task sorts an entire key.
    """
    max_rows = collect_aggregates(rows.groupBy(key).count(), rows=F.max("count"))[
        "rows"
    ]
    slice_bits = get_num_buckets(
        rows.sparkSession, max_rows, ROWS_PER_SLICE
    ).bit_length()
    sliced_df = rows.withColumn("slice", F.shiftright("turn", 64 - slice_bits))
    counts = stage(sliced_df.groupBy(key, "slice").count())
    offsets = with_running_total(
        counts, [key], "slice", "count", [F.shiftright("slice", 12)]
    )
    slice_window = Window.partitionBy(key, "slice").orderBy("turn", tiebreaker)
    rank = F.col("before") + F.row_number().over(slice_window) - 1
    return sliced_df.join(offsets, [key, "slice"]).select(
        *rows.columns, rank.alias("rank")
    )
