"""Exact deduplication of a batch against immutable snapshots.

Texts are equal when they are identical after lower-casing A-Z. A snapshot is indexed once: its
distinct SHA-256 digests are hash-partitioned into buckets, each with a binary fuse filter. A batch
is first grouped by digest. Only the digests that pass a filter are joined to the snapshot's
digests, and each match is then verified byte for byte.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinilake.llm.arrays import flatten_binary
from clinilake.llm.corpus import (
    IDENTITY_COLUMNS,
    broadcast_if_few_rows,
    fetch_texts,
    identified,
    join_groups,
    keep_rows,
    hash_bucket,
    get_num_buckets,
    numbered,
    stage,
)
from clinilake.llm.fuse_filter import FuseFilter
from clinilake.llm.tasks import (
    Columns,
    map_batches,
    map_cogroups,
    map_groups,
    map_texts,
)
from clinilake.operators.frames import collect_aggregates, union_all
from clinilake.sources.scratch import new_staging_path, write_and_read

DIGESTS_PER_BUCKET = 1_000_000


@dataclass(frozen=True)
class Digests:
    """Source ``documents``, their per-row digests (``rows``) and one row per digest (``groups``)."""

    documents: DataFrame
    rows: DataFrame
    groups: DataFrame


@dataclass(frozen=True)
class Snapshot(Digests):
    """Digests of an immutable set of documents, with one fuse filter per bucket in ``filters``."""

    filters: DataFrame


def index_snapshot(documents: DataFrame, folder: str | None = None) -> Snapshot:
    """Write a digest index to a new ``folder``, or to a session-scoped staging path by default.

    Null text is indexed as an empty string, and texts are never truncated. Rows with null or
    duplicate ids are all indexed. Empty input produces an empty index, and other columns are
    ignored.
    """
    spark = documents.sparkSession
    folder = folder or new_staging_path(spark)
    numbered_df = _compute_digests(documents).withColumn(
        "row_no", F.monotonically_increasing_id()
    )
    rows = write_and_read(numbered_df, f"{folder}/rows")
    groups = write_and_read(_group_by_digest(rows), f"{folder}/groups")
    num_buckets = get_num_buckets(spark, groups.count(), DIGESTS_PER_BUCKET)
    bucketed_df = groups.select(
        hash_bucket(num_buckets, "digest").alias("bucket"), "digest"
    )
    filters = map_groups(
        bucketed_df,
        "bucket",
        _build_filter,
        "bucket long, seed int, segment int, cells binary",
    ).withColumn("buckets", F.lit(num_buckets))
    return Snapshot(
        documents, rows, groups, write_and_read(filters, f"{folder}/filters")
    )


def open_snapshot(documents: DataFrame, folder: str) -> Snapshot:
    """Load the index that ``index_snapshot`` wrote for these documents."""
    read_parquet = documents.sparkSession.read.parquet
    tables = (
        read_parquet(f"{folder}/{name}") for name in ("rows", "groups", "filters")
    )
    return Snapshot(documents, *tables)


def unseen_documents(batch: DataFrame, snapshots: Iterable[Snapshot]) -> DataFrame:
    """Return the rows of ``batch`` whose text is in no snapshot, keeping the largest id per text.

    Rows are returned unchanged, with all their columns. Null text equals an empty string, null ids
    rank lowest, and identical rows are returned once. An empty batch returns no rows. With no
    snapshots, or only empty ones, the batch is just deduplicated against itself.
    """
    batch_digests = _digest_batch(batch)
    unseen_df = batch_digests.groups
    for snapshot in snapshots:
        unseen_df = unseen_df.join(
            _find_digests_in_snapshot(batch_digests, snapshot), "digest", "left_anti"
        )
    kept_df = unseen_df.select("row_no", F.lit(True).alias("kept"))
    return keep_rows(
        batch,
        batch_digests.rows.join(kept_df, "row_no", "left").fillna({"kept": False}),
    )


def exact_duplicates(
    documents: DataFrame, snapshot: Snapshot | None = None
) -> DataFrame:
    """Label each row of ``documents`` and of the ``snapshot`` with its exact-duplicate group.

    Returns ``doc_id``, ``keep_id`` (the group's largest id), ``group_size``, ``kept``,
    ``text_sha256`` (of the lower-cased text) and ``text_hash``. If no snapshot is given, the upper
    half of the ids is indexed as the snapshot and the lower half is used as the batch.

    Null text equals an empty string, and null ids rank lowest. Duplicate rows are all counted, and
    exactly one row per group is ``kept`` even if several share its largest id. Empty input returns
    no rows, and other columns are ignored.
    """
    if snapshot is None:
        median_id = collect_aggregates(
            documents, id=F.percentile_approx("doc_id", 0.5, 100)
        )["id"]
        is_upper_half = F.coalesce(F.col("doc_id") > F.lit(median_id), F.lit(False))
        snapshot = index_snapshot(documents.filter(is_upper_half))
        documents = documents.filter(~is_upper_half)
    batch = _digest_batch(documents)

    def union_sides(table_name: str) -> DataFrame:
        sides = enumerate(getattr(side, table_name) for side in (batch, snapshot))
        return union_all(df.withColumn("side", F.lit(side)) for side, df in sides)

    row_key = F.struct("doc_id", "side", "row_no")
    matched_df = _find_digests_in_snapshot(batch, snapshot).withColumn(
        "known", F.lit(True)
    )
    merged_groups = stage(
        union_sides("groups")
        .join(matched_df, "digest", "left")
        .groupBy(
            "digest", F.when(F.col("known").isNull(), F.col("side")).alias("apart")
        )
        .agg(
            F.max(row_key).alias("keeper"),
            F.sum("group_size").alias("group_size"),
            F.collect_list("side").alias("sides"),
        )
        .select("digest", F.explode("sides").alias("side"), "keeper", "group_size")
    )
    return join_groups(union_sides("rows"), merged_groups, ["digest", "side"]).select(
        "doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (row_key == F.col("keeper")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "text_hash",
    )


def _compute_digests(documents: DataFrame) -> DataFrame:
    return map_texts(identified(documents), _hash_texts, "digest binary")


def _group_by_digest(rows: DataFrame) -> DataFrame:
    """Return the row count and representative row (largest id) for each digest."""
    representative = F.max(F.struct("doc_id", "text_hash", "row_no")).alias("best")
    groups = rows.groupBy("digest").agg(
        representative, F.count("*").alias("group_size")
    )
    return groups.select("digest", "best.*", "group_size")


def _digest_batch(documents: DataFrame) -> Digests:
    rows = numbered(_compute_digests(documents))
    return Digests(documents, rows, stage(_group_by_digest(rows)))


def _screen(groups: DataFrame, filters: DataFrame) -> DataFrame:
    """Return the groups that pass their bucket's filter, salting large batches by ``lane``."""
    num_buckets = collect_aggregates(filters, buckets=F.max("buckets"))["buckets"] or 1
    num_salts = max(1, math.ceil(groups.count() / (num_buckets * DIGESTS_PER_BUCKET)))
    salted_df = groups.select(
        hash_bucket(num_buckets, "digest").alias("bucket"),
        hash_bucket(num_salts, "row_no").cast("int").alias("lane"),
        "digest",
        *IDENTITY_COLUMNS,
    )
    replicated_filters = filters.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    schema = "digest binary, doc_id long, text_hash long"
    return map_cogroups(
        replicated_filters, salted_df, ["bucket", "lane"], _probe_filter, schema
    )


def _find_digests_in_snapshot(batch: Digests, snapshot: Snapshot) -> DataFrame:
    """Return the batch digests whose lower-cased text matches a snapshot text byte for byte."""
    candidates = stage(_screen(batch.groups, snapshot.filters))
    matches = snapshot.groups.join(
        broadcast_if_few_rows(candidates), "digest", "left_semi"
    )
    snapshot_texts = fetch_texts(
        snapshot.documents, stage(matches.select("digest", *IDENTITY_COLUMNS))
    )
    batch_texts = fetch_texts(batch.documents, candidates).select("digest", "text")
    pairs = batch_texts.join(
        snapshot_texts.select("digest", F.col("text").alias("stored")), "digest"
    )
    return map_batches(pairs, _compare_bytes, "digest binary")


def _hash_texts(texts: pa.Array) -> Columns:
    lowercased = (
        pc.ascii_lower(texts).cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    )
    return {"digest": [hashlib.sha256(text).digest() for text in lowercased]}


def _filter_keys(digests: pa.ChunkedArray) -> np.ndarray:
    """Return the first 64 bits of each digest as its fuse filter key."""
    return flatten_binary(digests, np.dtype("<u8"))[0][::4]


def _build_filter(bucket: pa.Table) -> Iterator[Columns]:
    fuse_filter = FuseFilter.build(_filter_keys(bucket["digest"]))
    yield {
        "cells": [fuse_filter.cells.tobytes()],
        "bucket": bucket["bucket"][0].as_py(),
        "seed": fuse_filter.seed,
        "segment": fuse_filter.segment,
    }


def _probe_filter(filters: pa.Table, groups: pa.Table) -> Iterator[Columns]:
    (row,) = filters.to_pylist()
    fuse_filter = FuseFilter(
        row["seed"], row["segment"], np.frombuffer(row["cells"], np.uint8)
    )
    for batch in groups.to_batches():
        candidates = batch.filter(
            fuse_filter.may_contain(_filter_keys(batch["digest"]))
        )
        yield dict(zip(candidates.column_names, candidates.columns))


def _compare_bytes(pairs: pa.RecordBatch) -> Iterator[Columns]:
    is_equal = pc.equal(pc.ascii_lower(pairs["text"]), pc.ascii_lower(pairs["stored"]))
    yield {"digest": pairs["digest"].filter(is_equal)}
