"""Exact prefix filtering for large groups of similar sets, such as pages sharing a long header.

Each set's shingles are sorted by ascending frequency. Two sets that meet the similarity threshold
overlap enough that their first shared shingle falls in the prefix of both. Each prefix shingle is
therefore a bucket key, and only sets in the same bucket can match. Unique shingles sort first and
fill most prefixes, so pages with distinct content of their own share no bucket.

A set's overlap with another cannot exceed the number of shingles remaining from the first shared
position. This gives an upper bound on the size of its matches in that bucket, stored as ``reach``.

Shingle counts are pre-aggregated per block by ``Census``, so a common header costs one entry per
block and only the shared shingles of each prefix are materialized as rows.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinilake.llm.arrays import (
    binary_array,
    flatten_binary,
    lengths_to_offsets,
    lengths_to_run_ids,
    factorize_keys,
)
from clinilake.llm.blocks import Block, Census, KeySelector, stage_blocks, get_num_tasks
from clinilake.llm.corpus import join_groups, stage
from clinilake.llm.shingle_sets import Similarity, shingle_sets
from clinilake.llm.tasks import Columns, map_cogroups


def build_prefix_buckets(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Bucket ``node`` and ``text`` rows so that every matching pair shares at least one bucket.

    Returns ``bucket``, ``node``, ``anchor`` and ``pivot``. The smaller set of a matching pair is an
    anchor of that bucket, so two non-anchors never need to be compared. The pivot is the anchor
    with the largest ``reach``, which makes it the most likely match for the other members.
    """
    size = F.col("size")
    reach = F.col("reach")
    anchor = F.col("anchor")
    entries = stage(
        _select_prefix_shingles(texts, similarity).withColumn("anchor", size <= reach)
    )
    bounds = entries.groupBy("bucket").agg(
        F.min(F.when(anchor, size)).alias("smallest"),
        F.max(F.when(anchor, F.struct("reach", "node"))).alias("widest"),
        F.count("*").alias("group_size"),
    )
    anchored_buckets = stage(
        bounds.filter(F.col("smallest").isNotNull() & (F.col("group_size") > 1))
    )
    within_size_bounds = (F.col("smallest") <= reach) & (size <= F.col("widest.reach"))
    members = join_groups(entries, anchored_buckets, ["bucket"]).filter(
        within_size_bounds
    )
    pivot = F.col("widest.node").alias("pivot")
    return _deduplicate_buckets(
        stage(members.select("bucket", "node", "anchor", pivot))
    )


def _select_prefix_shingles(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``bucket``, ``node``, ``size`` and ``reach`` for each shared prefix shingle."""
    blocks = stage_blocks(texts.withColumnRenamed("node", "doc_id"), fold_case=True)
    totals = Census.sized_for(blocks, 1, waves=1).take(
        blocks,
        partial(_emit_shingle_counts, similarity),
        ["counts"],
        _sum_counts,
        "block long, bucket long, totals binary",
    )
    extract_prefixes = partial(_extract_prefixes, similarity)
    schema = "bucket long, node long, size long, reach long"
    return map_cogroups(
        blocks, totals, ["block"], extract_prefixes, schema, get_num_tasks(blocks)
    )


def _emit_shingle_counts(
    similarity: Similarity, block: Block, is_due: KeySelector
) -> dict[str, np.ndarray]:
    shingles = np.concatenate(shingle_sets(block.words, similarity.shingle_words))
    fingerprints, counts = np.unique(shingles[is_due(shingles)], return_counts=True)
    return {"prints": fingerprints, "counts": counts.astype(np.uint32)}


def _sum_counts(reports: pa.Table) -> Iterator[Columns]:
    """Yield each shingle's document frequency, per block and in the order the block emitted."""
    fingerprints, offsets = flatten_binary(reports["prints"], np.uint64)
    shingle_ids = factorize_keys(fingerprints)[1]
    sums = np.bincount(
        shingle_ids, flatten_binary(reports["counts"], np.uint32)[0]
    ).astype(np.int64)
    yield {
        "block": reports["block"].to_numpy(),
        "bucket": reports["bucket"].to_numpy(),
        "totals": binary_array(sums[shingle_ids], offsets),
    }


def _extract_prefixes(
    similarity: Similarity, blocks: pa.Table, totals: pa.Table
) -> Iterator[Columns]:
    block = Block.read(blocks["content"][0])
    percent = similarity.percent
    sets = shingle_sets(block.words, similarity.shingle_words)
    sizes = np.array(list(map(len, sets)))
    shingles = np.concatenate(sets)
    counts = flatten_binary(totals.sort_by("bucket")["totals"], np.int64)[0][
        factorize_keys(shingles)[1]
    ]
    set_ids = lengths_to_run_ids(sizes)
    frequency_order = np.lexsort([shingles, counts, set_ids])
    suffix_lengths = lengths_to_offsets(sizes)[set_ids + 1] - np.arange(len(set_ids))
    reach = suffix_lengths * (100 + percent) // percent - sizes[set_ids]
    selected = np.flatnonzero(
        (counts[frequency_order] > 1) & (100 * reach >= percent * sizes[set_ids])
    )
    yield {
        "bucket": shingles[frequency_order[selected]].view(np.int64),
        "node": block.rows["doc_id"].to_numpy()[set_ids[selected]],
        "size": sizes[set_ids[selected]],
        "reach": reach[selected],
    }


def _deduplicate_buckets(members: DataFrame) -> DataFrame:
    """Keep one bucket per distinct member set, since shingles of one passage produce duplicates."""
    member_hashes = [
        F.bit_xor(F.xxhash64(F.lit(salt), "node", "anchor")) for salt in range(2)
    ]
    distinct_buckets = stage(
        members.groupBy("bucket")
        .agg(F.array(*member_hashes).alias("digest"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > 1)
        .groupBy("digest", "group_size")
        .agg(F.min("bucket").alias("bucket"))
        .drop("digest")
    )
    return stage(join_groups(members, distinct_buckets, ["bucket"]).drop("group_size"))
