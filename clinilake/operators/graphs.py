"""Iterative graph algorithms over edge DataFrames."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinilake.functions.measures import sum_columns
from clinilake.operators.frames import collect_aggregates, union_all
from clinilake.operators.joins import repeated_join, skew_join
from clinilake.sources.scratch import IterationStore, materialize

_CHECKPOINT_INTERVAL = 4


def page_rank(
    nodes_df: DataFrame,
    edges_df: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Compute weighted PageRank, returning ``node``, ``weight_in``, ``weight_out`` and ``score``.

    ``nodes_df`` has ``node``; ``edges_df`` has ``source``, ``target`` and a positive ``weight``. A
    dangling node (one without outgoing edges) distributes its score uniformly across all nodes.
    The L1 error of the returned scores is less than ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    edges_df = materialize(edges_df)
    store = IterationStore()
    score = F.col("score")
    initial_scores = {"score": F.lit(1.0), "last_score": F.lit(1.0)}
    state_df = store.save(_with_degrees(nodes_df, edges_df).withColumns(initial_scores))
    transitions_df = materialize(
        edges_df.withColumnRenamed("source", "node")
        .join(state_df, "node")
        .select(
            "node",
            "target",
            (damping * F.col("weight") / F.col("weight_out")).alias("share"),
        )
    )
    # The teleport score is held constant between checkpoints. The iterations then contract toward
    # a multiple of the solution by this factor, which bounds the error in terms of their L1 change.
    contraction = damping**_CHECKPOINT_INTERVAL
    stats = _collect_score_stats(state_df)
    error = math.inf if stats["nodes"] else 0.0
    with repeated_join(transitions_df, "node", "target") as join_transitions:
        while error >= tolerance:
            teleport_score = (stats["mass"] - damping * stats["passed_on"]) / stats[
                "nodes"
            ]
            state_df = store.save(
                _propagate_scores(state_df, join_transitions, teleport_score)
            )
            stats = _collect_score_stats(state_df)
            error = (
                2 * contraction / (1 - contraction) * stats["change"] / stats["mass"]
            )
    return state_df.withColumn("score", score / stats["mass"]).drop("last_score")


def _with_degrees(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    endpoint_dfs = [
        edges_df.select(
            F.col("target").alias("node"), F.col("weight").alias("weight_in")
        ),
        edges_df.select(
            F.col("source").alias("node"), F.col("weight").alias("weight_out")
        ),
    ]
    return (
        union_all([nodes_df, *endpoint_dfs])
        .groupBy("node")
        .agg(*sum_columns("weight_in", "weight_out"))
        .fillna(0)
    )


def _collect_score_stats(state_df: DataFrame) -> dict:
    score = F.col("score")
    return collect_aggregates(
        state_df,
        nodes=F.count("*"),
        mass=F.sum(score),
        passed_on=F.sum(F.when(F.col("weight_out") > 0, score).otherwise(0)),
        change=F.sum(F.abs(score - F.col("last_score"))),
    )


def _propagate_scores(
    state_df: DataFrame, join_transitions: Callable, teleport_score: float
) -> DataFrame:
    """Chain ``_CHECKPOINT_INTERVAL`` PageRank iterations into a single query plan."""
    base_df = state_df.withColumns(
        {"last_score": F.col("score"), "score": F.lit(teleport_score)}
    )
    for _ in range(_CHECKPOINT_INTERVAL):
        contributions_df = join_transitions(state_df).select(
            F.col("target").alias("node"),
            (F.col("score") * F.col("share")).alias("score"),
        )
        state_df = (
            union_all([base_df, contributions_df])
            .groupBy("node")
            .agg(*sum_columns(*base_df.columns[1:]))
        )
    return state_df


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the minimum node ID in its connected component.

    Roots and isolated nodes are omitted. ``edges_df`` has two integer columns. Large-star and
    small-star steps (Kiveris et al., 2014) flatten a chain of n nodes in about log n iterations,
    and neither collects a node's adjacency list.
    """
    store = IterationStore()
    node, root = F.col("node"), F.col("root")
    # A step only moves edge endpoints to lower node IDs, so an unchanged sum means convergence.
    checksum_aggs = {
        "edges": F.count("*"),
        "sum": F.sum(node.cast("decimal(20,0)") + root),
    }
    oriented_df = edges_df.select(
        F.greatest(*edges_df.columns).alias("node"),
        F.least(*edges_df.columns).alias("root"),
    )
    links_df = store.save(oriented_df.filter(node != root).distinct())
    prev_checksum = None
    while (checksum := collect_aggregates(links_df, **checksum_aggs)) != prev_checksum:
        prev_checksum = checksum
        links_df = store.save(_small_star(_large_star(links_df)))
    return links_df


def _min_neighbours(links_df: DataFrame) -> DataFrame:
    return links_df.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(links_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours_df = _min_neighbours(links_df).withColumnRenamed("node", "root")
    joined_df = skew_join(links_df, min_neighbours_df, "root", "left")
    return joined_df.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(links_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    is_min_neighbour = F.col("root") == F.col("lowest")
    return (
        skew_join(links_df, _min_neighbours(links_df), "node")
        .select(
            F.when(is_min_neighbour, F.col("node")).otherwise(F.col("root")), "lowest"
        )
        .toDF("node", "root")
        .distinct()
    )
