"""Test each operator against a brute-force reference implementation in plain Python."""

import datetime
import random
from collections import Counter
from itertools import accumulate, combinations, groupby
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clinilake.operators import bloom, similarity
from clinilake.operators.effects import fit_two_way_effects
from clinilake.operators.graphs import connected_components, page_rank
from clinilake.operators.hot_keys import is_hot_key
from clinilake.operators.joins import (
    broadcast_if_small,
    repeated_join,
    salted_join,
    skew_join,
)
from clinilake.operators.ranking import integer_range_buckets, with_running_total
from clinilake.operators.sequences import (
    Timeline,
    find_consecutive_runs,
    with_position,
    with_previous,
)
from tests.support.brute_force import (
    edit_distance,
    exact_page_rank,
    ridge_adjusted_means,
)
from tests.support.comparing import assert_same_rows, to_tuples
from tests.support.faults import NO_BROADCAST_SETTINGS, settings


def create_df(spark, rows, *column_names):
    return spark.createDataFrame(pa.table(dict(zip(column_names, zip(*rows)))))


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture(scope="module")
def events():
    """Return rows sorted by key, day and id, with repeated values and ids spanning several blocks."""
    rng = random.Random(1)
    days = [datetime.date(2024, 1, day) for day in range(1, 7)]
    rows = [
        (rng.choice([0, 0, 1, rng.randrange(40)]), rng.choice(days), row_id)
        for row_id in rng.sample(range(-300_000, 300_000), 1500)
    ]
    values = accumulate(
        rows, lambda prev, _: rng.choice([prev] * 6 + [1, 2, None]), initial=1
    )
    return [(*row, value) for row, value in zip(sorted(rows), values)]


@pytest.fixture(params=["false", "key = 0", "true"])
def timeline(request, spark):
    return Timeline.by_day(["key"], "day", "id", hot=F.expr(request.param))


def test_previous_row_is_independent_of_hot_key_splitting(spark, events, timeline):
    result = with_previous(
        create_df(spark, events, "key", "day", "id", "value"), timeline, "value"
    )
    expected = [
        (*row, prev_row[1:] if prev_row and prev_row[0] == row[0] else None)
        for prev_row, row in zip([None, *events], events)
    ]
    assert_same_rows(result, expected)


def test_consecutive_runs_are_independent_of_hot_key_splitting(spark, events, timeline):
    result = find_consecutive_runs(
        create_df(spark, events, "key", "day", "id", "value"), timeline, "value"
    )
    last_row_by_key = {row[0]: row for row in events}
    expected = []
    for (key, value), run in groupby(events, lambda row: (row[0], row[3])):
        run = list(run)
        has_next_run = run[-1] != last_row_by_key[key]
        expected.append((key, value, run[0][1:3], run[-1][1:3], len(run), has_next_run))
    assert_same_rows(result, expected)


def test_positions_are_independent_of_hot_key_splitting(spark, events, timeline):
    result = with_position(
        create_df(spark, events, "key", "day", "id", "value"), timeline, "n"
    )
    by_key = groupby(events, lambda row: row[0])
    assert_same_rows(
        result, [(*row, n) for _, rows in by_key for n, row in enumerate(rows, 1)]
    )


def test_is_hot_key_detects_hot_key_and_never_returns_null(spark):
    key = F.when(F.col("id") < 10_000, -1).when(F.col("id") < 20_000, F.col("id"))
    df = spark.range(30_000).select(key.alias("key"))
    counts_df = df.groupBy(is_hot_key(df, "key")).count()
    assert dict(to_tuples(counts_df)) == {True: 10_000, False: 20_000}


def test_running_total_handles_full_integer_range(spark):
    rng = random.Random(2)
    positions = {
        rng.randrange(-(2**bits), 2**bits)
        for bits in (4, 18, 42, 63)
        for _ in range(60)
    }
    positions |= {-(2**63), 2**63 - 1}
    rows = sorted((rng.randrange(2), pos, rng.randrange(9)) for pos in positions)
    amounts_df = create_df(spark, rows, "key", "at", "n")
    result = with_running_total(
        amounts_df, ["key"], "at", "n", integer_range_buckets("at")
    )

    def sum_amounts(key, upper_bound=2**63):
        return sum(row[2] for row in rows if row[0] == key and row[1] < upper_bound)

    expected = [
        (key, pos, sum_amounts(key, pos), sum_amounts(key)) for key, pos, _ in rows
    ]
    assert_same_rows(result.select("key", "at", "before", "total"), expected)


def test_skew_join_enables_aqe_skew_splitting_unlike_plain_join(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    facts_df = spark.range(0, 60_000, numPartitions=8).select(
        key.alias("key"), F.xxhash64("id")
    )
    summary_df = facts_df.groupBy("key").count()
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, large_table_conf):
        assert "skew=true" not in get_final_plan(facts_df.join(summary_df, "key"))
        assert "skew=true" in get_final_plan(skew_join(facts_df, summary_df, "key"))


@pytest.mark.parametrize("how", ["inner", "left", "anti"])
def test_skew_join_matches_plain_join(spark, how):
    facts_df = create_df(
        spark, [(1, "a"), (1, "b"), (None, "a"), (-(2**63), "a"), (2, None)], "k", "j"
    )
    join_keys = ["k", "j"]
    totals = [(1, "a", 5), (None, "a", 6), (-(2**63), "a", 7), (2, None, 8)]
    summary_df = create_df(spark, totals, *join_keys, "n")
    assert_same_rows(
        skew_join(facts_df, summary_df, join_keys, how),
        facts_df.join(summary_df, join_keys, how),
    )


@pytest.mark.parametrize("hot_value", [7, None])
def test_salted_join_distributes_hot_key_and_preserves_all_rows(spark, hot_value):
    key = F.when(F.col("id") % 3 == 0, hot_value).otherwise(F.col("id") % 1000)
    facts_df = spark.range(30_000).withColumn("key", key)
    details_df = spark.range(900).toDF("key")
    details_df = details_df.withColumn("detail", -F.col("key"))
    joined_df = salted_join(
        facts_df, details_df, "key", is_hot_key(facts_df, "key"), "id", "left"
    )
    no_broadcast_or_aqe_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, no_broadcast_or_aqe_conf):
        partition_sizes = Counter(to_tuples(joined_df.select(F.spark_partition_id())))
        assert max(partition_sizes.values()) < 6000
    assert_same_rows(joined_df, facts_df.join(details_df, "key", "left"))


def test_broadcast_if_small_respects_size_limit(spark):
    facts_df = spark.range(100)
    dimension_df = spark.range(1000)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" in get_final_plan(
            facts_df.join(broadcast_if_small(dimension_df), "id")
        )
        assert "Broadcast" not in get_final_plan(
            facts_df.join(broadcast_if_small(dimension_df, 100), "id")
        )


@pytest.mark.parametrize("max_edits, comparisons", [(1, 0), (2, 1), (2, 1000), (3, 8)])
def test_find_similar_pairs_returns_all_pairs_at_any_split_depth(
    spark, monkeypatch, max_edits, comparisons
):
    monkeypatch.setattr(similarity, "COMPARISONS_PER_ENTRY", comparisons)
    rng = random.Random(max_edits)
    words = (
        "".join(rng.choices("aañ\U0001f600", k=rng.randrange(11))) for _ in range(400)
    )
    unique_entries = {(rng.randrange(2), word) for word in words}
    texts = [(text_id, *entry) for text_id, entry in enumerate(sorted(unique_entries))]
    candidate_pairs = [(a, b) for a, b in combinations(texts, 2) if a[1] == b[1]]
    pairs = [(a[0], b[0], edit_distance(a[2], b[2])) for a, b in candidate_pairs]
    result = similarity.find_similar_pairs(
        create_df(spark, texts, "id", "block", "text"), max_edits
    )
    normalized_df = result.select(
        F.least("id_a", "id_b"), F.greatest("id_a", "id_b"), "distance"
    )
    assert_same_rows(normalized_df, [pair for pair in pairs if pair[2] <= max_edits])


def test_only_large_blocks_are_split_into_segments(spark, monkeypatch):
    monkeypatch.setattr(similarity, "COMPARISONS_PER_ENTRY", 2)
    small_block = ["", "a", "ana", "aña", "anna", "annabel"]
    large_block = [f"paz {n * 37}" for n in range(20)]
    texts = [
        (n, int(word in large_block), word)
        for n, word in enumerate(small_block + large_block)
    ]
    with mock.patch.object(similarity, "_split", wraps=similarity._split) as split_spy:
        result = similarity.find_similar_pairs(
            create_df(spark, texts, "id", "block", "text"), 2
        )
    entries_df, _ = split_spy.call_args_list[0].args
    assert set(to_tuples(entries_df.select("block"))) == {(1,)}
    candidate_pairs = [(a, b) for a, b in combinations(texts, 2) if a[1] == b[1]]
    pairs = [(a[0], b[0], edit_distance(a[2], b[2])) for a, b in candidate_pairs]
    assert_same_rows(result, [pair for pair in pairs if pair[2] <= 2])


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    shuffled_nodes = random.Random(3).sample(range(-200, 0), 200)
    edges = [
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *[(n, n + 1) for n in range(1000, 1300)],
    ]
    edges += [(2**63 - 1, n) for n in range(1, 50)]
    edges += [(70, 71), (71, 72), (72, 70), (71, 70), (90, 90)]
    components = [
        shuffled_nodes,
        range(1000, 1301),
        [*range(1, 50), 2**63 - 1],
        [70, 71, 72],
    ]
    expected = [
        (node, min(nodes))
        for nodes in components
        for node in nodes
        if node != min(nodes)
    ]
    assert_same_rows(connected_components(create_df(spark, edges, "a", "b")), expected)


def test_page_rank_converges_with_cycle_dangling_node_and_isolated_node(spark):
    edges = [(0, 1, 1), (1, 0, 1), (2, 0, 5), (2, 3, 1), (4, 2, 2)]
    nodes_df = spark.range(6).toDF("node")
    result = page_rank(
        nodes_df, create_df(spark, edges, "source", "target", "weight"), damping=0.6
    )
    assert_same_rows(
        result.select("node", "score"), exact_page_rank(range(6), edges, 0.6).items()
    )


def test_two_way_effects_solves_weakly_connected_design(spark):
    rng = np.random.default_rng(4)
    pairs = [(s, c) for s in range(6) for c in range(10) if s // 3 == c // 5] + [
        (0, 9),
        (6, 10),
    ]
    pairs_with_trials = zip(pairs, [200, 1, 30] * 11)
    cells = [
        (s, c, n, int(rng.binomial(n, 0.1 + 0.1 * s)))
        for (s, c), n in pairs_with_trials
    ]
    result = fit_two_way_effects(
        create_df(spark, cells, "subject", "control", "trials", "total"), 10
    )
    expected = ridge_adjusted_means(cells, 10)
    assert_same_rows(result.select("subject", "adjusted_mean"), expected.items())


def test_repeated_join_shuffles_only_the_changing_side(spark):
    edges_df = spark.range(9000).selectExpr("id", "if(id % 3 = 0, 0, id % 50) AS key")
    with settings(spark, NO_BROADCAST_SETTINGS), repeated_join(
        edges_df, "key", "id"
    ) as join:
        for factor in (2, 3):
            details_df = spark.range(40).selectExpr(
                "id AS key", f"id * {factor} AS value"
            )
            assert_same_rows(join(details_df), edges_df.join(details_df, "key"))
        plan = join(details_df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ENSURE_REQUIREMENTS") == 1


@pytest.mark.parametrize("hub_edges", [0, 5000])
def test_repeated_join_yields_at_most_one_partial_sum_per_core_and_target(
    spark, hub_edges
):
    num_cores = spark.sparkContext.defaultParallelism
    num_targets = 20
    num_keys = 50 * num_cores
    edges_df = spark.range(-hub_edges, num_keys * num_targets).selectExpr(
        f"greatest(id div {num_targets}, 0) AS key",
        f"pmod(id, {num_targets}) AS target",
    )
    many_partitions_conf = {
        **NO_BROADCAST_SETTINGS,
        "spark.sql.shuffle.partitions": str(5 * num_cores),
    }
    with settings(spark, many_partitions_conf), repeated_join(
        edges_df, "key", "target"
    ) as join:
        joined_df = join(spark.range(num_keys).toDF("key"))
        partial_sums = to_tuples(
            joined_df.groupBy(F.spark_partition_id(), "target").count()
        )
        plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ENSURE_REQUIREMENTS") == 1
    assert len(partial_sums) <= num_cores * num_targets
    assert (
        sum(count for *_, count in partial_sums) == hub_edges + num_keys * num_targets
    )


@pytest.mark.parametrize(
    ("limit_bytes", "most_strangers"), [(1 << 20, 0.02), (2048, 0.5)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size_limit(
    spark, limit_bytes, most_strangers
):
    df = spark.range(100_000).select(
        F.nullif("id", F.lit(0)).alias("a"), F.col("id").alias("b")
    )
    is_member = F.col("b") % 10 == 0
    with settings(spark, {bloom.LIMIT_SETTING: str(limit_bytes)}):
        bloom_filter = bloom.BloomFilter(df.filter(is_member), expected=10_000)
    passing_df = bloom_filter.passing(df, "a", "b")
    failing_df = bloom_filter.failing(df, "a", "b")
    pass_counts = dict(to_tuples(passing_df.groupBy(is_member).count()))
    assert (
        pass_counts[True] == 10_000 and 0 < pass_counts[False] < most_strangers * 90_000
    )
    assert failing_df.count() == 90_000 - pass_counts[False]
    assert (
        8 * sum(len(words) for _, words in to_tuples(bloom_filter._pages))
        <= limit_bytes
    )


def test_empty_bloom_filter_rejects_all_rows(spark):
    bloom_filter = bloom.BloomFilter(spark.range(0), expected=0)
    df = spark.range(5)
    assert (
        bloom_filter.passing(df, "id").isEmpty()
        and bloom_filter.failing(df, "id").count() == 5
    )


def test_bloom_filter_is_skipped_when_key_count_far_exceeds_capacity(spark):
    bloom_filter = bloom.BloomFilter(spark.range(10**12), expected=10**12)
    df = spark.range(-5, 0)
    assert (
        bloom_filter.passing(df, "id").count() == 5
        and bloom_filter.failing(df, "id").isEmpty()
    )
