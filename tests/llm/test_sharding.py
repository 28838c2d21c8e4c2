import random
import re
import zlib
from collections import Counter, defaultdict
from unittest import mock

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clinilake import llm
from clinilake.llm import queries, sharding
from clinilake.llm.best_fit import find_min_capacity, load, pack, pack_evenly
from tests.llm.brute_force import best_fit_loads
from tests.llm.support import read_documents, make_documents_df, write_corpus
from tests.support.comparing import assert_same_rows

SIZES = st.lists(st.integers(1, 120) | st.sampled_from([7, 30]), max_size=80)


def histogram(sizes) -> list[tuple[int, int]]:
    return sorted(Counter(sizes).items(), reverse=True)


def group_sizes(placement) -> dict[int, Counter]:
    """Return the size in bytes of each group, keyed by shard."""
    shards = defaultdict(Counter)
    for row in placement:
        shards[row.shard][row.text_crc32] += row.size
    return shards


def shard_loads(placement) -> list[int]:
    """Assert that shard and slot numbers are contiguous, then return the sorted shard sizes in bytes."""
    slots_by_shard = defaultdict(list)
    for row in placement:
        slots_by_shard[row.shard].append(row.slot)
    assert sorted(slots_by_shard) == list(range(len(slots_by_shard)))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sorted(
        sum(row.size for row in placement if row.shard == shard)
        for shard in slots_by_shard
    )


def varied_texts(count: int) -> list[tuple]:
    rng = random.Random(0)
    return [(n, f"{n} ".ljust(rng.randrange(5, 60), "x")) for n in range(count)]


@given(SIZES)
def test_best_fit_packing_matches_brute_force(sizes):
    assert sorted(map(load, pack(histogram(sizes), 100))) == best_fit_loads(sizes, 100)


@given(SIZES, st.integers(1, 9))
def test_min_capacity_is_sufficient_and_tight(sizes, num_bins):
    capacity = find_min_capacity(histogram(sizes), num_bins)
    assert len(best_fit_loads(sizes, capacity)) <= num_bins
    assert len(sizes) <= num_bins or len(best_fit_loads(sizes, capacity - 1)) > num_bins


@given(SIZES, st.integers(1, 9))
def test_pack_evenly_keeps_all_items_and_no_move_improves_balance(sizes, num_bins):
    bins = pack_evenly(histogram(sizes), num_bins)
    assert len(bins) == num_bins and sum(bins, Counter()) == Counter(sizes)
    assert all(
        load(items) - min(map(load, bins)) <= min(items) for items in bins if items
    )
    assert sum(map(bool, bins)) == min(len(sizes), num_bins)


def test_assigns_all_rows_and_colocates_duplicates(spark, corpus):
    placement = queries.shard_placement(spark, corpus).collect()
    texts = [(doc_id, (text or "").encode()) for doc_id, text in read_documents(corpus)]
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes") for doc_id, text in texts
    ]
    assert_same_rows([row[:4] for row in placement], expected)
    assert len({(row.text_crc32, row.shard) for row in placement}) == len(
        {t for _, t in texts}
    )
    sizes = shard_loads(placement)
    assert len(sizes) == min(24, len({text for _, text in texts}))
    min_load = sizes[0] if len(sizes) == 24 else 0
    assert all(
        groups.total() - min_load <= min(groups.values())
        for groups in group_sizes(placement).values()
    )
    assert len(texts) < 100 or sizes[-1] < 1.03 * sizes[0]


@pytest.mark.parametrize("groups", [25, 100, 241])
def test_equal_sized_groups_balance_shards_to_within_one_group(spark, tmp_path, groups):
    corpus_dir = write_corpus(tmp_path, [(n, f"{n:0992}") for n in range(groups)])
    round_robin_counts = Counter(n % 24 for n in range(groups)).values()
    placement = queries.shard_placement(spark, corpus_dir).collect()
    assert shard_loads(placement) == sorted(
        1000 * count for count in round_robin_counts
    )


def test_skewed_group_gets_own_shard_regardless_of_partitioning(spark, monkeypatch):
    rows = varied_texts(6000) + [(n, "copy " * 8) for n in range(6000, 9000)]
    placement = llm.assign_shards(make_documents_df(spark, rows), shards=5).collect()
    *other_loads, skewed_load = shard_loads(placement)
    assert (
        skewed_load == 3000 * 48
        and len(other_loads) == 4
        and other_loads[-1] < 1.05 * other_loads[0]
    )
    repartitioned_placement = llm.assign_shards(
        make_documents_df(spark, rows[::-1], partitions=5), shards=5
    )
    assert_same_rows(repartitioned_placement, placement)
    monkeypatch.setattr(sharding, "ROWS_PER_SLICE", 7)
    small_slice_placement = llm.assign_shards(
        make_documents_df(spark, rows), shards=5
    ).collect()
    assert shard_loads(small_slice_placement) == [*other_loads, skewed_load]
    assert {row.doc_id: row.shard for row in small_slice_placement} == {
        r.doc_id: r.shard for r in placement
    }


def test_fixed_capacity_uses_near_minimal_shard_count(spark):
    rows = varied_texts(3000) + varied_texts(500)
    placement = llm.assign_shards(
        make_documents_df(spark, rows), shard_bytes=1000
    ).collect()
    sizes = shard_loads(placement)
    text_counts = Counter(text for _, text in rows)
    assert sizes == best_fit_loads(
        [(len(text) + 8) * n for text, n in text_counts.items()], 1000
    )
    assert sizes[-1] <= 1000 and len(sizes) <= 1.01 * sum(sizes) / 1000 + 3


def test_shard_assignment_uses_sort_merge_join_despite_small_quota_table(spark):
    with mock.patch.object(sharding, "stage", wraps=sharding.stage) as stage_spy:
        llm.assign_shards(make_documents_df(spark, varied_texts(50)), shards=2)
    staged_dfs = (call.args[0] for call in stage_spy.call_args_list)
    plans = "".join(
        df._jdf.queryExecution().executedPlan().toString() for df in staged_dfs
    )
    assert re.findall(r"(\w+)Join \[bytes#\w+, rank#", plans) == ["SortMerge"]


def test_written_shards_match_placement_for_custom_group_key(spark, tmp_path):
    documents = make_documents_df(spark, varied_texts(200))
    group_key = F.nullif(F.col("doc_id") % 20, F.lit(0))
    placement = llm.assign_shards(documents, shards=4, group=group_key)
    conflicting_df = documents.withColumn("shard", F.lit("old"))
    llm.write_shards(conflicting_df, placement, f"{tmp_path}/out", group_key)
    written_df = spark.read.parquet(f"{tmp_path}/out")
    assert_same_rows(
        written_df.select("doc_id", "shard"), placement.select("doc_id", "shard")
    )
    assert_same_rows(written_df.drop("shard"), documents)
    assert written_df.select(group_key, "shard").distinct().count() == 20


def test_writes_edge_case_rows_unchanged(spark, corpus, tmp_path):
    documents = queries.read_table(spark, corpus).drop("shard")
    llm.write_shards(
        documents, llm.assign_shards(documents, shards=3), f"{tmp_path}/out"
    )
    written_df = spark.read.schema(documents.schema).parquet(f"{tmp_path}/out")
    assert_same_rows(written_df.select(documents.columns), documents)


@pytest.mark.parametrize(
    "options", [{}, {"shards": 0}, {"shards": 2, "shard_bytes": 9}]
)
def test_requires_exactly_one_of_shards_or_shard_bytes(spark, options):
    with pytest.raises(ValueError, match="either"):
        llm.assign_shards(make_documents_df(spark, []), **options)
