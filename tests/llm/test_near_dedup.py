import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clinilake import llm
from clinilake.llm import blocks, near_dedup
from clinilake.llm.prefix_filter import build_prefix_buckets
from clinilake.llm.set_sketch import JointEstimate, merge, build_sketches
from tests.llm.brute_force import linked_components
from tests.llm.support import make_documents_df, prose, table
from tests.support.comparing import assert_same_rows


def compute_sketches(*sets: np.ndarray) -> np.ndarray:
    return build_sketches(np.concatenate(sets), np.array(list(map(len, sets))), 180)


def random_elements(*shape: int) -> np.ndarray:
    return np.random.default_rng(0).integers(0, 2**64, shape, np.uint64)


def test_merged_sketches_equal_sketch_of_union():
    elements = random_elements(100_000)
    first, second, small_sketch = compute_sketches(
        elements[:70_000], elements[50_000:], elements[:2]
    )
    assert (merge(first, second) == compute_sketches(elements)[0]).all()
    assert (merge(*compute_sketches(elements[:1], elements[1:2])) == small_sketch).all()


@pytest.mark.parametrize(
    ("only_first", "shared", "only_second"), [(15, 170, 15), (3, 17, 0)]
)
def test_similarity_estimate_is_unbiased_with_no_false_negatives(
    only_first, shared, only_second
):
    unions = random_elements(1000, only_first + shared + only_second)
    first = unions[:, : only_first + shared]
    second = unions[:, only_first:]
    sizes = (np.full(1000, side.shape[1]) for side in (first, second))
    estimate = JointEstimate(
        compute_sketches(*first), compute_sketches(*second), *sizes
    )
    assert estimate.similarity().mean() == pytest.approx(0.85, abs=0.01)
    assert estimate.may_reach(0.85, 1e-8).all()
    assert estimate.similarity().std() < 0.03


def test_similarity_estimate_rejects_dissimilar_pairs():
    unions = random_elements(200, 200)
    sizes = np.full(200, 140)
    estimate = JointEstimate(
        compute_sketches(*unions[:, :140]),
        compute_sketches(*unions[:, 60:]),
        sizes,
        sizes,
    )
    assert not estimate.may_reach(0.85, 1e-8).any()


def test_threshold_is_inclusive_and_matches_are_transitive(spark):
    def make_text(seed: int, num_shingles: int) -> str:
        return prose(seed, num_shingles + 4)

    doc_specs = [(5, 1, 100), (4, 1, 80), (3, 1, 64), (7, 2, 100), (6, 2, 79)]
    result = llm.near_duplicates(
        make_documents_df(spark, [(n, make_text(*args)) for n, *args in doc_specs])
    )
    transitive_rows = [(5, 100, 3, False), (4, 80, 3, False), (3, 64, 3, True)]
    assert_same_rows(
        result.drop("text_hash"),
        [*transitive_rows, (7, 100, 7, True), (6, 79, 6, True)],
    )


def test_large_cluster_near_threshold_matches_brute_force(spark):
    rng = random.Random(0)
    original = prose(1, 150).split()

    def mutate_words(words: list[str], num_edits: int) -> list[str]:
        positions = rng.sample(range(len(words)), num_edits)
        return [
            f"x{rng.random()}" if n in positions else word
            for n, word in enumerate(words)
        ]

    variants = [mutate_words(original, rng.choice([1, 1, 2, 3, 4])) for _ in range(400)]
    variants += [mutate_words(words, 2) for words in variants[:300]]
    components = linked_components(list(map(" ".join, variants)), 85)
    assert 50 < len(set(components)) < 400

    documents = make_documents_df(spark, enumerate(map(" ".join, variants)))
    result = llm.near_duplicates(documents, llm.Similarity(85), tile_nodes=40)
    assert_same_rows(result.select("doc_id", "component_id"), enumerate(components))


def test_tiles_cover_unresolved_pairs_and_skip_pairs_within_largest_component(spark):
    members = spark.range(1010).selectExpr(
        "7L AS bucket",
        "0 AS band",
        "id AS node",
        "greatest(id, 999) AS component",
        "true anchor",
    )
    tiles = near_dedup._build_comparison_tiles(
        near_dedup._get_unresolved_members(members, 50)
    ).collect()
    pairs = {
        frozenset((a, b))
        for tile in tiles
        for a in tile.left
        for b in tile.right
        if a != b
    }
    assert pairs == {frozenset((a, b)) for b in range(1000, 1010) for a in range(b)}
    assert max(len(tile.left) + len(tile.right) for tile in tiles) < 100


def test_tiles_skip_pairs_without_an_anchor(spark):
    members = spark.range(1010).selectExpr(
        "7L AS bucket",
        "0 AS band",
        "id AS node",
        "id AS component",
        "id >= 1000 AS anchor",
    )
    tiles = near_dedup._build_comparison_tiles(
        near_dedup._get_unresolved_members(members, 50)
    ).collect()
    pairs = {
        frozenset((a, b))
        for tile in tiles
        for a in tile.left
        for b in tile.right
        if a != b
    }
    assert pairs == {frozenset((a, b)) for b in range(1000, 1010) for a in range(b)}


@pytest.mark.parametrize(("percent", "share_of_pairs"), [(50, 0.75), (85, 0.25)])
def test_prefix_filter_keeps_all_similar_pairs(
    spark, monkeypatch, percent, share_of_pairs
):
    monkeypatch.setattr(blocks, "ENTRIES_PER_BUCKET", 500)
    rng = random.Random(0)
    bases = [rng.sample(range(60), rng.randint(1, 40)) for _ in range(12)]
    sets = [
        {*rng.choice(bases)[rng.randrange(4) :], *rng.sample(range(600), 1 + n % 3)}
        for n in range(400)
    ]
    texts = make_documents_df(
        spark,
        [(n, " ".join(map(str, tokens))) for n, tokens in enumerate(sets)],
        "node",
    )
    buckets = defaultdict(list)
    for member in build_prefix_buckets(
        texts, llm.Similarity(percent, shingle_words=1)
    ).collect():
        buckets[member.bucket].append(member)
    candidates = {
        frozenset((a.node, b.node))
        for members in buckets.values()
        for a, b in combinations(members, 2)
        if a.anchor or b.anchor
    }
    matches = {
        frozenset((a, b))
        for a, b in combinations(range(len(sets)), 2)
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    }
    assert (
        len(matches) > 100
        and matches <= candidates
        and len(candidates) < share_of_pairs * 400 * 399 / 2
    )


def test_pages_with_shared_header_cluster_by_body_length(spark):
    header = prose(0, 204)
    lengths = [3, *range(10, 70)] * 6
    pages = [f"{header} {prose(n + 1, length)}" for n, length in enumerate(lengths)]
    pages += [f"{page} more" for page in pages[40:60]]
    components = linked_components(pages, 85)
    assert 150 < len(set(components)) < 250
    result = llm.near_duplicates(
        make_documents_df(spark, enumerate(pages)), llm.Similarity(85), tile_nodes=10
    )
    assert_same_rows(result.select("doc_id", "component_id"), enumerate(components))


def test_comparisons_scale_linearly_for_pages_with_shared_header(spark, monkeypatch):
    original_links = near_dedup._links
    comparison_counts = []

    def spy_links(documents, tiles, *args):
        comparison_counts[-1] += (
            tiles.agg(F.sum(F.size("left") * F.size("right"))).first()[0] or 0
        )
        return original_links(documents, tiles, *args)

    monkeypatch.setattr(near_dedup, "_links", spy_links)
    for count in (2000, 4000):
        pages = [
            (n, f"{prose(0, 204)} {prose(n + 1, 22 + n % 30)}") for n in range(count)
        ]
        comparison_counts.append(0)
        result = llm.near_duplicates(
            spark.createDataFrame(table(pages)), llm.Similarity(85)
        )
        assert result.filter("kept").count() == count
    assert (
        comparison_counts[0] < llm.Similarity(85).bands * 2000
        and comparison_counts[1] < 2.3 * comparison_counts[0]
    )


def test_component_lookup_is_per_node_not_per_bucket(spark, monkeypatch):
    original_with_component = near_dedup._with_component
    lookup_row_counts = []

    def spy_with_component(df, roots):
        lookup_row_counts.append(df.count())
        return original_with_component(df, roots)

    monkeypatch.setattr(near_dedup, "_with_component", spy_with_component)
    duplicates_df = make_documents_df(
        spark, [(n, f"{prose(0, 200)} edition{n}") for n in range(300)]
    )
    assert llm.near_duplicates(duplicates_df).filter("kept").count() == 1
    assert max(lookup_row_counts) <= 300
