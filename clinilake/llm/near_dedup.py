"""Near-duplicate detection using locality-sensitive hashing (LSH) over SetSketch registers.

Documents with the same shingle set are collapsed into one node. Nodes that match on a band of
registers share a bucket. Candidate pairs are screened with a likelihood-based similarity estimate
from their sketches, and the remaining pairs are verified on the full sets. Buckets are never
capped or exploded into all their pairs:

1. Each node is compared with the pivot (smallest node) of each of its buckets. This connects most
   of a near-duplicate cluster at linear cost.
2. A bucket that still spans several components is split into tiles of bounded size. The nodes
   outside its largest component are compared with all others, so no edge is missed.
3. If those nodes do not fit in one tile, step 2 would take quadratic time. Such a dense bucket is
   split into finer buckets by an exact prefix filter, and steps 1 and 2 run on those.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinilake.llm.corpus import (
    IDENTITY_COLUMNS,
    broadcast_if_few_rows,
    fetch_texts,
    identified,
    join_groups,
    hash_bucket,
    get_num_buckets,
    numbered,
    stage,
)
from clinilake.llm.prefix_filter import build_prefix_buckets
from clinilake.llm.set_sketch import REGISTER_DTYPE
from clinilake.llm.shingle_sets import (
    Similarity,
    screen_pairs,
    sketch_texts,
    verify_pairs,
)
from clinilake.llm.tasks import map_cogroups, map_texts
from clinilake.operators.frames import collect_aggregates
from clinilake.operators.graphs import connected_components

NODES_PER_TILE = 256
SKETCHES_PER_WORK_BUCKET = 50_000
SHINGLES_PER_WORK_BUCKET = 2_000_000


def near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    tile_nodes: int = NODES_PER_TILE,
) -> DataFrame:
    """Cluster documents into the connected components of their similarity graph.

    Texts are split on ASCII whitespace, with A-Z lower-cased. Returns one row per input row:
    ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` (the cluster's smallest id) and
    ``kept``, which is true for exactly one row per cluster.

    A text that is null or has no words has no shingles and matches nothing. Texts are never
    truncated. Null ids sort last. Rows that share an id are separate documents, and identical rows
    are kept once. Empty input returns no rows, and other columns are ignored.
    """
    rows = numbered(
        map_texts(
            identified(documents),
            partial(sketch_texts, similarity),
            "n_shingles long, set_id binary, registers binary, parity binary",
        )
    )
    nodes = _deduplicate_sets(rows)
    lsh_memberships = _assign_lsh_buckets(nodes, similarity)
    candidates = _filter_candidate_nodes(nodes, lsh_memberships)
    singletons = candidates.withColumn("component", F.col("node"))
    roots = connected_components(
        _links(documents, _build_pivot_tiles(lsh_memberships), singletons, similarity)
    )

    def merge_components(tiles: DataFrame, roots: DataFrame) -> DataFrame:
        new_edges = _links(
            documents, tiles, _with_component(candidates, roots), similarity
        )
        return (
            roots
            if new_edges.isEmpty()
            else connected_components(roots.unionByName(new_edges))
        )

    unresolved = _get_unresolved_members(
        _explode_memberships(lsh_memberships, roots), tile_nodes
    )
    if not unresolved.filter(_is_dense_bucket()).isEmpty():
        non_dense_memberships = _get_non_dense_memberships(unresolved)
        dense_nodes = stage(
            candidates.join(non_dense_memberships.filter("sifted"), "node").select(
                "node", *IDENTITY_COLUMNS
            )
        )
        prefix_memberships = _assign_prefix_buckets(
            fetch_texts(documents, dense_nodes), similarity
        )
        roots = merge_components(_build_pivot_tiles(prefix_memberships), roots)
        remaining = non_dense_memberships.drop("sifted").unionByName(
            prefix_memberships.drop("pivots")
        )
        unresolved = _get_unresolved_members(
            _explode_memberships(remaining, roots), tile_nodes
        )
    return _assign_cluster_labels(
        rows,
        _with_component(
            nodes, merge_components(_build_comparison_tiles(unresolved), roots)
        ),
    )


def _id_sort_key(*extra_cols: str) -> Column:
    """Return a struct that sorts rows by id, nulls last."""
    return F.struct(
        F.col("doc_id").isNull().alias("no_id"), *IDENTITY_COLUMNS, *extra_cols
    )


def _deduplicate_sets(rows: DataFrame) -> DataFrame:
    """Return one row per non-empty shingle set, with its first row's ``row_no`` as ``node``."""
    first_row = F.min(
        _id_sort_key("row_no", "n_shingles", "registers", "parity")
    ).alias("first")
    return stage(
        rows.filter(F.col("n_shingles") > 0)
        .groupBy("set_id")
        .agg(first_row, F.count("*").alias("group_size"))
        .select("set_id", "group_size", "first.*")
        .withColumnRenamed("row_no", "node")
    )


def _with_component(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined_df = rows.join(roots, "node", "left")
    return joined_df.withColumn("component", F.coalesce("root", "node")).drop("root")


def _group_memberships_by_node(members: DataFrame) -> DataFrame:
    """Collect each node's bucket memberships (``seats``) and those buckets' ``pivots``.

    Buckets where the node is itself the pivot are excluded. A node has at most one membership per
    band, or per shingle of its prefix.
    """
    memberships = F.collect_list(F.struct("bucket", "band", "anchor")).alias("seats")
    non_pivots = members.filter(F.col("node") != F.col("pivot"))
    return stage(
        non_pivots.groupBy("node").agg(
            memberships, F.collect_set("pivot").alias("pivots")
        )
    )


def _explode_memberships(memberships: DataFrame, roots: DataFrame) -> DataFrame:
    """Return one row per membership. Components are joined first, so once per node."""
    labelled_df = stage(_with_component(memberships.select("node", "seats"), roots))
    return labelled_df.select("node", "component", F.inline("seats"))


def _assign_lsh_buckets(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Assign each node to one LSH bucket per band. A bucket's pivot is its smallest node.

    Any two members of an LSH bucket may be similar, so every member is an ``anchor``.
    """
    band_bytes = similarity.band_registers * REGISTER_DTYPE.itemsize
    bucket_keys = [
        F.xxhash64(
            F.lit(band), F.substring("registers", band * band_bytes + 1, band_bytes)
        )
        for band in range(similarity.bands)
    ]
    bands = nodes.select(
        "node", F.posexplode(F.array(*bucket_keys)).alias("band", "bucket")
    )
    shared_buckets = stage(
        bands.groupBy("bucket")
        .agg(F.min("node").alias("pivot"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > 1)
    )
    return _group_memberships_by_node(
        join_groups(bands, shared_buckets, ["bucket"]).withColumn("anchor", F.lit(True))
    )


def _assign_prefix_buckets(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Assign the nodes of dense buckets to finer buckets using the prefix filter."""
    members = build_prefix_buckets(texts.select("node", "text"), similarity)
    return _group_memberships_by_node(members.withColumn("band", F.lit(0)))


def _is_dense_bucket() -> Column:
    return F.col("loose") > 1


def _get_non_dense_memberships(unresolved: DataFrame) -> DataFrame:
    """Return each node's non-dense memberships, with ``sifted`` set if it is in a dense bucket.

    The prefix buckets cover every edge between two ``sifted`` nodes, so those are not anchors here.
    """
    non_dense_buckets = F.collect_list(
        F.when(~_is_dense_bucket(), F.struct("bucket", "band"))
    ).alias("places")
    nodes = unresolved.groupBy("node").agg(
        non_dense_buckets, F.bool_or(_is_dense_bucket()).alias("sifted")
    )
    memberships = F.transform(
        "places", lambda bucket: bucket.withField("anchor", ~F.col("sifted"))
    )
    return stage(nodes.select("node", "sifted", memberships.alias("seats")))


def _filter_candidate_nodes(nodes: DataFrame, memberships: DataFrame) -> DataFrame:
    """Keep only the nodes that share a bucket, to avoid shuffling the other sketches again."""
    endpoints = F.explode(F.array_append("pivots", F.col("node"))).alias("node")
    candidate_ids = stage(memberships.select(endpoints).distinct())
    return stage(nodes.join(broadcast_if_few_rows(candidate_ids), "node", "left_semi"))


def _build_pivot_tiles(memberships: DataFrame) -> DataFrame:
    """Build one tile per node that compares it with its pivots."""
    pivots = memberships.select(
        F.col("node").alias("home"), F.col("pivots").alias("right")
    )
    return pivots.withColumns({"left": F.array("home"), "band": F.lit(0)})


def _get_unresolved_members(members: DataFrame, tile_nodes: int) -> DataFrame:
    """Return the members of buckets that may contain more edges, split into chunks (``strip``).

    Members of the same component need not be compared with each other, and neither do non-anchors.
    A bucket's largest such group is split into ``settled`` chunks and its other members into
    ``loose`` chunks. The ``loose`` chunks are numbered first.
    """
    num_loose_nodes = F.col("group_size") - F.col("largest.count")
    non_anchors = F.struct(
        F.sum("bystanders").alias("count"), F.lit(None).alias("component")
    )
    unresolved_buckets = stage(
        members.groupBy("bucket", "component")
        .agg(
            F.count("*").alias("count"),
            F.count_if(~F.col("anchor")).alias("bystanders"),
        )
        .groupBy("bucket")
        .agg(
            F.greatest(F.max(F.struct("count", "component")), non_anchors).alias(
                "largest"
            ),
            F.sum("count").alias("group_size"),
        )
        .filter(num_loose_nodes > 0)
        .select(
            "bucket",
            "group_size",
            F.col("largest.component").alias("largest"),
            F.ceil(num_loose_nodes / tile_nodes).alias("loose"),
            F.ceil(F.col("largest.count") / tile_nodes).alias("settled"),
        )
    )
    num_loose = F.col("loose")
    num_settled = F.col("settled")
    is_settled = F.coalesce(F.col("component") == F.col("largest"), ~F.col("anchor"))
    chunk_id = F.when(
        is_settled, num_loose + hash_bucket(num_settled, "node")
    ).otherwise(hash_bucket(num_loose, "node"))
    chunked_df = join_groups(members, unresolved_buckets, ["bucket"]).withColumn(
        "strip", chunk_id
    )
    return stage(
        chunked_df.select("bucket", "band", "node", "loose", "settled", "strip")
    )


def _build_comparison_tiles(unresolved: DataFrame) -> DataFrame:
    """Build tiles that compare each ``loose`` chunk with every chunk in its bucket."""
    num_loose = F.col("loose")
    num_settled = F.col("settled")
    chunk_id = F.col("strip")
    partner_ids = F.sequence(
        F.lit(0),
        F.when(chunk_id < num_loose, num_loose + num_settled).otherwise(num_loose) - 1,
    )

    def get_chunk_nodes(side: str) -> Column:
        return F.first(
            F.when(chunk_id == F.col(side), F.col("nodes")), ignorenulls=True
        )

    return (
        unresolved.groupBy("bucket", "band", "loose", "settled", "strip")
        .agg(F.sort_array(F.collect_list("node")).alias("nodes"))
        .withColumn("partner", F.explode(partner_ids))
        .withColumns(
            {
                "low": F.least(chunk_id, "partner"),
                "high": F.greatest(chunk_id, "partner"),
            }
        )
        .groupBy("bucket", "band", "low", "high")
        .agg(
            get_chunk_nodes("low").alias("left"), get_chunk_nodes("high").alias("right")
        )
        .dropna()
        .withColumn("home", F.xxhash64(F.array_min("left"), F.array_min("right")))
        .select("home", "band", "left", "right")
    )


def _map_tiles(
    tiles: DataFrame,
    node_data: DataFrame,
    weight_per_bucket: int,
    func: Callable,
    schema: str,
) -> DataFrame:
    """Hash tiles into work buckets (``lane``) of bounded ``weight`` and apply ``func`` to each.

    Each work bucket receives one copy of the data for the nodes in its tiles.
    """
    num_buckets = get_num_buckets(
        tiles.sparkSession,
        collect_aggregates(tiles, total=F.sum("weight"))["total"],
        weight_per_bucket,
    )
    bucketed_tiles = tiles.withColumn("lane", hash_bucket(num_buckets, "home"))
    bucketed_nodes = (
        bucketed_tiles.select("lane", _explode_tile_nodes())
        .distinct()
        .join(node_data, "node")
    )
    return stage(map_cogroups(bucketed_tiles, bucketed_nodes, ["lane"], func, schema))


def _explode_tile_nodes() -> Column:
    return F.explode(F.concat("left", "right")).alias("node")


def _links(
    documents: DataFrame, tiles: DataFrame, nodes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return edges between components with the same connectivity as the tiles' similar pairs."""
    candidate_tiles = _map_tiles(
        stage(tiles.withColumn("weight", F.size("left") + F.size("right"))),
        nodes.select("node", "component", "n_shingles", "registers", "parity"),
        SKETCHES_PER_WORK_BUCKET,
        partial(screen_pairs, similarity),
        "home long, left array<long>, right array<long>, weight long",
    )
    candidate_nodes = nodes.join(
        candidate_tiles.select(_explode_tile_nodes()).distinct(), "node", "left_semi"
    )
    texts = fetch_texts(
        documents, stage(candidate_nodes.select("node", "component", *IDENTITY_COLUMNS))
    )
    verify_fn = partial(verify_pairs, similarity)
    return _map_tiles(
        candidate_tiles,
        texts,
        SHINGLES_PER_WORK_BUCKET,
        verify_fn,
        "node long, root long",
    )


def _assign_cluster_labels(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    nodes = stage(
        nodes.select("set_id", "node", "component", "group_size", *IDENTITY_COLUMNS)
    )
    representatives = stage(
        nodes.groupBy("component").agg(
            F.min(_id_sort_key("node")).alias("leader"),
            F.count("*").alias("group_size"),
        )
    )
    labelled_nodes = join_groups(
        nodes.withColumnRenamed("group_size", "copies"), representatives, ["component"]
    )
    set_labels = stage(
        labelled_nodes.select("set_id", "leader", F.col("copies").alias("group_size"))
    )
    columns = [*IDENTITY_COLUMNS, "n_shingles"]
    has_words = F.col("n_shingles") > 0
    clustered_df = join_groups(rows.filter(has_words), set_labels, ["set_id"]).select(
        *columns,
        F.col("leader.doc_id").alias("component_id"),
        (F.col("row_no") == F.col("leader.node")).alias("kept"),
    )
    return clustered_df.union(
        rows.filter(~has_words).select(*columns, "doc_id", F.lit(True))
    )
