"""Level-wise (Apriori-style) frequent itemset mining over basket-item pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinilake.operators.frames import union_all
from clinilake.operators.joins import broadcast_if_small, skew_join
from clinilake.sources.scratch import IterationStore, materialize

# Larger baskets are salted across several lanes so that no single task extends all their itemsets.
ITEMS_PER_LANE = 64


def find_frequent_itemsets(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Return each sorted ``items`` set in at least ``min_support`` baskets, with its exact ``freq``.

    ``basket_items`` holds distinct ``basket_id`` and ``item`` pairs. Only frequent itemsets are
    extended, so the cost scales with the result size rather than the number of subsets per basket.
    """
    lane_counts = basket_items.groupBy("basket_id").agg(
        F.ceil(F.count("*") / ITEMS_PER_LANE).alias("lanes")
    )
    candidates = materialize(
        skew_join(basket_items, lane_counts, "basket_id")
        .withColumn("items", F.array("item"))
        .drop("item")
    )
    store, levels = IterationStore(), []
    while True:
        support_counts = candidates.groupBy("items").agg(F.count("*").alias("freq"))
        levels.append(materialize(support_counts.filter(F.col("freq") >= min_support)))
        # A frequent itemset of size k + 1 requires k + 1 frequent subsets of size k.
        if levels[-1].count() <= len(levels):
            return union_all(levels)
        frequent = candidates.join(broadcast_if_small(levels[-1]), "items", "left_semi")
        candidates = _generate_candidates(store.save(frequent))


def _generate_candidates(occurrences: DataFrame) -> DataFrame:
    """Merge each pair of frequent itemsets in a basket that differ only in their last item."""
    prefixed = occurrences.select(
        "basket_id",
        "lanes",
        F.slice("items", 1, F.size("items") - 1).alias("stem"),
        F.element_at("items", -1).alias("last"),
    )
    assigned_lane = F.pmod(F.xxhash64("stem", "last"), "lanes")
    all_lanes = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)).alias("lane")
    extensions = prefixed.select(
        "basket_id", "stem", F.col("last").alias("next"), all_lanes
    )
    return (
        prefixed.withColumn("lane", assigned_lane)
        .join(extensions, ["basket_id", "stem", "lane"])
        .filter(F.col("last") < F.col("next"))
        .select(
            "basket_id",
            "lanes",
            F.concat("stem", F.array("last", "next")).alias("items"),
        )
    )
