"""Exact edit-distance self-join that avoids all-pairs comparison within large blocks.

If a text is split into k + 1 segments, any text within k edits contains one of those segments
unchanged at a nearby position (Li et al., Pass-Join, 2011). Texts are therefore compared only if
they share a bucket keyed by such a segment. Removing that segment from two matching texts leaves
remainders that are also within k edits, so oversized buckets are split recursively on the remainders.

Bucketing replicates each text many times, so all-pairs comparison is cheaper for small blocks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinilake.operators.frames import union_all
from clinilake.operators.joins import broadcast_if_small, skew_join
from clinilake.sources.scratch import materialize

# A bucket is compared directly if that takes at most this many comparisons per entry, which
# is roughly the cost of shuffling the entry into finer buckets.
COMPARISONS_PER_ENTRY = 512


def find_similar_pairs(texts: DataFrame, max_edits: int) -> DataFrame:
    """Return each pair of distinct texts in the same block within ``max_edits`` edits, once.

    ``texts`` has non-null ``id``, ``block`` and ``text``, with ``text`` unique within a block.
    Returns ``id_a``, ``id_b`` and ``distance``. An edit inserts, deletes or substitutes one code point.
    """
    with_bitmask = texts.withColumn("letters", _char_bitmask("text"))
    blocks_to_split = broadcast_if_small(
        materialize(_find_blocks_to_split(texts, max_edits))
    )
    candidates = [
        _candidate_pairs_in_blocks(
            with_bitmask.join(blocks_to_split, "block", "anti"), max_edits
        ),
        _candidate_pairs_in_buckets(
            _assign_buckets(
                with_bitmask.join(blocks_to_split, "block", "semi"), max_edits
            )
        ),
    ]
    return _filter_by_edit_distance(union_all(candidates), max_edits)


def _find_blocks_to_split(texts: DataFrame, max_edits: int) -> DataFrame:
    """Return the blocks that are too large for all-pairs comparison or contain duplicate ids."""
    entries_per_text = max_edits + 2
    block_stats = texts.groupBy("block").agg(
        F.count("*").alias("texts"), F.count_distinct("id").alias("ids")
    )
    is_large = F.col("texts") > COMPARISONS_PER_ENTRY * entries_per_text
    return block_stats.filter(is_large | (F.col("ids") < F.col("texts"))).select(
        "block"
    )


def _assign_buckets(texts: DataFrame, max_edits: int) -> DataFrame:
    """Assign texts to buckets, splitting repeatedly until no bucket needs further splitting."""
    # Emit each text once as the shorter side of a pair, and once as the longer side for each
    # possible length difference.
    roles = [(True, 0), *[(False, length_diff) for length_diff in range(max_edits + 1)]]
    role_structs = [
        F.struct(F.lit(s).alias("is_shorter"), F.lit(n).alias("surplus"))
        for s, n in roles
    ]
    entries = (
        texts.select("*", F.col("text").alias("rest"), F.inline(F.array(*role_structs)))
        .withColumn("bucket", F.xxhash64("block", _shorter_length()))
        .filter(_shorter_length() >= 0)
    )
    finalized = []
    while True:
        bucketed = materialize(
            _flag_oversized_buckets(_split(entries, max_edits), max_edits)
        )
        finalized.append(bucketed.filter(~F.col("is_crowded")))
        oversized = bucketed.filter("is_crowded")
        if oversized.isEmpty():
            return union_all(finalized)
        # Deduplicate: repeated characters can put a text in a bucket twice, and each split would
        # multiply the duplicates.
        entries = oversized.distinct()


def _char_bitmask(text: str) -> Column:
    """Return a 64-bit mask of the code points in ``text``. One edit clears at most one bit."""

    def set_bit(mask: Column, char: Column) -> Column:
        bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.ascii(char))
        return mask.bitwiseOR(bit)

    return F.aggregate(F.split(text, ""), F.lit(0).cast("bigint"), set_bit)


def _shorter_length() -> Column:
    return F.length("rest") - F.col("surplus")


def _split(entries: DataFrame, max_edits: int) -> DataFrame:
    """Explode each entry into one sub-bucket per segment, removing that segment from ``rest``."""
    segment = F.col("segment")
    length_diff = F.col("surplus")

    def segment_offset(index: Column) -> Column:
        return F.floor(index * _shorter_length() / (max_edits + 1)).cast("int")

    # At least one matching segment has no more edits on each side than segments on that side.
    edits_after = max_edits - segment
    shifts = F.sequence(
        F.greatest(-segment, length_diff - edits_after),
        F.least(segment, length_diff + edits_after),
    )
    start, end = F.col("start"), F.col("end")
    segment_text = F.substr("rest", start + 1, end - start)
    return (
        entries.withColumn("segment", F.explode(F.sequence(F.lit(0), F.lit(max_edits))))
        .withColumn(
            "shift",
            F.explode(F.when(F.col("is_shorter"), F.lit([0])).otherwise(shifts)),
        )
        .withColumn("start", segment_offset(segment) + F.col("shift"))
        .withColumn("end", segment_offset(segment + 1) + F.col("shift"))
        .filter((start >= 0) & (end <= F.length("rest")))
        .select(
            "id",
            "block",
            "text",
            "letters",
            "is_shorter",
            "surplus",
            F.xxhash64("bucket", "segment", segment_text).alias("bucket"),
            F.concat(F.left("rest", start), F.substr("rest", end + 1)).alias("rest"),
        )
    )


def _flag_oversized_buckets(entries: DataFrame, max_edits: int) -> DataFrame:
    """Keep entries whose bucket can yield a pair, and flag buckets that must be split again.

    Remainders of at most ``max_edits`` code points cannot be split further. Those texts are
    otherwise identical, so they are matches or near matches and few comparisons are wasted.
    """
    shorter_count = F.count_if("is_shorter")
    longer_count = F.count_if(~F.col("is_shorter"))
    bucket_stats = entries.groupBy("bucket").agg(
        F.least(shorter_count, longer_count).alias("fewer"),
        (F.min("id") != F.max("id")).alias("is_mixed"),
        (F.max(_shorter_length()) > max_edits).alias("can_split"),
    )
    is_oversized = (F.col("fewer") > COMPARISONS_PER_ENTRY) & F.col("can_split")
    candidate_buckets = bucket_stats.filter(F.col("is_mixed") & (F.col("fewer") > 0))
    return skew_join(
        entries,
        candidate_buckets.select("bucket", is_oversized.alias("is_crowded")),
        "bucket",
    )


def _with_column_suffix(texts: DataFrame, name: str) -> DataFrame:
    columns = ("id", "text", "letters", "length", "surplus")
    return texts.withColumnsRenamed({column: f"{column}_{name}" for column in columns})


def _candidate_pairs_in_blocks(texts: DataFrame, max_edits: int) -> DataFrame:
    """Pair texts of similar length within each block, with the shorter text as ``a``."""
    with_length = texts.withColumn("length", F.length("text"))
    length_diff = F.col("length_b") - F.col("length_a")
    return (
        _with_column_suffix(with_length, "a")
        .join(_with_column_suffix(with_length, "b"), "block")
        .filter(length_diff.between(0, max_edits))
        .filter((length_diff > 0) | (F.col("id_a") < F.col("id_b")))
    )


def _candidate_pairs_in_buckets(entries: DataFrame) -> DataFrame:
    """Pair texts that share a bucket, with the shorter text as ``a``."""

    def select_side(is_shorter: bool, name: str) -> DataFrame:
        side_df = entries.filter(F.col("is_shorter") == is_shorter)
        return _with_column_suffix(
            side_df.select("bucket", "block", "id", "text", "letters", "surplus"), name
        )

    # Equal-length texts match in both directions; keep only the pair with the lower id first.
    is_canonical_pair = (F.col("surplus_b") > 0) | (F.col("id_a") < F.col("id_b"))
    return (
        select_side(True, "a")
        .join(select_side(False, "b"), ["bucket", "block"])
        .filter(is_canonical_pair)
    )


def _filter_by_edit_distance(pairs: DataFrame, max_edits: int) -> DataFrame:
    def passes_bitmask_filter(left_col: str, right_col: str) -> Column:
        return (
            F.bit_count(F.col(left_col).bitwiseAND(F.bitwise_not(right_col)))
            <= max_edits
        )

    return (
        pairs.filter(passes_bitmask_filter("letters_a", "letters_b"))
        .filter(passes_bitmask_filter("letters_b", "letters_a"))
        .select(
            "id_a",
            "id_b",
            F.levenshtein("text_a", "text_b", max_edits).alias("distance"),
        )
        .filter(F.col("distance") > 0)
        .distinct()
    )
