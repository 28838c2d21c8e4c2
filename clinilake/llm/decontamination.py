"""Find benchmark passages in documents with a prefix-filtered set join.

Each window of a benchmark item is a set of word shingles, ordered by ascending corpus frequency.
A document span that meets the containment threshold must include one of the first few, so only
that prefix is joined; for full containment it is the single rarest shingle. Each match determines
the window's alignment in the document. Length and position filters prune candidates that cannot
fit, and the rest are verified word for word.

Items often share windows, such as a common instruction. Windows are deduplicated, so each is
matched once and carries only a key for its set of items. These keys are resolved to item ids in
the last step, once per document.

Documents are never shuffled. A Bloom filter of bounded size drops shingles that have no match,
so the benchmark can be of any size.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinilake.llm.arrays import (
    list_array,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
)
from clinilake.llm.corpus import (
    identified,
    join_groups,
    join_salted,
    numbered,
    stage,
    select_texts,
    text_or_empty,
)
from clinilake.llm.tasks import Columns, map_batches, map_texts, text_slices
from clinilake.llm.words import LETTERS_AND_DIGITS, Words
from clinilake.operators.frames import collect_aggregates
from clinilake.operators.joins import estimated_bytes

SHINGLE_WORDS = 3

# The prefix and item set tables are broadcast up to this compressed size and shuffled above it.
BROADCAST_BYTES = 8 * 1024 * 1024

# Each shingle sets five bits in one 64-bit cell. The Bloom filter uses between 0.5 and 32 MB.
_BLOOM_BIT_SHIFTS = (0, 6, 12, 18, 24)
_MIN_CELLS, _MAX_CELLS = 1 << 16, 1 << 22


@dataclass(frozen=True)
class _Screen:
    """A blocked Bloom filter over a table's ``shingle`` hashes, with their ``width`` values."""

    cells: Broadcast
    widths: Sequence[int]

    @classmethod
    def over(cls, shingles: DataFrame) -> "_Screen":
        stats = collect_aggregates(
            shingles, count=F.count("*"), widths=F.collect_set("width")
        )
        cells = np.zeros(min(max(stats["count"], _MIN_CELLS), _MAX_CELLS), np.int64)
        masks = [
            F.expr(f"shiftleft(1L, int((shingle >> {shift}) & 63))")
            for shift in _BLOOM_BIT_SHIFTS
        ]
        cell_bits = (
            shingles.groupBy(
                (F.shiftrightunsigned("shingle", 32) % len(cells)).alias("cell")
            )
            .agg(F.bit_or(reduce(Column.bitwiseOR, masks)).alias("bits"))
            .toArrow()
        )
        cells[cell_bits["cell"].to_numpy()] = cell_bits["bits"].to_numpy()
        cells_broadcast = shingles.sparkSession.sparkContext.broadcast(
            cells.view(np.uint64)
        )
        return cls(cells_broadcast, stats["widths"] or [SHINGLE_WORDS])

    def passing(self, words: Words) -> np.ndarray:
        """Return the positions (ascending), hashes and widths of shingles that pass the filter."""
        cells, candidates = self.cells.value, []
        for width in self.widths:
            starts = words.window_starts(width)
            hashes = words.window_hashes(starts, width)
            bits = cells[(hashes >> 32) % np.uint64(len(cells))]
            for shift in _BLOOM_BIT_SHIFTS:
                passed = np.flatnonzero((bits >> ((hashes >> shift) & 63)) & 1)
                starts = starts[passed]
                hashes = hashes[passed]
                bits = bits[passed]
            candidates.append(
                np.stack([starts, hashes.view(np.int64), np.full_like(starts, width)])
            )
        shingles = np.hstack(candidates)
        return shingles[:, np.argsort(shingles[0])]


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    containment_percent: int = 100,
    contaminated_percent: int = 5,
) -> DataFrame:
    """Flag the words in each document that are covered by a matching benchmark window.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of letters, digits and non-ASCII
    characters, with A-Z lowercased. A window is ``window`` consecutive words of an item, or the
    entire item if it is shorter. It matches a span of equal length that has at least
    ``containment_percent`` of its shingles at the same offsets; 100 requires an exact match.

    Returns one row per input row: ``doc_id``, ``text_hash``, ``n_words``, ``n_hit``, the ``spans``
    of matched words (zero-based, end-exclusive), the sorted ``item_ids``, and ``contaminated``,
    which is true if at least one word and at least ``contaminated_percent`` of all words match.

    Null or empty texts have no words, and long texts are never truncated. Rows are evaluated
    independently, regardless of their ids. An item with a null id still matches but is not listed,
    and a duplicate item is listed once. An empty benchmark matches nothing, an empty corpus
    returns no rows, and other columns are ignored.
    """
    if window < 1 or not 0 < containment_percent <= 100:
        raise ValueError(
            "a window needs a word, and containment must lie in 1 to 100 percent"
        )
    windows, item_sets = _distinct_windows(benchmark, window)
    shingles = windows.select(
        "item_set",
        "words",
        (F.size("words") - F.size("shingles") + 1).alias("width"),
        F.posexplode("shingles").alias("offset", "shingle"),
    )
    prefixes = stage(
        _select_prefix_shingles(
            shingles,
            _compute_shingle_frequencies(documents, shingles),
            containment_percent,
        )
    )
    scanned = numbered(
        map_texts(
            identified(documents),
            partial(_find_candidate_shingles, _Screen.over(prefixes), window),
            "n_words long, probes array<struct<"
            "shingle: long, position: long, context_start: long, context: array<string>>>",
        )
    )
    hits = _resolve_item_ids(
        stage(_merge_spans(_find_occurrences(scanned, prefixes))), item_sets
    )
    n_hit = F.coalesce("n_hit", F.lit(0))
    is_contaminated = (n_hit > 0) & (
        100 * n_hit >= contaminated_percent * F.col("n_words")
    )
    return scanned.join(hits, "row_no", "left").select(
        "doc_id",
        "text_hash",
        "n_words",
        n_hit.alias("n_hit"),
        *[F.coalesce(name, F.array()).alias(name) for name in ("spans", "item_ids")],
        is_contaminated.alias("contaminated"),
    )


def _distinct_windows(benchmark: DataFrame, window: int) -> tuple[DataFrame, DataFrame]:
    """Return the distinct windows with their ``item_set``, and each set's ``item_id`` values.

    A set is keyed by a 128-bit XOR of its item hashes, which avoids collecting its items.
    """
    windowed = map_texts(
        benchmark.select("item_id", text_or_empty()),
        partial(_extract_windows, window),
        "windows array<struct<words: array<string>, shingles: array<long>>>",
    )
    item_windows = stage(windowed.select("item_id", F.inline("windows")).distinct())
    digest_parts = (
        F.hex(F.bit_xor(F.xxhash64(F.lit(seed), "item_id"))) for seed in range(2)
    )
    windows = stage(
        item_windows.groupBy("words", "shingles").agg(
            F.concat_ws("-", *digest_parts).alias("item_set"),
            F.count("*").alias("group_size"),
        )
    )
    representatives = stage(windows.drop("shingles").dropDuplicates(["item_set"]))
    non_null_items = item_windows.select("words", "item_id").dropna()
    return windows, stage(
        join_groups(non_null_items, representatives, ["words"]).select(
            "item_set", "item_id"
        )
    )


def _join_benchmark(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    key_loads: DataFrame,
    salt_columns: Sequence[str],
) -> DataFrame:
    """Join corpus rows to a staged benchmark table, by broadcast if small, else with salting."""
    if estimated_bytes(lookup) <= BROADCAST_BYTES:
        return df.join(F.broadcast(lookup), key)
    return join_salted(df, lookup, key, key_loads, salt_columns)


def _compute_shingle_frequencies(
    documents: DataFrame, shingles: DataFrame
) -> DataFrame:
    """Count the occurrences of each benchmark shingle across the corpus."""
    count_fn = partial(_count_shingles, _Screen.over(shingles))
    counts = map_batches(
        select_texts(documents).select("text"), count_fn, "shingle long, frequency long"
    )
    return counts.groupBy("shingle").agg(F.sum("frequency").alias("frequency"))


def _select_prefix_shingles(
    shingles: DataFrame, frequencies: DataFrame, percent: int
) -> DataFrame:
    """Select each window's ``may_lack + 1`` rarest shingles, then drop those not in the corpus."""
    num_shingles = F.size("words") - F.col("width") + 1
    rarest_first = Window.partitionBy("words").orderBy(
        F.asc_nulls_first("frequency"), "shingle", "offset"
    )
    return (
        shingles.join(frequencies, "shingle", "left")
        .withColumn("may_lack", F.floor(num_shingles * (100 - percent) / 100))
        .withColumn("rank", F.row_number().over(rarest_first))
        .filter(
            (F.col("rank") <= F.col("may_lack") + 1) & F.col("frequency").isNotNull()
        )
        .drop("rank")
    )


def _find_occurrences(scanned: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return ``row_no``, ``start``, ``end`` and ``item_set`` for every verified occurrence."""
    length, width = F.size("words"), F.col("width")
    start = F.col("position") - F.col("offset")
    in_bounds = (length <= F.col("n_words")) & start.between(
        0, F.col("n_words") - length
    )
    span = F.slice("context", (start - F.col("context_start") + 1).cast("int"), length)
    mismatches = F.filter(
        F.sequence(F.lit(1), length - width + 1),
        lambda pos: F.slice(span, pos, width) != F.slice("words", pos, width),
    )
    is_fuzzy_match = (F.col("may_lack") > 0) & (F.size(mismatches) <= F.col("may_lack"))
    probes = scanned.select("row_no", "n_words", F.inline("probes"))
    key_loads = prefixes.groupBy("shingle").agg(F.sum("frequency").alias("load"))
    return (
        _join_benchmark(probes, prefixes, "shingle", key_loads, ["row_no", "position"])
        .filter(F.when(in_bounds, (span == F.col("words")) | is_fuzzy_match))
        .select(
            "row_no", start.alias("start"), (start + length).alias("end"), "item_set"
        )
    )


def _merge_spans(occurrences: DataFrame) -> DataFrame:
    """Merge each document's overlapping occurrences. No group covers more than one document."""
    by_position = Window.partitionBy("row_no").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        by_position.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        occurrences.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("span", F.count_if("opens").over(by_position))
        .groupBy("row_no", "span")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.collect_set("item_set").alias("sets"),
        )
        .groupBy("row_no")
        .agg(
            F.sum(F.col("end") - F.col("start")).alias("n_hit"),
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
            F.array_distinct(F.flatten(F.collect_list("sets"))).alias("item_sets"),
        )
    )


def _resolve_item_ids(hits: DataFrame, item_sets: DataFrame) -> DataFrame:
    """Replace each document's distinct ``item_sets`` with their sorted union, ``item_ids``."""
    doc_sets = hits.select("row_no", F.explode("item_sets").alias("item_set"))
    doc_counts, set_sizes = (
        df.groupBy("item_set").count() for df in (doc_sets, item_sets)
    )
    key_loads = doc_counts.toDF("item_set", "uses").join(set_sizes, "item_set")
    key_loads = key_loads.withColumn("load", F.col("uses") * F.col("count"))
    grouped = _join_benchmark(
        doc_sets, item_sets, "item_set", key_loads, ["row_no"]
    ).groupBy("row_no")
    doc_item_ids = grouped.agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    return hits.drop("item_sets").join(doc_item_ids, "row_no", "left")


def _extract_windows(window: int, texts: pa.Array) -> Columns:
    words = Words.split(texts, LETTERS_AND_DIGITS)
    windows_per_item = np.maximum(words.window_counts(window), words.lengths > 0)
    starts = concat_ranges(words.offsets[:-1], windows_per_item)
    lengths = np.minimum(words.lengths, window)[lengths_to_run_ids(windows_per_item)]
    widths = np.minimum(lengths, SHINGLE_WORDS)
    num_shingles = lengths - widths + 1
    positions = concat_ranges(starts, num_shingles)
    hashes = np.empty(num_shingles.sum(), np.uint64)
    for width in np.unique(widths).tolist():
        mask = np.repeat(widths == width, num_shingles)
        hashes[mask] = words.window_hashes(positions[mask], width)
    columns = {
        "words": words.lists(
            concat_ranges(starts, lengths), lengths_to_offsets(lengths)
        ),
        "shingles": list_array(hashes.view(np.int64), lengths_to_offsets(num_shingles)),
    }
    windows = pa.StructArray.from_arrays(list(columns.values()), list(columns))
    return {"windows": list_array(windows, lengths_to_offsets(windows_per_item))}


def _count_shingles(screen: _Screen, batch: pa.RecordBatch) -> Iterator[Columns]:
    for chunk in text_slices(batch):
        _, hashes, _ = screen.passing(Words.split(chunk["text"], LETTERS_AND_DIGITS))
        shingles, frequencies = np.unique(hashes, return_counts=True)
        yield {"shingle": shingles, "frequency": frequencies}


def _find_candidate_shingles(screen: _Screen, window: int, texts: pa.Array) -> Columns:
    """Return each text's candidate prefix shingles, with the context words a window could cover."""
    words = Words.split(texts, LETTERS_AND_DIGITS)
    positions, hashes, widths = screen.passing(words)
    # A shingle shorter than SHINGLE_WORDS spans its entire window.
    max_lengths = np.where(widths < SHINGLE_WORDS, widths, window)
    text_indices = words.text_at(positions)
    text_starts = words.offsets[text_indices]
    starts = np.maximum(positions + widths - max_lengths, text_starts)
    lengths = (
        np.minimum(positions + max_lengths, words.offsets[text_indices + 1]) - starts
    )
    columns = {
        "shingle": hashes,
        "position": positions - text_starts,
        "context_start": starts - text_starts,
        "context": words.lists(
            concat_ranges(starts, lengths), lengths_to_offsets(lengths)
        ),
    }
    probes = pa.StructArray.from_arrays(list(columns.values()), list(columns))
    return {
        "n_words": words.lengths,
        "probes": list_array(probes, np.searchsorted(positions, words.offsets)),
    }
