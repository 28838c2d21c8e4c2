"""Exact substring deduplication: remove passages that already occur in an earlier document.

1. A corpus-wide pass over window fingerprints finds duplicate windows and their first occurrences.
2. Duplicate windows that always occur consecutively are merged into passages, whose text is
   extracted from the first document that contains them.
3. Matching is partitioned by block of documents: each block compiles its candidate passages into
   Aho-Corasick automata and streams all its documents through them. Every removal is therefore
   based on a byte-exact match, and a document is only scanned by its own block's automata.

A 64-bit fingerprint collision cannot cause a false removal. At worst, one window is missed.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinilake.llm.arrays import (
    split_by_weight,
    flatten_binary,
    list_array,
    lengths_to_offsets,
    pack_by_key,
    concat_ranges,
    factorize_keys,
    run_sums,
)
from clinilake.llm.blocks import (
    BLOCK_BYTES,
    Block,
    Census,
    KeySelector,
    stage_blocks,
    get_num_tasks,
)
from clinilake.llm.corpus import broadcast_if_few_rows, hash_bucket, stage, select_texts
from clinilake.llm.tasks import Columns, map_cogroups, map_groups
from clinilake.operators.frames import collect_aggregates

# An automaton uses about 60 bytes of memory per byte of passage text.
MAX_AUTOMATON_BYTES = 1024 * 1024

# Per-block window flags: the window starts a passage; it recurs in a later document of the block.
_OPENS, _RECURS = 1, 2

_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, "
    "removed array<struct<start: long, end: long>>, text string"
)


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 13,
    waves: int = 3,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also occurs under a smaller ``doc_id``.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` ranges of
    word positions (zero-based, end exclusive) and ``text``, the remaining words joined by single
    spaces. Words are split on ASCII whitespace and compared without normalization. Increasing
    ``waves`` reduces disk usage.

    Null or empty texts have no words, and long texts are never truncated. Rows with the same id are
    not deduplicated against each other, and rows with a null id are excluded from matching. Empty
    input returns no rows, and other columns are ignored.
    """
    if window < 2:
        raise ValueError("a window must have at least two words")
    blocks = stage_blocks(select_texts(documents), False, block_bytes)
    links = Census.sized_for(blocks, 1, waves).take(
        blocks,
        partial(_emit_windows, window),
        ["doc_ids", "positions", "flags"],
        _link_to_first_occurrence,
        "target long, positions binary, flags binary, sources binary, origins binary",
    )
    span_schema = "target long, block long, start long, length long"
    num_tasks = get_num_tasks(blocks)
    passages = stage(
        map_groups(
            links,
            "target",
            partial(_merge_consecutive_windows, window),
            span_schema,
            num_tasks,
        )
    )
    patterns = stage(_attach_passage_text(passages, blocks)).withColumnRenamed(
        "target", "block"
    )
    return map_cogroups(
        blocks, patterns, ["block"], _remove_passages, _RESULT_SCHEMA, num_tasks
    )


def _attach_passage_text(passages: DataFrame, blocks: DataFrame) -> DataFrame:
    """Extract the text of each passage from its source block.

    To limit skew, a block that is the source of common passages is replicated across salt values
    (``lane``), so that none gets more than twice the passages or words of the average block.
    """
    totals = collect_aggregates(passages, passages=F.count("*"), words=F.sum("length"))
    load_fraction = F.greatest(
        F.count("*") / totals["passages"], F.sum("length") / totals["words"]
    )
    salt_counts = passages.groupBy("block").agg(
        F.ceil(load_fraction * blocks.count() / 2).alias("lanes")
    )
    skewed_blocks = broadcast_if_few_rows(stage(salt_counts.filter(F.col("lanes") > 1)))
    num_salts = F.coalesce("lanes", F.lit(1))
    salted_passages = passages.join(skewed_blocks, "block", "left").withColumn(
        "lane", hash_bucket(num_salts, "target")
    )
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    replicated_blocks = blocks.join(skewed_blocks, "block", "left").withColumn(
        "lane", all_salts
    )
    schema = "target long, first_id long, passage binary"
    num_tasks = get_num_tasks(blocks)
    return map_cogroups(
        salted_passages,
        replicated_blocks,
        ["block", "lane"],
        _extract_passages,
        schema,
        num_tasks,
    )


def _non_null_doc_ids(block: Block) -> np.ndarray:
    """Return the block's non-null document ids. Those rows come first in a block."""
    return block.rows["doc_id"].drop_null().to_numpy()


def _emit_windows(
    window: int, block: Block, is_due: KeySelector
) -> dict[str, np.ndarray]:
    """Return the first occurrence in this block of each distinct window selected by ``is_due``."""
    words, ids = block.words, _non_null_doc_ids(block)
    doc_ids = np.repeat(ids, words.window_counts(window)[: len(ids)])
    starts = words.window_starts(window)[: len(doc_ids)]
    fingerprints = words.window_hashes(starts, window)
    unique_idx, key_codes = factorize_keys(fingerprints)
    first_idx = unique_idx[key_codes]

    # A passage must occur in full wherever one of its windows does. A new one therefore starts at
    # each window where a document enters the run of first occurrences, and after each exit.
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (np.diff(starts) != 1) | (np.diff(first_idx) != 1)
    flags = np.zeros(len(starts) + 1, np.uint8)
    flags[first_idx[is_boundary[:-1]]] = flags[first_idx[is_boundary[1:]] + 1] = _OPENS
    flags[first_idx[doc_ids > doc_ids[first_idx]]] |= _RECURS
    selected = np.flatnonzero(
        (first_idx == np.arange(len(first_idx))) & is_due(fingerprints)
    )
    return {
        "prints": fingerprints[selected],
        "doc_ids": doc_ids[selected],
        "positions": starts[selected].astype(np.int32),
        "flags": flags[selected],
    }


def _link_to_first_occurrence(reports: pa.Table) -> Iterator[Columns]:
    """Link each duplicate window to its first occurrence in the corpus, grouped by target block."""
    fingerprints, offsets = flatten_binary(reports["prints"], np.uint64)
    doc_ids, _ = flatten_binary(reports["doc_ids"], np.int64)
    positions, _ = flatten_binary(reports["positions"], np.int32)
    flags, _ = flatten_binary(reports["flags"], np.uint8)
    block_ids = np.repeat(reports["block"].to_numpy(), np.diff(offsets))

    unique_idx, key_codes = factorize_keys(fingerprints)
    min_doc_ids = np.full(len(unique_idx), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, key_codes, doc_ids)
    is_first = doc_ids == min_doc_ids[key_codes]
    first_idx = np.empty(len(unique_idx), np.int64)
    first_idx[key_codes[is_first]] = np.flatnonzero(is_first)
    duplicate_idx = np.flatnonzero(~is_first | (flags & _RECURS > 0))
    source_idx = first_idx[key_codes[duplicate_idx]]
    yield pack_by_key(
        "target",
        block_ids[duplicate_idx],
        positions=positions[duplicate_idx],
        flags=flags[duplicate_idx],
        sources=block_ids[source_idx],
        origins=positions[source_idx],
    )


def _merge_consecutive_windows(window: int, links: pa.Table) -> Iterator[Columns]:
    """Merge windows into passages where they are consecutive in both target and source blocks."""
    positions, _ = flatten_binary(links["positions"], np.int32)
    order = np.argsort(positions)
    source_blocks = flatten_binary(links["sources"], np.int64)[0][order]
    source_positions = flatten_binary(links["origins"], np.int32)[0][order]
    is_start = flatten_binary(links["flags"], np.uint8)[0][order] & _OPENS > 0
    is_start[0] = True
    is_start[1:] |= np.diff(positions[order]) != 1
    is_start[1:] |= (np.diff(source_positions) != 1) | (np.diff(source_blocks) != 0)
    start_idx = np.flatnonzero(is_start)
    yield {
        "block": source_blocks[start_idx],
        "start": source_positions[start_idx],
        "length": np.diff(start_idx, append=len(is_start)) + window - 1,
        "target": links["target"][0].as_py(),
    }


def _extract_passages(wanted: pa.Table, source: pa.Table) -> Iterator[Columns]:
    block = Block.read(source["content"][0])
    starts = wanted["start"].to_numpy()
    lengths = wanted["length"].to_numpy()
    yield {
        "target": wanted["target"].to_numpy(),
        "first_id": _non_null_doc_ids(block)[block.words.text_at(starts)],
        "passage": block.words.joined(
            concat_ranges(starts, lengths), lengths_to_offsets(lengths)
        ),
    }


def _to_space_delimited(text: bytes) -> str:
    """Decode one character per byte and pad with spaces so that only whole words can match."""
    return f" {text.decode('latin-1')} "


def _find_occurrences(
    passages: pa.ChunkedArray, block_text: str
) -> Iterator[np.ndarray]:
    """For each automaton, yield the last character offset and passage index of every match."""
    texts = passages.to_numpy()
    sizes = pc.binary_length(passages).to_numpy()
    for start, end in pairwise(split_by_weight(sizes, MAX_AUTOMATON_BYTES)):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for passage_idx in range(start, end):
            automaton.add_word(_to_space_delimited(texts[passage_idx]), passage_idx)
        automaton.make_automaton()
        yield np.fromiter(
            chain.from_iterable(automaton.iter(block_text)), np.int64
        ).reshape(-1, 2).T


def _duplicate_word_mask(block: Block, patterns: pa.Table) -> np.ndarray:
    """Return a mask of the words covered by a passage from a document with a smaller id."""
    words, ids = block.words, _non_null_doc_ids(block)
    num_words = words.offsets[len(ids)]
    block_text = _to_space_delimited(
        words.joined(np.arange(num_words), np.array([0, num_words]))[0].as_py()
    )
    space_offsets = lengths_to_offsets(
        pc.binary_length(words.vocabulary).to_numpy()[words.codes] + 1
    )
    lengths = pc.count_substring(patterns["passage"], " ").to_numpy() + 1
    first_ids = patterns["first_id"].to_numpy()
    coverage_deltas = np.zeros(len(words.codes) + 1, np.int64)
    for end_offsets, passage_idx in _find_occurrences(patterns["passage"], block_text):
        ends = np.searchsorted(space_offsets, end_offsets)
        starts = ends - lengths[passage_idx]
        doc_idx = words.text_at(starts)
        is_duplicate = (ends <= words.offsets[doc_idx + 1]) & (
            ids[doc_idx] > first_ids[passage_idx]
        )
        np.add.at(coverage_deltas, starts[is_duplicate], 1)
        np.subtract.at(coverage_deltas, ends[is_duplicate], 1)
    return np.cumsum(coverage_deltas[:-1]) > 0


def _ranges_per_text(mask: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a word mask to ``[start, end)`` ranges per text, relative to its first word."""
    padded_mask = np.insert(mask, offsets[1:], False)
    padded_offsets = offsets + np.arange(len(offsets))
    edges = np.flatnonzero(np.diff(padded_mask, prepend=False)).reshape(-1, 2)
    range_offsets = np.searchsorted(edges[:, 0], padded_offsets)
    starts, ends = edges.T - np.repeat(padded_offsets[:-1], np.diff(range_offsets))
    return list_array(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]), range_offsets
    )


def _remove_passages(stored: pa.Table, patterns: pa.Table) -> Iterator[Columns]:
    block = Block.read(stored["content"][0])
    words = block.words
    is_duplicate = _duplicate_word_mask(block, patterns)
    n_removed = run_sums(is_duplicate, words.offsets)
    yield {
        "doc_id": block.rows["doc_id"],
        "n_words": words.lengths,
        "n_removed": n_removed,
        "removed": _ranges_per_text(is_duplicate, words.offsets),
        "text": words.joined(
            np.flatnonzero(~is_duplicate), lengths_to_offsets(words.lengths - n_removed)
        ),
    }
