"""Task-level steps of near-duplicate detection: sketch texts, then screen and verify pairs."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from clinilake.llm.arrays import (
    binary_array,
    split_by_weight,
    flatten_binary,
    list_array,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    run_offsets,
    run_sums,
)
from clinilake.llm.set_sketch import REGISTER_DTYPE, JointEstimate, build_sketches
from clinilake.llm.tasks import Columns, text_slices
from clinilake.llm.words import Words

_PARITY_BITS = 2048
_PAIRS_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class Similarity:
    """Jaccard similarity threshold and LSH parameters for near-duplicate detection.

    Texts match if their sets of ``shingle_words``-word shingles have a similarity of at least
    ``percent``. The number of LSH bands is derived from ``miss_chance``, the probability that a
    pair exactly at the threshold shares no band. More similar pairs are missed far less often.
    """

    percent: int = 80
    shingle_words: int = 5
    band_registers: int = 6
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.band_registers) < 1
        ):
            raise ValueError(
                "percent must lie in 1 to 100, and shingles and bands not be empty"
            )

    @property
    def bands(self) -> int:
        mismatch_prob = 1 - (self.percent / 100) ** self.band_registers
        return (
            math.ceil(math.log(self.miss_chance, mismatch_prob)) if mismatch_prob else 1
        )


def shingle_sets(words: Words, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A non-empty text with fewer than ``width`` words becomes a single shingle.
    """
    hashes = words.window_hashes(words.window_starts(width), width)
    runs = (
        np.sort(hashes[a:b])
        for a, b in pairwise(lengths_to_offsets(words.window_counts(width)))
    )
    sets = [run[run_offsets(run)[:-1]] for run in runs]
    for i in np.flatnonzero((words.lengths > 0) & (words.lengths < width)):
        word_hashes = words.entry_hashes[
            words.codes[words.offsets[i] : words.offsets[i + 1]]
        ]
        sets[i] = np.array([xxhash.xxh3_64_intdigest(word_hashes)], np.uint64)
    return sets


def sketch_texts(similarity: Similarity, texts: pa.Array) -> Columns:
    """Compute the size, digest, sketch registers and parity bitmap of each text's shingle set.

    The bitmap holds the parity of the shingle count in each hash bucket. The Hamming distance
    between two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    sets = shingle_sets(Words.split(texts), similarity.shingle_words)
    sizes = np.array(list(map(len, sets)))
    shingles = np.concatenate(sets)
    registers = build_sketches(
        shingles, sizes, similarity.bands * similarity.band_registers
    )
    parity = np.zeros((len(sets), _PARITY_BITS), np.uint8)
    buckets = lengths_to_run_ids(sizes) * _PARITY_BITS + (shingles % _PARITY_BITS).view(
        np.int64
    )
    np.add.at(parity.ravel(), buckets, np.uint8(1))
    return {
        "n_shingles": sizes,
        "set_id": [xxhash.xxh3_128_digest(shingle_set) for shingle_set in sets],
        "registers": _matrix_to_binary(registers),
        "parity": _matrix_to_binary(np.packbits(parity & 1, axis=1)),
    }


def _matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    return binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _binary_to_matrix(column: pa.ChunkedArray, dtype: np.dtype | type) -> np.ndarray:
    return flatten_binary(column, dtype)[0].reshape(len(column), -1)


def _iter_pair_batches(tiles: pa.Table, nodes: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the tiles' pairs in batches, each pair as a tile index and two ``nodes`` indices."""
    order = np.argsort(nodes)

    def flatten_side(name: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        node_ids = pc.list_flatten(tiles[name]).to_numpy()
        lengths = pc.list_value_length(tiles[name]).to_numpy().astype(np.int64)
        return (
            order[np.searchsorted(nodes, node_ids, sorter=order)],
            lengths_to_offsets(lengths),
            lengths,
        )

    (left, left_offsets, heights), (right, right_offsets, widths) = flatten_side(
        "left"
    ), flatten_side("right")
    is_diagonal = left[left_offsets[:-1]] == right[right_offsets[:-1]]
    pair_counts = heights * widths
    for start, end in pairwise(split_by_weight(pair_counts, _PAIRS_PER_BATCH)):
        tile = start + lengths_to_run_ids(pair_counts[start:end])
        cell = concat_ranges(np.zeros(end - start, np.int64), pair_counts[start:end])
        row, column = np.divmod(cell, widths[tile])
        pairs = np.stack(
            [tile, left[left_offsets[tile] + row], right[right_offsets[tile] + column]]
        )
        yield pairs[:, ~is_diagonal[tile] | (row < column)]


def screen_pairs(
    similarity: Similarity, tiles: pa.Table, sketches: pa.Table
) -> Iterator[Columns]:
    """Keep candidate pairs that span two components and pass the size, parity and sketch filters.

    A tile with a ``band`` skips pairs that already collided in an earlier band.
    """
    nodes, components, sizes = (
        sketches[n].to_numpy() for n in ("node", "component", "n_shingles")
    )
    registers = _binary_to_matrix(sketches["registers"], REGISTER_DTYPE)
    parity = _binary_to_matrix(sketches["parity"], np.uint64)
    homes = tiles["home"].to_numpy()
    bands = tiles["band"].to_numpy()
    percent = similarity.percent
    band_bytes = similarity.band_registers * REGISTER_DTYPE.itemsize
    for tile, a, b in _iter_pair_batches(tiles, nodes):
        min_size = np.minimum(sizes[a], sizes[b])
        max_size = np.maximum(sizes[a], sizes[b])
        mask = (components[a] != components[b]) & (100 * min_size >= percent * max_size)
        tile, a, b = tile[mask], a[mask], b[mask]

        hamming_distance = np.bitwise_count(parity[a] ^ parity[b]).sum(
            axis=1, dtype=np.int64
        )
        mask = hamming_distance * (100 + percent) <= (sizes[a] + sizes[b]) * (
            100 - percent
        )
        tile, a, b = tile[mask], a[mask], b[mask]

        registers_a = registers[a]
        registers_b = registers[b]
        band_matches = registers_a.view(f"V{band_bytes}") == registers_b.view(
            f"V{band_bytes}"
        )
        estimate = JointEstimate(registers_a, registers_b, sizes[a], sizes[b])
        mask = estimate.may_reach(percent / 100, similarity.miss_chance / 100)
        mask &= band_matches.argmax(axis=1) >= bands[tile]
        tile, a, b = tile[mask], a[mask], b[mask]

        offsets = run_offsets(tile * len(nodes) + a)
        run_starts = offsets[:-1]
        yield {
            "home": homes[tile[run_starts]],
            "left": list_array(nodes[a[run_starts]], np.arange(len(offsets))),
            "right": list_array(nodes[b], offsets),
            "weight": sizes[a[run_starts]] + run_sums(sizes[b], offsets),
        }


def verify_pairs(
    similarity: Similarity, tiles: pa.Table, texts: pa.Table
) -> Iterator[Columns]:
    """Check each pair's exact Jaccard similarity and merge matching components with union-find.

    Pairs that are already connected are skipped.
    """
    sets = [
        shingle_set
        for batch in texts.to_batches()
        for chunk in text_slices(batch)
        for shingle_set in shingle_sets(
            Words.split(chunk["text"]), similarity.shingle_words
        )
    ]
    components = texts["component"].to_pylist()
    parents = {component: component for component in components}

    def find_root(component: int) -> int:
        while parents[component] != component:
            parents[component] = parents[parents[component]]
            component = parents[component]
        return component

    for _, left_rows, right_rows in _iter_pair_batches(tiles, texts["node"].to_numpy()):
        for a, b in zip(left_rows.tolist(), right_rows.tolist()):
            min_root, max_root = sorted(
                (find_root(components[a]), find_root(components[b]))
            )
            if min_root != max_root:
                overlap = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                if 100 * overlap >= similarity.percent * (
                    len(sets[a]) + len(sets[b]) - overlap
                ):
                    parents[max_root] = min_root
    merged = [component for component, parent in parents.items() if parent != component]
    yield {"node": merged, "root": list(map(find_root, merged))}
