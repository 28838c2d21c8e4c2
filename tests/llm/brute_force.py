"""Brute-force reference implementations used to verify the operators."""

import re
from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations

import numpy as np

from tests.llm.support import ascii_lower, split_words


def best_fit_loads(sizes: Sequence[int], capacity: int) -> list[int]:
    """Return the sorted bin loads produced by best-fit decreasing bin packing."""
    loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in loads if load + size <= capacity), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + size)
    return sorted(loads)


def benchmark_hits(
    documents: Sequence[tuple], items: Sequence[tuple], window: int = 13
) -> list:
    """Return each document's id, word count, matched word count and matching benchmark item ids."""

    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    ngram_index, results = defaultdict(set), []
    for item_id, item_words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(item_words) - window + 1, bool(item_words))):
            ngram_index[item_words[start : start + window]].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in documents):
        matched_positions, matched_items = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in ngram_index:
                    matched_positions.update(range(start, start + length))
                    matched_items |= ngram_index[words[start : start + length]]
        results.append(
            (doc_id, len(words), len(matched_positions), sorted(matched_items - {None}))
        )
    return results


def linked_components(texts: Sequence[str], threshold_percent: int) -> list[int]:
    """Label each text with the smallest index in its connected component of near-duplicates.

    Texts are linked by the Jaccard similarity of their shingles and must have at least five words.
    """
    tokenized = (split_words(ascii_lower(text)) for text in texts)
    shingles = [set(zip(*(words[shift:] for shift in range(5)))) for words in tokenized]
    components = list(range(len(shingles)))
    for a, b in combinations(range(len(shingles)), 2):
        overlap = len(shingles[a] & shingles[b])
        if 100 * overlap >= threshold_percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            low, high = sorted((components[a], components[b]))
            if low != high:
                components = [low if label == high else label for label in components]
    return components


def periodic_runs(words: Sequence, min_length: int = 12) -> list[tuple[int, int, int]]:
    """Return each run's start, length and period by comparing the text with itself at every lag."""
    vocabulary, periods = {}, {}
    codes = np.array(
        [vocabulary.setdefault(word, len(vocabulary)) for word in words], np.int32
    )
    for period in range(1, len(codes) // 2 + 1):
        matches = codes[:-period] == codes[period:]
        if np.count_nonzero(matches) >= period:
            edges = np.flatnonzero(
                np.diff(matches, prepend=False, append=False)
            ).tolist()
            for start, end in zip(edges[::2], edges[1::2]):
                if end - start + period >= max(min_length, 2 * period):
                    periods.setdefault((start, end - start + period), period)
    runs = [(start, length, period) for (start, length), period in periods.items()]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapsed_words(words: Sequence[str], runs: Sequence[tuple]) -> list[str]:
    dropped = {
        n
        for start, length, period in runs
        for n in range(start + period, start + length)
    }
    return [word for n, word in enumerate(words) if n not in dropped]
