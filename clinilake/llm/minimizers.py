"""Find all maximal periodic runs in sequences of word codes, using multi-scale minimizers.

In a run of period q, a span of at least q words equals the span q words later. Each scale
fingerprints the n-grams of ``width`` words and selects the smallest fingerprint in every window of
``width`` n-grams. Equal spans select the same minimizers, so a run whose period is 2 to 8 widths
contains two equal minimizers exactly one period apart. Each such pair is a seed, which is extended
in both directions while the words match. The width grows fourfold per scale, and periods below the
first scale are found by comparing each word with the one a fixed lag later.

No run is missed, and the running time is near linear even for highly repetitive texts. N-grams are
compared by 64-bit fingerprints.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from clinilake.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    factorize_keys,
    run_offsets,
)

SCALE_FACTOR = 4
MIN_SEEDED_PERIOD = 2 * SCALE_FACTOR

_POSITION_BITS = np.uint64(32)


class Runs(NamedTuple):
    """Periodic runs as parallel arrays, sorted by text, then start, then period."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


class _ConcatenatedTexts:
    """Texts concatenated longest first, each followed by a unique sentinel.

    ``prints[width][i]`` is the fingerprint of the ``width`` symbols starting at ``i``. Each width
    covers only the texts long enough for its scale, which form a prefix because of the sort order.
    """

    def __init__(self, codes: np.ndarray, offsets: np.ndarray):
        self.texts = np.argsort(-np.diff(offsets), kind="stable")
        lengths = np.diff(offsets)[self.texts]
        self.starts = lengths_to_offsets(lengths + 1)
        symbols = -1 - np.arange(self.starts[-1])
        symbols[concat_ranges(self.starts[:-1], lengths)] = codes[
            concat_ranges(offsets[self.texts], lengths)
        ]
        self.prints = {1: symbols.view(np.uint64)}
        width = SCALE_FACTOR
        while num_long_texts := np.count_nonzero(lengths >= 4 * width):
            self.prints[width] = self._widened(
                width, self.starts[num_long_texts] - width + 1
            )
            width *= SCALE_FACTOR

    def _widened(self, width: int, count: int) -> np.ndarray:
        prev_width = width // SCALE_FACTOR
        prev_fingerprints = self.prints[prev_width]
        combined = np.zeros(count, np.uint64)
        for shift in range(0, width, prev_width):
            combined *= GOLDEN_RATIO_64
            combined += prev_fingerprints[shift : shift + count]
        return mix64(combined)

    def extended(
        self, boundaries: np.ndarray, lags: np.ndarray, direction: int
    ) -> np.ndarray:
        """Extend each boundary in ``direction`` while the symbols match those one lag later."""
        boundaries = boundaries.copy()
        for width, fingerprints in sorted(self.prints.items(), reverse=True):
            active = np.arange(len(boundaries))
            while len(active):
                left = boundaries[active] - (width if direction < 0 else 0)
                right = left + lags[active]
                is_match = fingerprints.take(left, mode="clip") == fingerprints.take(
                    right, mode="clip"
                )
                active = active[is_match & (left >= 0) & (right < len(fingerprints))]
                boundaries[active] += direction * width
        return boundaries


def find_minimizers(fingerprints: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct positions of each sliding window's leftmost minimum, in ascending order.

    A window spans a suffix of one block and a prefix of the next, so per-block prefix and suffix
    minima cover all windows in linear time. Only the high 32 bits of each value are compared.
    """
    num_windows = len(fingerprints) - window + 1
    keys = np.full(
        -(-len(fingerprints) // window) * window, np.iinfo(np.uint64).max, np.uint64
    )
    positions = np.arange(len(fingerprints), dtype=np.uint64)
    keys[: len(fingerprints)] = (
        fingerprints >> _POSITION_BITS << _POSITION_BITS | positions
    )
    prefix_min = np.minimum.accumulate(keys.reshape(-1, window), axis=1).ravel()
    suffix_min = np.minimum.accumulate(keys[::-1].reshape(-1, window), axis=1).ravel()[
        ::-1
    ]
    window_min = np.minimum(
        suffix_min[:num_windows], prefix_min[window - 1 : window - 1 + num_windows]
    )
    return window_min[run_offsets(window_min)[:-1]].astype(np.uint32).astype(np.int64)


def _find_minimizer_pairs(
    fingerprints: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first position and lag of pairs of equal minimizers 2 to 8 widths apart.

    An n-gram that is itself periodic recurs in chains of overlapping occurrences. A pair within one
    chain only repeats its short period, and a pair whose members both have a predecessor seeds the
    same match as those predecessors. So only chain heads are paired, with occurrences in other
    chains, which keeps the number of pairs linear.
    """
    min_lag = 2 * width
    lag_limit = 2 * width * SCALE_FACTOR
    positions = find_minimizers(fingerprints, width)
    stride = len(fingerprints) + lag_limit
    ngram_ids = factorize_keys(fingerprints[positions])[1]
    is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
    keys = np.sort(ngram_ids[is_repeated] * stride + positions[is_repeated])
    gaps = np.diff(keys, prepend=-stride)
    group_offsets = run_offsets(keys // stride)
    min_gaps = np.repeat(
        np.minimum.reduceat(gaps, group_offsets[:-1]), np.diff(group_offsets)
    )
    heads = np.flatnonzero((gaps > width) | (gaps != min_gaps))

    def lower_bound(distance: int) -> np.ndarray:
        return np.searchsorted(keys, keys[heads] + distance)

    next_heads = np.append(heads, len(keys))[1:]
    starts = np.concatenate(
        [lower_bound(1 - lag_limit), np.maximum(lower_bound(min_lag), next_heads)]
    )
    counts = np.maximum(
        np.concatenate([lower_bound(1 - min_lag), lower_bound(lag_limit)]) - starts, 0
    )
    head_keys = keys[np.tile(heads, 2)[lengths_to_run_ids(counts)]]
    match_keys = keys[concat_ranges(starts, counts)]
    return np.minimum(head_keys, match_keys) % stride, np.abs(head_keys - match_keys)


def _find_seeded_matches(sequence: _ConcatenatedTexts) -> Iterator[np.ndarray]:
    """Yield the start, end and lag of spans that repeat one lag later, for each scale."""
    for width in sorted(sequence.prints)[1:]:
        positions, lags = _find_minimizer_pairs(sequence.prints[width], width)
        # Adjacent or overlapping seeds with the same lag extend to the same span, so keep only one.
        stride = len(sequence.prints[width]) + 2 * width
        seeds = np.sort(lags * stride + positions)
        lags, positions = np.divmod(seeds[np.diff(seeds, prepend=0) > width], stride)
        ends = sequence.extended(positions + width, lags, 1)
        yield np.stack([sequence.extended(positions, lags, -1), ends, lags])


def _scan_short_lag_matches(sequence: _ConcatenatedTexts) -> Iterator[np.ndarray]:
    """Yield the start, end and lag of repeated spans for lags below ``MIN_SEEDED_PERIOD``."""
    symbols = sequence.prints[1]
    for lag in range(1, MIN_SEEDED_PERIOD):
        is_match = symbols[:-lag] == symbols[lag:]
        boundaries = np.flatnonzero(np.diff(is_match, prepend=False, append=False))
        yield np.stack(
            [boundaries[::2], boundaries[1::2], np.full(len(boundaries) // 2, lag)]
        )


def find_runs(codes: np.ndarray, offsets: np.ndarray, min_length: int) -> Runs:
    """Find runs of at least two periods and ``min_length`` in texts delimited by ``offsets``."""
    sequence = _ConcatenatedTexts(codes, offsets)
    starts, ends, periods = np.hstack(
        [*_scan_short_lag_matches(sequence), *_find_seeded_matches(sequence)]
    )
    lengths = ends - starts + periods
    runs = np.stack([starts, lengths, periods])[
        :, lengths >= np.maximum(min_length, 2 * periods)
    ]
    # Multiples of a run's period match the same span, so keep only the smallest period.
    runs = runs[:, np.lexsort(runs[::-1])]
    starts, lengths, periods = runs[:, np.diff(runs[:2], prepend=-1).any(axis=0)]
    text_ranks = np.searchsorted(sequence.starts, starts, side="right") - 1
    text_ids = sequence.texts[text_ranks]
    starts = starts - sequence.starts[text_ranks]
    order = np.lexsort([periods, starts, text_ids])
    return Runs(text_ids[order], starts[order], lengths[order], periods[order])
