"""A static binary fuse filter (Graf and Lemire, 2022) over 64-bit keys."""

import itertools
import math
from dataclasses import dataclass

import numpy as np

from clinilake.llm.arrays import mix64

PeelingOrder = list[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class FuseFilter:
    """Membership filter with no false negatives and a false positive rate of 1/256.

    Uses 9 to 10 bits per key. Each key hashes to one cell in each of three consecutive segments,
    and the cells of an inserted key XOR to its fingerprint.
    """

    seed: int
    segment: int
    cells: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "FuseFilter":
        keys = np.unique(keys)
        size = max(len(keys), 2)
        # Sizing formula from the paper for three hash functions.
        segment_length = 1 << min(18, int(math.log(size, 3.33) + 2.25))
        capacity = size * max(1.125, 0.875 + 0.25 * math.log(1e6, size))
        cells = np.zeros(
            max(3, math.ceil(capacity / segment_length)) * segment_length, np.uint8
        )
        for seed in itertools.count():
            fuse_filter = cls(seed, segment_length, cells)
            slots, fingerprints = fuse_filter._locate(keys)
            if (peeling_order := _peel(slots, len(cells))) is not None:
                break
        for key_ids, free_cells in reversed(peeling_order):
            cells[free_cells] = fingerprints[key_ids] ^ np.bitwise_xor.reduce(
                cells[slots[:, key_ids]]
            )
        return fuse_filter

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        slots, fingerprints = self._locate(keys)
        return np.bitwise_xor.reduce(self.cells[slots]) == fingerprints

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix64(keys + np.uint64(self.seed))
        first_segment = mix64(hashes) % np.uint64(len(self.cells) // self.segment - 2)
        slots = [
            (first_segment + i) * self.segment + (hashes >> 18 * i) % self.segment
            for i in range(3)
        ]
        return np.array(slots, np.int64), (hashes >> 56).astype(np.uint8)


def _peel(slots: np.ndarray, num_cells: int) -> PeelingOrder | None:
    """Return the key indices and degree-1 cells of each peeling round, or None if peeling fails."""
    degree = np.bincount(slots.ravel(), minlength=num_cells)
    key_id_sum = np.zeros(num_cells, np.int64)
    np.add.at(key_id_sum, slots.ravel(), np.tile(np.arange(slots.shape[1]), 3))
    rounds = []
    singleton_cells = np.flatnonzero(degree == 1)
    while len(singleton_cells):
        key_ids, first_indices = np.unique(
            key_id_sum[singleton_cells], return_index=True
        )
        rounds.append((key_ids, singleton_cells[first_indices]))
        affected_cells = slots[:, key_ids].ravel()
        np.subtract.at(degree, affected_cells, 1)
        np.subtract.at(key_id_sum, affected_cells, np.tile(key_ids, 3))
        singleton_cells = affected_cells[degree[affected_cells] == 1]
    return None if degree.any() else rounds
