"""SetSketch (Ertl, 2021): mergeable, locality-sensitive sketches, vectorized over many sets.

Each element generates an ascending sequence of exponentially spaced points and assigns each to a
random register. A register stores its minimum point, quantized on a log scale with base ``BASE``.
The probability that two sets match in a register is slightly above their Jaccard similarity.
"""

import numpy as np

from clinilake.llm.arrays import GOLDEN_RATIO_64, mix64, lengths_to_run_ids

# The published configuration for 16-bit registers.
BASE, RATE = 1.001, 20.0
REGISTER_DTYPE = np.dtype("<u2")

_POINTS_PER_DRAW = 1 << 16


def build_sketches(
    elements: np.ndarray, sizes: np.ndarray, registers: int
) -> np.ndarray:
    """Build one row of registers per run of 64-bit ``elements``. Empty sets get all zeros."""
    min_points = np.full((len(sizes), registers), np.inf)
    set_ids = lengths_to_run_ids(sizes)
    last_points = np.zeros(len(elements))
    num_drawn = 0
    while len(elements):
        batch_size = min(registers, max(1, _POINTS_PER_DRAW // len(elements)))
        draw_ids = np.arange(num_drawn + 1, num_drawn + batch_size + 1, dtype=np.uint64)
        hashes = mix64(elements + (draw_ids * GOLDEN_RATIO_64)[:, None])
        points = -np.log(((hashes >> 16).view(np.int64) + 0.5) * 2.0**-48)
        points[0] += last_points
        if batch_size > 1:
            np.cumsum(points, axis=0, out=points)
        register_idx = set_ids * registers + (
            (hashes & 0xFFFF).view(np.int64) * registers >> 16
        )
        np.minimum.at(min_points.ravel(), register_idx.ravel(), points.ravel())
        # Drop an element once its points are too large to update any register of its set.
        active = np.flatnonzero(points[-1] < min_points.max(axis=1)[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        last_points = points[-1][active]
        num_drawn += batch_size
    levels = np.floor(1 - np.log(min_points / (RATE * registers)) / np.log(BASE))
    return np.clip(levels, 0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)


def merge(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(first, second)


class JointEstimate:
    """Jaccard similarity estimator for pairs of sketches with known set sizes."""

    def __init__(
        self,
        first: np.ndarray,
        second: np.ndarray,
        first_size: np.ndarray,
        second_size: np.ndarray,
    ):
        self._registers = first.shape[1]
        self._ahead = np.count_nonzero(first > second, axis=1)
        self._behind = np.count_nonzero(first < second, axis=1)
        self._share = first_size / (first_size + second_size)

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        def prob_greater(share: np.ndarray, other_share: np.ndarray) -> np.ndarray:
            exclusive_share = np.maximum(share - other_share * similarity, 1e-12)
            return -np.log1p(-exclusive_share * (BASE - 1) / BASE) / np.log(BASE)

        p_greater = prob_greater(self._share, 1 - self._share)
        p_less = prob_greater(1 - self._share, self._share)
        num_ties = self._registers - self._ahead - self._behind
        unequal_term = self._ahead * np.log(p_greater) + self._behind * np.log(p_less)
        return unequal_term + num_ties * np.log1p(-p_greater - p_less)

    def similarity(self) -> np.ndarray:
        """Return the maximum likelihood estimate, using the closed form for a base close to 1."""
        u, v = self._share, 1 - self._share
        u_term = u**2 * (self._registers - self._ahead)
        v_term = v**2 * (self._registers - self._behind)
        root = np.sqrt(
            (u_term - v_term) ** 2 + 4 * self._ahead * self._behind * (u * v) ** 2
        )
        return (u_term + v_term - root) / (2 * self._registers * u * v)

    def may_reach(self, threshold: float, risk: float) -> np.ndarray:
        """Test whether each pair's similarity may reach ``threshold``, using a likelihood ratio.

        A pair exactly at the threshold is rejected with probability at most ``risk``.
        """
        estimate = self.similarity()
        log_ratio = self.log_likelihood(threshold) - self.log_likelihood(estimate)
        return (estimate >= threshold) | (log_ratio >= np.log(risk))
