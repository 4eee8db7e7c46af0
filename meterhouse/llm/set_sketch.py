"""SetSketch (Ertl, VLDB 2021): a compact, mergeable and locality-sensitive set sketch.

Each element generates an increasing sequence of exponentially spaced points, each assigned to a
random register. A register stores its minimum point as a negated logarithm truncated to 16 bits.
The sketch of a union is therefore the register-wise maximum, and the probability that two sets
match in a register approximates their Jaccard similarity.
"""

import numpy as np

from meterhouse.llm.arrays import GOLDEN_GAMMA, parent_indices, mix64

# Logarithm base and point rate per register, using the paper's values for 16-bit registers.
BASE, RATE = 1.001, 20.0
REGISTER_DTYPE = np.dtype("<u2")
# Search grid for the maximum-likelihood estimate, as fractions of the maximum possible similarity.
JACCARD_GRID = np.linspace(0, 1, 51)


def build_sketches(
    elements: np.ndarray, sizes: np.ndarray, num_registers: int
) -> np.ndarray:
    """Return one row of registers per set of 64-bit ``elements``. Empty sets get all zeros."""
    min_points = np.full((len(sizes), num_registers), np.inf)
    set_idx = parent_indices(sizes)
    last_points = np.zeros(len(elements))
    num_drawn = 0
    while len(elements):
        steps = np.arange(num_drawn, num_drawn + 1 + num_drawn // 3, dtype=np.uint64)
        random_bits = mix64(elements + steps[:, None] * GOLDEN_GAMMA).view("<u4")
        gaps = -np.log((random_bits[:, 1::2] + 0.5) / 2**32)
        points = last_points + gaps.cumsum(axis=0)
        register_idx = set_idx * num_registers + random_bits[:, 0::2] % np.uint32(
            num_registers
        )
        np.minimum.at(min_points.reshape(-1), register_idx.ravel(), points.ravel())
        # Points only increase, so drop an element once its last point exceeds every register's minimum.
        active = np.flatnonzero(points[-1] < min_points.max(axis=1)[set_idx])
        elements = elements[active]
        set_idx = set_idx[active]
        last_points = points[-1][active]
        num_drawn += len(steps)
    levels = np.floor(1 - np.log(min_points / (RATE * num_registers)) / np.log(BASE))
    return levels.clip(0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)


def merge_sketches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(left, right)


class JaccardLikelihood:
    """Likelihood function of the Jaccard similarity for pairs of sketched sets of known sizes.

    Uses the counts of higher, lower and equal registers, which is more informative than the count
    of equal registers alone.
    """

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_size: np.ndarray,
        right_size: np.ndarray,
    ) -> None:
        num_higher = (left > right).sum(axis=1)
        num_lower = (left < right).sum(axis=1)
        self._counts = np.stack(
            (num_higher, num_lower, left.shape[1] - num_higher - num_lower)
        )[:, :, None]
        self._share = (left_size / (left_size + right_size))[:, None]
        # Similarity is highest when the smaller set is a subset of the larger.
        self._highest = np.minimum(left_size, right_size) / np.maximum(
            left_size, right_size
        )
        log_likelihoods = self.log_likelihood(np.outer(self._highest, JACCARD_GRID))
        self.similarity = self._highest * JACCARD_GRID[log_likelihoods.argmax(axis=1)]
        self._peak = log_likelihoods.max(axis=1)

    def log_likelihood(self, similarities: np.ndarray) -> np.ndarray:
        """Return log-likelihoods with one row per pair and one column per similarity."""
        left_frac = self._share
        right_frac = 1 - self._share
        exclusive_fracs = np.stack(
            (
                left_frac - right_frac * similarities,
                right_frac - left_frac * similarities,
            )
        ).clip(min=0)
        mismatch_probs = -np.log1p(exclusive_fracs * (1 / BASE - 1)) / np.log(BASE)
        probs = np.concatenate(
            (mismatch_probs, 1 - mismatch_probs.sum(axis=0, keepdims=True))
        )
        return (self._counts * np.log(probs.clip(min=1e-12))).sum(axis=0)

    def may_reach(self, threshold: float, num_std_devs: float) -> np.ndarray:
        """Return a mask of pairs where a likelihood-ratio test cannot reject similarity >= ``threshold``."""
        log_ratio = self._peak - self.log_likelihood(np.array([threshold]))[:, 0]
        is_plausible = (self.similarity >= threshold) | (
            2 * log_ratio <= num_std_devs**2
        )
        return is_plausible & (self._highest >= threshold)
