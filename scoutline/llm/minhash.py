"""b-bit MinHash signatures (Li and König, 2010).

Under a random permutation, two sets have the same minimum with a probability equal to their Jaccard similarity.
Only the low bits of each minimum are stored, so the estimate corrects for random collisions in those bits.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from scoutline.llm.tasks import chunk_by_size
from scoutline.llm.words import mix64

_SHINGLES_IN_CACHE = 1 << 16


@dataclass(frozen=True)
class MinHash:
    """MinHash with signatures of ``bands`` integers, each packing the low ``bits`` of ``minima_per_band`` minima."""

    bands: int = 48
    minima_per_band: int = 6
    bits: int = 8

    def __post_init__(self) -> None:
        if (
            min(self.bands, self.minima_per_band, self.bits) < 1
            or self.bands << self._band_bits >= 2**62
        ):
            raise ValueError(
                "A band must have at least one bit, and fit in 62 bits together with its number"
            )

    def signatures(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one signature row per set of shingle hashes. Empty sets get all zeros."""
        sizes = np.diff(offsets)
        non_empty = np.flatnonzero(sizes)
        multipliers, increments = (
            mix64(np.arange(1, 2 * self._minima + 1)).astype(np.uint32).reshape(2, -1)
        )
        minima = np.empty((self._minima, len(non_empty)), np.uint32)
        for chunk in chunk_by_size(sizes[non_empty], _SHINGLES_IN_CACHE):
            starts = offsets[non_empty[chunk]]
            values = hashes[starts[0] : offsets[non_empty[chunk][-1] + 1]].astype(
                np.uint32
            )
            permuted = np.empty_like(values)
            starts = starts - starts[0]
            for perm_index, (multiplier, increment) in enumerate(
                zip(multipliers | 1, increments)
            ):
                np.add(
                    np.multiply(values, multiplier, out=permuted),
                    increment,
                    out=permuted,
                )
                np.minimum.reduceat(permuted, starts, out=minima[perm_index, chunk])

        # The low bits of a linear map depend only on the low bits of its input, so mix before truncating.
        low_bits = mix64(minima.T).view(np.int64) & (2**self.bits - 1)
        lanes = low_bits.reshape(-1, self.bands, self.minima_per_band) << np.arange(
            0, self._band_bits, self.bits
        )
        packed = np.zeros((len(sizes), self.bands), np.int64)
        packed[non_empty] = lanes.sum(axis=2)
        return packed

    def similarity(self, left: Column | str, right: Column | str) -> Column:
        """Return the unbiased Jaccard similarity estimate for two signatures. It can be slightly negative."""
        high_mask, low_mask = self._lane_masks

        def count_mismatches(left_band: Column, right_band: Column) -> Column:
            xor = left_band.bitwiseXOR(right_band)
            return F.bit_count(
                (xor.bitwiseAND(low_mask) + low_mask)
                .bitwiseOR(xor)
                .bitwiseAND(high_mask)
            )

        return self._corrected(
            F.aggregate(
                F.zip_with(left, right, count_mismatches),
                F.lit(0),
                lambda acc, x: acc + x,
            )
        )

    def similarities(self, xor: np.ndarray) -> np.ndarray:
        """Compute ``similarity`` in NumPy from XORed signatures, with the bands along the last axis."""
        high_mask, low_mask = self._lane_masks
        return self._corrected(
            np.bitwise_count((((xor & low_mask) + low_mask) | xor) & high_mask).sum(
                axis=-1
            )
        )

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this similarity share no band (a false negative)."""
        return (1 - self._agreement(similarity) ** self.minima_per_band) ** self.bands

    def lowest_estimate(self, similarity: float, alpha: float = 1e-7) -> float:
        """Return a lower bound on the estimate at this similarity that fails with probability at most ``alpha``."""
        n = self._minima
        p_match = self._agreement(similarity)
        log_binomials = [
            math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
            for k in range(n + 1)
        ]
        log_match = math.log(p_match)
        log_mismatch = math.log(max(1 - p_match, 1e-300))
        pmf = (
            math.exp(log_binom + k * log_match + (n - k) * log_mismatch)
            for k, log_binom in enumerate(log_binomials)
        )
        min_matches = next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > alpha)
        return self._corrected(n - min_matches + 0.5)

    @property
    def _minima(self) -> int:
        return self.bands * self.minima_per_band

    @property
    def _band_bits(self) -> int:
        return self.bits * self.minima_per_band

    @property
    def _lane_masks(self) -> tuple[int, int]:
        """Masks for each packed minimum's high bit and lower bits. Adding the low mask carries any set bit to the top."""
        high_mask = sum(
            1 << bit for bit in range(self.bits - 1, self._band_bits, self.bits)
        )
        return high_mask, 2**self._band_bits - 1 - high_mask

    def _agreement(self, similarity: float) -> float:
        return similarity + (1 - similarity) * 0.5**self.bits

    def _corrected(self, n_mismatches):
        return 1 - n_mismatches / (self._minima * (1 - 0.5**self.bits))
