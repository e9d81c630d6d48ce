"""Shingle sets, MinHash signatures and sequential Bayesian pruning of candidate pairs.

Pruning follows BayesLSH-Lite (Satuluri and Parthasarathy, 2012).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.support.batches import (
    concat_ranges,
    runs,
    segment_sums,
    segment_offsets,
)
from riskloom.llm.support.words import combine_hashes, split_words

# Signatures store one byte per hash, so unrelated hashes collide with probability 1/256.
_RANDOM_COLLISION_PROBABILITY = 1 / 256
# Number of shingles hashed per chunk, sized to fit in the CPU cache.
_CACHED_SHINGLES = 1 << 16


@dataclass(frozen=True)
class ShingleSets:
    """Distinct 64-bit shingle hashes for a batch of texts, sorted per text and concatenated."""

    hashes: np.ndarray
    sizes: np.ndarray

    def fingerprints(self) -> np.ndarray:
        """Return a 128-bit fingerprint per set. Identical sets have the same fingerprint."""
        halves = (self.hashes, combine_hashes(self.hashes, np.uint64(1)))
        return np.column_stack([segment_sums(half, self.sizes) for half in halves])


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Build each text's set of ``width``-word shingles after ASCII lowercasing.

    A shorter text yields a single shingle of all its words. A text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    text_starts = segment_offsets(words.counts + width)
    padded = np.zeros(len(words.codes) + len(counts) * width, np.uint64)
    padded[concat_ranges(text_starts, words.counts)] = words.hashes()
    shingle_starts = concat_ranges(text_starts, counts)
    hashes = np.zeros(len(shingle_starts), np.uint64)
    for shift in range(width):
        hashes = combine_hashes(hashes, padded[shingle_starts + shift])

    starts = segment_offsets(counts)
    for start, count in zip(starts.tolist(), counts.tolist()):
        hashes[start : start + count].sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = hashes[1:] != hashes[:-1]
    is_first[starts[counts > 0]] = True
    return ShingleSets(
        hashes[is_first], segment_sums(is_first.astype(np.int64), counts)
    )


@dataclass(frozen=True)
class MinHashScheme:
    """MinHash LSH parameters that set the near-duplicate threshold and the search's recall.

    Two texts match if the Jaccard similarity of their ``shingle_words``-word shingles is at least
    ``threshold``. The false negative rate is at most ``miss_probability`` for a pair exactly at
    the threshold, and much lower for more similar pairs. Half of that error budget determines the
    number of bands (``band_rows`` hashes each). The other half determines the pruning bounds,
    which are applied after every ``batch_hashes`` hashes.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-5
    band_rows: int = 6
    batch_hashes: int = 32
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError("threshold and miss_probability must lie between 0 and 1.")

    @cached_property
    def bands(self) -> int:
        """The minimum number of bands that meets the false negative budget at the threshold."""
        log_band_miss_prob = math.log1p(-(self.threshold**self.band_rows))
        return math.ceil(math.log(self.miss_probability / 2) / log_band_miss_prob)

    @cached_property
    def batches(self) -> int:
        """The number of batches in a signature."""
        return math.ceil(self.bands * self.band_rows / self.batch_hashes)

    @cached_property
    def least_agreements(self) -> list[int]:
        """The minimum cumulative hash matches a pair needs after each batch to avoid pruning.

        Under a uniform prior, m matches in n hashes give the match rate a Beta(m + 1, n - m + 1)
        posterior. Its mass above the threshold's match rate p is P(Binomial(n + 1, p) <= m).
        The bound on that posterior is scaled so that, across all batches, it also bounds the
        probability of pruning a pair at the threshold.
        """
        rate = self.threshold + (1 - self.threshold) * _RANDOM_COLLISION_PROBABILITY
        bound = self.miss_probability / 2 / self.batches * (1 - rate)
        pmf, min_matches = np.array([1 - rate, rate]), []
        for _ in range(self.batches):
            for _ in range(self.batch_hashes):
                pmf = np.convolve(pmf, [1 - rate, rate])
            min_matches.append(int(np.searchsorted(np.cumsum(pmf), bound)))
        return min_matches

    def sketch(self, sets: ShingleSets) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's signature (one byte per hash) and its 64-bit bucket key per band."""
        minhashes = self._minima(sets)
        signatures = combine_hashes(minhashes, np.uint64(0)).astype(np.uint8)
        banded = minhashes[:, : self.bands * self.band_rows].reshape(
            -1, self.bands, self.band_rows
        )
        buckets = combine_hashes(np.arange(self.bands, dtype=np.uint64), np.uint64(0))
        for row in range(self.band_rows):
            buckets = combine_hashes(buckets, banded[:, :, row])
        return signatures, buckets.view(np.int64)

    def survivors(self, signatures: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Return the row index pairs that pass the pruning bound after every signature batch."""
        batches = signatures.reshape(len(signatures), self.batches, self.batch_hashes)
        matches = np.zeros(len(pairs), np.int32)
        for batch, min_matches in enumerate(self.least_agreements):
            if not len(pairs):
                break
            is_equal = batches[pairs[:, 0], batch] == batches[pairs[:, 1], batch]
            matches += is_equal.sum(axis=1, dtype=np.int32)
            pairs = pairs[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return pairs

    def is_similar(self, overlap: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        """Check the Jaccard threshold in exact arithmetic, given intersection size ``overlap``."""
        threshold = Fraction(self.threshold).limit_denominator(1_000_000)
        return (
            overlap * threshold.denominator
            >= (size_sums - overlap) * threshold.numerator
        )

    def _minima(self, sets: ShingleSets) -> np.ndarray:
        """Return each set's minimum hash under every permutation, or zeros for an empty set."""
        num_hashes = self.batches * self.batch_hashes
        # Multiplying by an odd number permutes the 32-bit values.
        rng = np.random.default_rng(self.seed)
        multipliers = rng.integers(1 << 32, size=num_hashes, dtype=np.uint32) | 1
        values = (sets.hashes >> np.uint64(32)).astype(np.uint32) | 1
        rows = np.flatnonzero(sets.sizes)
        bounds = np.append(segment_offsets(sets.sizes)[rows], len(values))
        nonempty_minhashes = np.empty((num_hashes, len(rows)), np.uint32)
        for start, stop in runs(bounds[:-1] // _CACHED_SHINGLES):
            chunk = values[bounds[start] : bounds[stop]]
            offsets = bounds[start:stop] - bounds[start]
            permuted = np.empty_like(chunk)
            for multiplier, mins in zip(multipliers, nonempty_minhashes[:, start:stop]):
                np.minimum.reduceat(
                    np.multiply(chunk, multiplier, out=permuted), offsets, out=mins
                )
        minhashes = np.zeros((len(sets.sizes), num_hashes), np.uint64)
        minhashes[rows] = nonempty_minhashes.T
        return minhashes
