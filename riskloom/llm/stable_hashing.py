"""Euclidean locality-sensitive hashing (LSH) with p-stable projections (Datar et al., 2004).

For unit vectors, a cosine similarity threshold is equivalent to a Euclidean radius. Each hash table
quantises several Gaussian projections into bins, and vectors whose bins all match share a bucket.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from riskloom.llm.support.words import combine_hashes

# Bin width as a multiple of the search radius.
_WIDTH_IN_RADII = 4.5
# Comparing a vector with this many others costs about as much as shuffling it once.
_TARGET_BUCKET_ROWS = 512
_MIN_PROJECTIONS = 8
# Vectors and directions are quantised to this grid before hashing. Their products are then exact in
# double precision, so bucket assignment is deterministic across machines.
_GRID = 1 << 18


@dataclass(frozen=True)
class PStableLSH:
    """LSH with ``tables`` hash tables, each using ``projections`` directions binned by ``width``."""

    tables: int
    projections: int
    width: float
    seed: int = 0

    @classmethod
    def sized(
        cls, num_vectors: int, threshold: float, miss_probability: float
    ) -> PStableLSH:
        """Choose enough projections for small buckets and enough tables for ``miss_probability``."""
        radius = max(math.sqrt(2 - 2 * threshold), 1e-3)
        width = _WIDTH_IN_RADII * radius
        random_collision_prob = _collision_probability(width / math.sqrt(2))
        required_projections = math.log(
            _TARGET_BUCKET_ROWS / max(num_vectors, 1)
        ) / math.log(random_collision_prob)
        num_projections = max(_MIN_PROJECTIONS, math.ceil(required_projections))
        log_table_miss_prob = math.log1p(
            -(_collision_probability(_WIDTH_IN_RADII) ** num_projections)
        )
        return cls(
            math.ceil(math.log(miss_probability) / log_table_miss_prob),
            num_projections,
            width,
        )

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Hash each unit vector to one bucket per table; each dimensionality has its own buckets."""
        rng = np.random.default_rng([self.seed, unit_vectors.shape[1]])
        directions = rng.standard_normal(
            (unit_vectors.shape[1], self.tables * self.projections)
        )
        projected = (
            np.rint(unit_vectors * _GRID) @ np.rint(directions * _GRID) / _GRID**2
        )
        bins = np.floor(projected / self.width + rng.random(directions.shape[1]))
        bins = (
            bins.astype(np.int64)
            .view(np.uint64)
            .reshape(-1, self.tables, self.projections)
        )
        buckets = rng.integers(1 << 64, size=self.tables, dtype=np.uint64)
        for projection in range(self.projections):
            buckets = combine_hashes(buckets, bins[:, :, projection])
        return buckets.view(np.int64)


def _collision_probability(ratio: float) -> float:
    """Return the probability that two points share a bin, given ``ratio`` = bin width / distance."""
    boundary_term = math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-(ratio**2) / 2))
    return math.erf(ratio / math.sqrt(2)) - boundary_term
