"""Locality-sensitive hashing (LSH) for cosine similarity, based on Andoni et al., "Practical and
Optimal LSH for Angular Distance" (2015).

Each hash applies a pseudo-random rotation and returns the nearest cross-polytope vertex: the index
and sign of the coordinate with the largest magnitude. A table's bucket id combines several hashes.
The last hash may use a subset of the coordinates, so the bucket count can grow in powers of two.
"""

from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np

_COORDINATES_PER_BATCH = 1 << 19


def hadamard_transform_inplace(columns: np.ndarray) -> None:
    """Apply the unnormalized fast Walsh-Hadamard transform in place along the first axis."""
    for level in range(len(columns).bit_length() - 1):
        halves = columns.reshape(1 << level, 2, -1)
        difference = halves[:, 0] - halves[:, 1]
        halves[:, 0] += halves[:, 1]
        halves[:, 1] = difference


@dataclass(frozen=True)
class Probes:
    """Multi-probe sequences, ordered by cost along the last axis.

    A vector's primary bucket comes first, then the buckets most likely to contain its neighbours.
    """

    costs: np.ndarray
    buckets: np.ndarray

    @classmethod
    def of_hash(cls, coordinates: np.ndarray, num_probes: int) -> Self:
        """Build the probes for a single hash from the nearest vertices.

        A probe's cost is the squared gap between its coordinate's magnitude and the largest one.
        """
        num_probes = min(num_probes, coordinates.shape[-1])
        axes = np.argpartition(-np.abs(coordinates), num_probes - 1)[..., :num_probes]
        largest = np.take_along_axis(coordinates, axes, -1)
        gaps = np.abs(largest).max(axis=-1, keepdims=True) - np.abs(largest)
        return cls(gaps**2, 2 * axes + (largest < 0))._cheapest(num_probes)

    def extended(self, other: Self) -> Self:
        """Combine with another hash's probes, keeping the same number of lowest-cost probes."""
        # The multiplier is odd, so earlier hashes still affect the bucket id after overflow.
        buckets = _pairwise_sums(self.buckets * 65537, other.buckets)
        combined = type(self)(_pairwise_sums(self.costs, other.costs), buckets)
        return combined._cheapest(self.costs.shape[-1])

    def _cheapest(self, num_probes: int) -> Self:
        order = np.argsort(self.costs)[..., :num_probes]
        return type(self)(
            *(np.take_along_axis(x, order, -1) for x in (self.costs, self.buckets))
        )


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """LSH tables for vectors zero-padded to ``dimensions``, which must be a power of two.

    ``widths`` holds the number of coordinates used by each hash in a table.
    """

    dimensions: int
    widths: tuple[int, ...]
    probes: int
    seed: int

    def buckets(self, vectors: np.ndarray, num_tables: int) -> np.ndarray:
        """Return the buckets to probe for each vector and table.

        Increasing ``num_tables`` does not change the buckets of earlier tables.
        """
        shape = (num_tables, 3, self.dimensions, len(self.widths), 1)
        is_flipped = np.random.default_rng(self.seed).random(shape) < 0.5
        signs = np.ascontiguousarray(
            1 - 2 * is_flipped.transpose(1, 2, 3, 0, 4), np.float32
        )
        batch_size = _COORDINATES_PER_BATCH // signs[0].size + 1
        batches = (
            vectors[i : i + batch_size] for i in range(0, len(vectors), batch_size)
        )
        return np.concatenate([self._probe(_rotate(batch, signs)) for batch in batches])

    def _probe(self, rotated: np.ndarray) -> np.ndarray:
        truncated = (
            coordinates[..., :width] for coordinates, width in zip(rotated, self.widths)
        )
        return reduce(
            Probes.extended, (Probes.of_hash(x, self.probes) for x in truncated)
        ).buckets


def l2_normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision, scaling first to avoid overflow when squaring."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _rotate(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Approximate a random rotation in O(d log d) with three sign-flip and Hadamard rounds."""
    rotated = np.zeros((*signs.shape[1:-1], len(vectors)), np.float32)
    rotated[: vectors.shape[1]] = vectors.T[:, None, None]
    for round_signs in signs:
        rotated *= round_signs
        hadamard_transform_inplace(rotated)
    return np.ascontiguousarray(rotated.transpose(1, 3, 2, 0))


def _pairwise_sums(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a[..., :, None] + b[..., None, :]).reshape(*a.shape[:-1], -1)
