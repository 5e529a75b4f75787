"""Tune cross-polytope LSH tables to the distribution of a set of unit vectors.

Embeddings often share a dominant direction, which causes bucket skew. Subtracting a ``centre``
closer to their mean before hashing spreads them more evenly. It also increases the angle between
near duplicates, especially those close to the centre. Each vector is therefore hashed into enough
tables to cover its maximum possible angle to a near duplicate. This bound holds for both vectors in
a pair, so the tables they share are enough to reach the target recall.

The centre and bucket count are chosen from a sample, which affects cost but never recall.
"""

import math
from collections.abc import Iterator

import numpy as np

from rental_lake.llm.cross_polytope import CrossPolytopeLSH, Probes

_CALIBRATION_ANGLES = np.linspace(0, math.pi / 2, 19)
_MAX_ANGLE = math.pi / 3
_MAX_HASHES = 8
_CALIBRATION_PAIRS = 2000
# Per-table collision rates below this are too low to estimate reliably.
_MIN_COLLISION_RATE = 0.01
_CENTERING_FACTORS = (0, 0.4, 0.6, 0.8, 0.9, 1)
# Costs relative to shuffling one bucket id. The comparison cost is set high to keep tiles small.
_HASH_COST = 1
_VECTOR_COST = 8
_COMPARISON_COST = 1 / 8


class HashTuning:
    """LSH hashers with increasing bucket counts, and their estimated collision rates by angle."""

    def __init__(
        self,
        dimensions: int,
        min_cosine: float,
        recall: float,
        num_probes: int,
        seed: int,
    ):
        self._half_angle = math.acos(min_cosine) / 2
        self._recall = recall
        shapes = [(dimensions,)] + [
            (dimensions,) * num_full_hashes + (width,)
            for num_full_hashes in range(1, _MAX_HASHES)
            for width in _get_hash_widths(dimensions)
        ]
        self._hashers = [
            CrossPolytopeLSH(dimensions, widths, num_probes, seed) for widths in shapes
        ]
        self._meeting = np.full(
            (len(shapes), len(_CALIBRATION_ANGLES)), 1 / _CALIBRATION_PAIRS
        )
        self._sharing = np.empty_like(self._meeting)
        # A rotated vector's coordinates are approximately independent and normally distributed.
        rng = np.random.default_rng(seed)
        base, noise = rng.standard_normal(
            (2, _CALIBRATION_PAIRS, dimensions), np.float32
        )
        a = _build_single_hash_probes(base, num_probes)
        for angle_idx, angle in enumerate(_CALIBRATION_ANGLES.tolist()):
            b = _build_single_hash_probes(
                math.cos(angle) * base + math.sin(angle) * noise, num_probes
            )
            rate_by_width = {
                w: max(np.mean(a[w].buckets[:, 0] == b[w].buckets[:, 0]), 0.5 / w)
                for w in a
            }
            self._sharing[:, angle_idx] = [
                math.prod(map(rate_by_width.get, widths)) for widths in shapes
            ]
            for depth, (x, y) in enumerate(
                zip(_iter_buckets_by_depth(a), _iter_buckets_by_depth(b))
            ):
                num_collisions = ((x[:, :1] == y) | (y[:, :1] == x)).any(axis=1).sum()
                self._meeting[depth, angle_idx] = (num_collisions + 1) / (
                    _CALIBRATION_PAIRS + 2
                )
                if self._meeting[depth, angle_idx] < _MIN_COLLISION_RATE / 2:
                    break

    def fit(self, sample: np.ndarray, num_vectors: int) -> tuple[np.ndarray, int]:
        """Estimate the lowest-cost centre and depth for ``num_vectors`` unit vectors from a sample."""
        mean = sample.mean(axis=0)
        max_norm = math.cos(self._half_angle) - math.sin(self._half_angle) / math.tan(
            _MAX_ANGLE / 2
        )
        mean *= min(1, np.clip(max_norm, 0, 0.99) / max(np.linalg.norm(mean), 1e-9))
        centres = np.outer(_CENTERING_FACTORS, mean).astype(np.float32)
        costs = np.array(
            [self._costs(sample, num_vectors, centre) for centre in centres]
        )
        centre_idx, depth = np.unravel_index(costs.argmin(), costs.shape)
        return centres[centre_idx], int(depth)

    def buckets(
        self, unit_vectors: np.ndarray, centres: np.ndarray, depth: int
    ) -> list[np.ndarray]:
        """Return the buckets to probe for each unit vector, with one row per required table."""
        centred = unit_vectors - centres
        table_counts = self._tables(self._rates(self._reach(centred, centres))[depth])
        buckets_by_row = [None] * len(unit_vectors)
        for num_tables in set(table_counts.tolist()):
            rows = np.flatnonzero(table_counts == num_tables)
            for row, buckets in zip(
                rows, self._hashers[depth].buckets(centred[rows], num_tables)
            ):
                buckets_by_row[row] = buckets
        return buckets_by_row

    def _costs(
        self, sample: np.ndarray, num_vectors: int, centre: np.ndarray
    ) -> np.ndarray:
        """Estimate the mean cost per vector at each depth."""
        centred = sample - centre
        collisions = (
            self._sharing @ _compute_angle_distribution(centred).T * (num_vectors - 1)
        )
        probe_cost = (
            1 + _VECTOR_COST * np.minimum(collisions, 1) + _COMPARISON_COST * collisions
        )
        num_hashes, num_probes = np.array(
            [(len(h.widths), h.probes) for h in self._hashers]
        ).T
        table_counts = self._tables(self._rates(self._reach(centred, centre)))
        costs = (
            table_counts
            * (_HASH_COST * num_hashes[:, None] + num_probes[:, None] * probe_cost)
        ).mean(axis=1)
        # The recall target must also hold for worst-case vectors outside the sample.
        worst_rates = self._rates(self._widest(centre[None]))[:, 0]
        costs[1:][worst_rates[1:] < _MIN_COLLISION_RATE] = math.inf
        return costs

    def _widest(self, centres: np.ndarray) -> np.ndarray:
        """Return the maximum angle between any near-duplicate unit vectors after centring."""
        distance = math.cos(self._half_angle) - np.linalg.norm(centres, axis=-1)
        return 2 * np.arctan2(math.sin(self._half_angle), distance)

    def _reach(self, centred: np.ndarray, centres: np.ndarray) -> np.ndarray:
        """Return each vector's maximum possible angle to a near duplicate after centring."""
        sine = 2 * math.sin(self._half_angle) / np.linalg.norm(centred, axis=1)
        return np.minimum(np.arcsin(np.minimum(sine, 1)), self._widest(centres))

    def _rates(self, angles: np.ndarray) -> np.ndarray:
        """Interpolate the per-table collision rate for each depth and angle."""
        return np.exp(
            [
                np.interp(angles, _CALIBRATION_ANGLES, log_rates)
                for log_rates in np.log(self._meeting)
            ]
        )

    def _tables(self, collision_rates: np.ndarray) -> np.ndarray:
        return np.ceil(math.log1p(-self._recall) / np.log1p(-collision_rates)).astype(
            np.int64
        )


def _get_hash_widths(dimensions: int) -> list[int]:
    return [1 << bits for bits in range(dimensions.bit_length())]


def _build_single_hash_probes(
    coordinates: np.ndarray, num_probes: int
) -> dict[int, Probes]:
    widths = _get_hash_widths(coordinates.shape[1])
    return {
        width: Probes.of_hash(coordinates[:, :width], num_probes) for width in widths
    }


def _iter_buckets_by_depth(probes_by_width: dict[int, Probes]) -> Iterator[np.ndarray]:
    """Yield the probed buckets per depth, reusing other pairs' hashes to simulate new rotations."""
    prefix = probes_by_width[max(probes_by_width)]
    yield prefix.buckets
    for shift in range(1, _MAX_HASHES):
        for probes in probes_by_width.values():
            shifted = Probes(
                np.roll(probes.costs, shift, 0), np.roll(probes.buckets, shift, 0)
            )
            combined = prefix.extended(shifted)
            yield combined.buckets
        prefix = combined


def _compute_angle_distribution(centred: np.ndarray) -> np.ndarray:
    """For each vector, return the fraction of the other vectors in each calibration angle bin."""
    directions = centred / np.linalg.norm(centred, axis=1, keepdims=True)
    bins = np.rint(
        np.arccos(np.clip(directions @ directions.T, 0, 1)) / _CALIBRATION_ANGLES[1]
    ).astype(int)
    flat_bins = bins + len(_CALIBRATION_ANGLES) * np.arange(len(centred))[:, None]
    off_diagonal = flat_bins[~np.eye(len(centred), dtype=bool)]
    counts = np.bincount(
        off_diagonal, minlength=len(centred) * len(_CALIBRATION_ANGLES)
    )
    return counts.reshape(len(centred), -1) / max(len(centred) - 1, 1)
