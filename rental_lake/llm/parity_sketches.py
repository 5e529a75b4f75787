"""Sketches that lower-bound the symmetric difference of two sets, using 2 to 4 bits per element.

This is the XOR bitmap of Sandes, Teodoro and Melo, "Bitmap Filter: Speeding up Exact Set Similarity
Joins with Bitwise Operations" (2020). Every element flips one bit. Shared elements flip the same
bit in both sketches, so their Hamming distance never exceeds the size of the symmetric difference.
"""

import numpy as np

from rental_lake.llm.batches import Ragged


def compute_parity_sketch(hashes: np.ndarray) -> np.ndarray:
    """Return the sketch of a set of unsigned 64-bit hashes as a power-of-two number of words."""
    num_bits = max(64, 1 << (2 * len(hashes) - 1).bit_length())
    flip_counts = np.bincount(
        (hashes >> 32).astype(np.int64) % num_bits, minlength=num_bits
    )
    return np.packbits(flip_counts % 2 == 1).view(np.uint64)


class ParitySketches:
    """A collection of sketches, grouped by width for vectorized comparison with a query sketch."""

    def __init__(self, sketches: Ragged, indices: np.ndarray):
        widths = sketches.sizes[indices]
        self._count, self._by_width = len(indices), []
        for width in set(widths.tolist()):
            positions = np.flatnonzero(widths == width)
            word_idx = np.arange(width)[:, None] + sketches.offsets[indices[positions]]
            self._by_width.append((positions, sketches.values[word_idx]))

    def least_differences(self, sketch: np.ndarray) -> np.ndarray:
        """Return a lower bound on the size of each set's symmetric difference with the query set."""
        lower_bounds = np.empty(self._count, np.int64)
        for positions, words in self._by_width:
            width = min(len(words), len(sketch))
            differing_bits = _fold_sketches(words, width) ^ _fold_sketches(
                sketch[:, None], width
            )
            lower_bounds[positions] = np.bitwise_count(differing_bits).sum(
                axis=0, dtype=np.uint32
            )
        return lower_bounds


def _fold_sketches(words: np.ndarray, width: int) -> np.ndarray:
    """XOR-fold sketches down to ``width`` words, giving narrower sketches of the same sets."""
    if len(words) == width:
        return words
    return np.bitwise_xor.reduce(words.reshape(-1, width, words.shape[1]))
