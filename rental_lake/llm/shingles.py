"""Convert texts to sets of hashed word shingles.

Text is split on ASCII whitespace, and only A to Z are lowercased. Shingles are compared by 64-bit
hash: two texts of a million words each have a 1 in 18 million chance of a collision between them.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rental_lake.llm.batches import (
    Ragged,
    find_run_boundaries,
    mix64,
    slices,
    expand_counts,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def compute_shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return each text's distinct shingle hashes, sorted.

    A non-empty text with fewer than ``width`` words yields a single shingle.
    """
    shingle_sets = []
    for row_slice in slices(texts):
        word_hashes = _hash_words(texts[row_slice])
        hashes_by_length = [np.zeros(len(word_hashes.values) + 1, np.uint64)]
        for offset in range(width):
            hashes_by_length.append(
                (hashes_by_length[-1][:-1] + word_hashes.values[offset:])
                * _HASH_MULTIPLIER
            )
        for start, end in pairwise(word_hashes.offsets.tolist()):
            length = max(1, min(width, end - start))
            shingles = np.sort(hashes_by_length[length][start : end - length + 1])
            shingle_sets.append(shingles[find_run_boundaries(shingles)[:-1]])
    return Ragged.from_rows(shingle_sets)


def _hash_words(texts: pa.Array) -> Ragged:
    utf8 = Ragged.from_binary(pc.ascii_lower(texts), np.uint8)
    # A space after each text terminates its last word; eight more keep 8-byte reads in bounds.
    pad_positions = np.append(utf8.offsets[1:], [len(utf8.values)] * 8)
    padded = np.insert(utf8.values, pad_positions, ord(" "))
    in_word = (padded != ord(" ")) & ((padded < 0x09) | (padded > 0x0D))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[::2]
    sizes = boundaries[1::2] - boundaries[::2]

    # Hash each word in 8-byte chunks, mixing each chunk with the number of bytes remaining.
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    word_idx, chunk_idx = expand_counts((sizes + 7) >> 3)
    remaining = sizes[word_idx] - 8 * chunk_idx
    chunks = (
        uint64_view[starts[word_idx] + 8 * chunk_idx]
        & _BYTE_MASKS[np.minimum(remaining, 8)]
    )
    chunk_hashes = mix64(chunks + remaining.view(np.uint64) * _HASH_MULTIPLIER)
    hashes = mix64(np.add.reduceat(chunk_hashes, np.flatnonzero(chunk_idx == 0)))
    return Ragged(
        hashes, np.searchsorted(starts, utf8.offsets + np.arange(len(utf8.offsets)))
    )
