"""Encode text word by word, caching results to avoid re-encoding repeated words."""

from collections.abc import Callable, Iterable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike

from rental_lake.llm.batches import Ragged

_CACHE_BYTES = 48 << 20
_MAX_CACHED_CHUNK_LENGTH = 64

# Exclude possible leading bytes of UTF-8 whitespace, and "<", which starts special tokens.
_IS_WORD_START = np.ones(256, bool)
_IS_WORD_START[[*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3, ord("<")]] = False


class ChunkEncoder:
    """Applies ``encode`` to texts by splitting them into chunks and caching the results.

    A chunk starts at the space or newline before a word. ``encode`` maps a list of strings to
    integer sequences, and a text's encoding must equal the concatenated encodings of its chunks.
    Only cache misses reach Python; Arrow handles deduplication, lookup and output assembly.
    """

    def __init__(
        self, encode: Callable[[list[str]], Iterable[Sequence[int]]], dtype: DTypeLike
    ):
        self._encode = encode
        self._dtype = dtype
        self._chunks = self._numbers = pa.array([], pa.binary())

    def __call__(self, texts: pa.Array) -> Ragged:
        """Return one row of encoded values per text. Nulls are treated as empty strings."""
        utf8 = Ragged.from_binary(texts, np.uint8)
        boundaries = _find_chunk_boundaries(utf8)
        chunks = Ragged(utf8.values, boundaries).to_binary().dictionary_encode()
        encoded_bytes = self._look_up(chunks.dictionary).take(chunks.indices)
        encoded = Ragged.from_binary(encoded_bytes, self._dtype)
        return Ragged(
            encoded.values, encoded.offsets[np.searchsorted(boundaries, utf8.offsets)]
        )

    def _look_up(self, distinct_chunks: pa.Array) -> pa.Array:
        # Build the hash table on the distinct chunks (far smaller) and probe it with the cache.
        match_indices = pc.index_in(self._chunks, distinct_chunks)
        is_miss = np.ones(len(distinct_chunks), bool)
        is_miss[hit_indices := match_indices.drop_null().to_numpy()] = False
        new_chunks = distinct_chunks.filter(is_miss)
        rows = list(
            self._encode(
                [chunk.decode(errors="replace") for chunk in new_chunks.to_pylist()]
            )
        )
        values = np.fromiter(chain.from_iterable(rows), self._dtype)
        new_encodings = Ragged(values, np.cumsum([0, *map(len, rows)])).to_binary()
        encodings = pa.concat_arrays(
            [self._numbers.filter(match_indices.is_valid()), new_encodings]
        )

        # Frequent chunks tend to appear early, so nothing is evicted once the cache is full.
        if self._chunks.nbytes + self._numbers.nbytes < _CACHE_BYTES:
            is_cacheable = pc.less_equal(
                pc.binary_length(new_chunks), _MAX_CACHED_CHUNK_LENGTH
            )
            self._chunks = pa.concat_arrays(
                [self._chunks, new_chunks.filter(is_cacheable)]
            )
            self._numbers = pa.concat_arrays(
                [self._numbers, new_encodings.filter(is_cacheable)]
            )
        return encodings.take(
            np.argsort(np.concatenate([hit_indices, np.flatnonzero(is_miss)]))
        )


def _find_chunk_boundaries(utf8: Ragged) -> np.ndarray:
    text_bytes = utf8.values[:-1]
    separator_indices = np.flatnonzero(
        (text_bytes == ord(" ")) | (text_bytes == ord("\n"))
    )
    is_boundary = np.zeros(len(utf8.values) + 1, bool)
    is_boundary[separator_indices] = _IS_WORD_START[utf8.values[separator_indices + 1]]
    # Ignore a separator at the end of a text, since the byte after it belongs to the next text.
    is_boundary[utf8.offsets - 1] = False
    is_boundary[utf8.offsets] = True
    return np.flatnonzero(is_boundary)
