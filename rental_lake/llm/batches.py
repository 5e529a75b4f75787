"""Utilities for processing Arrow batches within a task using bounded memory."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike

# Bounds task memory: intermediate arrays are about 20 times the size of the input text.
SLICE_BYTES = 2 << 20
_ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class Ragged:
    """A ragged numeric array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_rows(cls, rows: Sequence[np.ndarray]) -> "Ragged":
        return cls(np.concatenate(rows), np.cumsum([0, *map(len, rows)]))

    @classmethod
    def from_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype: DTypeLike
    ) -> "Ragged":
        """Reinterpret a string or binary column as ``dtype`` values. Nulls become empty rows."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = column.cast(pa.large_binary())
        if column.null_count:
            column = column.fill_null(b"")
        _, offsets, data_buffer = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
        values = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_binary(self) -> pa.Array:
        offsets = (self.offsets * self.values.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> list[np.ndarray]:
        return [
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        ]

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean ``mask``, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs ``(i, j)`` with ``j`` in ``range(counts[i])``, as two arrays."""
    row_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        row_indices,
        np.arange(len(row_indices)) - (np.cumsum(counts) - counts)[row_indices],
    )


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def count_unique_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    values = np.sort(values)
    boundaries = find_run_boundaries(values)
    return values[boundaries[:-1]], boundaries[1:] - boundaries[:-1]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def slices(texts: pa.Array) -> list[slice]:
    """Return row slices that each cover about ``SLICE_BYTES`` of text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    boundaries = find_run_boundaries(np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES)
    return [slice(start, end) for start, end in pairwise(boundaries.tolist())]


def slice_batches(
    batches: Iterable[pa.RecordBatch], text_column: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slices(batch[text_column]):
            yield batch[row_slice]


def group_consecutive_batches(
    batches: Iterable[pa.RecordBatch], key_column: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group by a non-null integer column like ``itertools.groupby``, without buffering groups."""

    def iter_runs() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key_column].to_numpy()
            for start, end in pairwise(find_run_boundaries(keys).tolist()):
                yield int(keys[start]), batch[start:end]

    for key, group in groupby(iter_runs(), itemgetter(0)):
        yield key, map(itemgetter(1), group)


def to_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Convert tuples to record batches bounded by both row count and text size."""
    buffer: list[tuple] = []
    buffer_size = 0
    for row in rows:
        buffer.append(row)
        buffer_size += sum(
            len(value) for value in row if isinstance(value, str | bytes)
        )
        if buffer_size >= SLICE_BYTES or len(buffer) >= _ROWS_PER_BATCH:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)
