"""Integer vector storage in Hilbert-clustered Parquet blocks with zone maps.

Neighbours on the Hilbert curve are close in space, so each block has a small bounding box. Its zone
map stores that box as the min and max of each dimension. A search uses the zone map alone to bound
the block's inner products, and skips blocks that cannot affect the result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from rental_lake.llm.batches import Ragged
from rental_lake.llm.runtime import publish_file, resolve_task_path
from rental_lake.operators.ranking import add_row_numbers
from rental_lake.sources.files import Folder
from rental_lake.sources.scratch import scratch_scope, create_step_folder

_CURVE_BITS = 8
_ZONE_MAPS_KEY = b"zone_maps"


def compute_hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return each row's Hilbert index as an order-preserving byte key (Skilling, 2004).

    ``coords`` has one column per dimension, holding unsigned integers of at most eight ``bits``.
    """
    axes = np.array(coords.T, np.uint8, order="C")
    bit_masks = [np.uint8(1 << level) for level in reversed(range(bits))]
    for bit in bit_masks[:-1]:
        for axis in axes:
            is_set = (axis & bit) > 0
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & (bit - 1))
            axes[0] ^= np.where(is_set, bit - 1, swap_mask)
            axis ^= swap_mask
    axes = np.bitwise_xor.accumulate(axes)
    last_axis = axes[-1].copy()
    for bit in bit_masks[:-1]:
        axes ^= np.where(last_axis & bit, bit - 1, np.uint8(0))
    return np.packbits(np.hstack([axes.T & bit for bit in bit_masks]), axis=1)


def encode_hilbert_key(vector_col: str, max_abs: int) -> Column:
    """Return Hilbert keys for equal-length vectors with components in ``[-max_abs, max_abs]``."""

    @arrow_udf("binary")
    def encode_vectors(vectors: pa.Array) -> pa.Array:
        coords = (to_matrix(vectors) + max_abs << _CURVE_BITS) // (2 * max_abs + 1)
        keys = compute_hilbert_keys(coords, _CURVE_BITS)
        return Ragged(
            keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1]
        ).to_binary()

    return encode_vectors(vector_col)


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix with one row per list."""
    array = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return array.flatten().to_numpy().reshape(len(array), -1)


def compute_inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products. Float64 is much faster, and exact below 2 ** 53."""
    if int(np.abs(a).max()) * int(np.abs(b).max()) * a.shape[1] < 1 << 53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


@dataclass(frozen=True)
class BlockFiles:
    """Numbered Parquet files in a shared folder, with a row group for each block."""

    folder: str
    count: int

    def path(self, file_index: int) -> str:
        return f"{self.folder}/{file_index:08d}.parquet"


class BlockReader:
    """Reader for one Parquet file that loads zone maps from the footer and blocks on demand."""

    def __init__(self, source: pa.NativeFile):
        self._file = pq.ParquetFile(source)
        footer = self._file.metadata
        zone_maps = np.frombuffer(
            bytes.fromhex(footer.metadata[_ZONE_MAPS_KEY].decode()), "<i8"
        )
        min_values, max_values = zone_maps.reshape(2, footer.num_row_groups, -1)
        self.least_labels = min_values[:, 0]
        self._lows = min_values[:, 1:]
        self.greatest_labels = max_values[:, 0]
        self._highs = max_values[:, 1:]

    def score_bounds(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the min and max inner product of each vector over each block's bounding box."""
        signed_parts = np.hstack([vectors.clip(min=0), vectors.clip(max=0)])
        corners = np.hstack([self._lows, self._highs]), np.hstack(
            [self._highs, self._lows]
        )
        return compute_inner_products(signed_parts, corners[0]), compute_inner_products(
            signed_parts, corners[1]
        )

    def read(self, block_index: int) -> pa.Table:
        return self._file.read_row_group(block_index, use_threads=False)


def write_blocks(
    df: DataFrame, order_by: Sequence[str], block_rows: int, blocks_per_file: int
) -> BlockFiles:
    """Sort ``df`` (vec_id, label, vector, curve) by ``order_by`` and write it as Parquet blocks.

    Ids must be unique and are sorted ascending within each block. All blocks but the last are full,
    regardless of input partitioning or duplicate vectors. Task retries are idempotent.
    """
    spark = df.sparkSession
    target = BlockFiles(resolve_task_path(Folder(spark, create_step_folder(spark))), 0)
    rows_per_file = block_rows * blocks_per_file

    def write_file(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        table = table.sort_by([("block", "ascending"), ("vec_id", "ascending")])
        points = np.column_stack(
            [table["label"].to_numpy(), to_matrix(table["vector"])]
        )
        block_starts = np.arange(0, len(points), block_rows)
        zone_maps = np.stack(
            [op.reduceat(points, block_starts) for op in (np.minimum, np.maximum)]
        )
        table = table.drop_columns(["file", "block"])
        with (
            publish_file(target.path(key[0].as_py())) as sink,
            pq.ParquetWriter(sink, table.schema) as writer,
        ):
            writer.write_table(table, row_group_size=block_rows)
            writer.add_key_value_metadata(
                {_ZONE_MAPS_KEY: zone_maps.astype("<i8").tobytes().hex()}
            )
        return pa.table({"file": [key[0].as_py()]})

    with scratch_scope():
        index_cols = {
            "file": expr(f"(place - 1) div {rows_per_file}"),
            "block": expr(f"(place - 1) div {block_rows}"),
        }
        indexed_df = add_row_numbers(
            df, [], [*order_by, "vec_id"], "place"
        ).withColumns(index_cols)
        files_df = (
            indexed_df.drop("place", "curve")
            .groupBy("file")
            .applyInArrow(write_file, "file bigint")
        )
        return BlockFiles(target.folder, files_df.count())
