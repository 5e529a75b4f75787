"""Shared similarity join steps: tiled pairwise comparison and component id assignment."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from rental_lake.llm.batches import group_consecutive_batches
from rental_lake.llm.runtime import map_to_rows
from rental_lake.operators.graphs import connected_components
from rental_lake.sources.scratch import materialize


def assign_tiles(members: DataFrame) -> DataFrame:
    """Split groups into tiles so that each query-target pair in a group shares exactly one tile.

    ``members`` has ``group``, ``node``, ``seeks`` (true for queries) and ``load``, the fraction of
    a tile's per-side capacity that the member uses. Queries are hashed to the rows of a grid and
    targets to its columns. All members are targets unless an optional ``sought`` column selects a
    subset. The result has one row per member and ``tile``, flagged ``is_seeker`` (query),
    ``is_target`` or both. Groups with no pairs to compare are dropped.
    """
    is_query = col("seeks")
    is_target = col("sought") if "sought" in members.columns else lit(True)
    grids = materialize(
        members.groupBy("group")
        .agg(
            count("*").alias("members"),
            ceil(F.sum(when(is_query, col("load")))).alias("height"),
            ceil(F.sum(when(is_target, col("load")))).alias("width"),
        )
        .where("members > 1 AND height > 0 AND width > 0")
        .drop("members")
    )
    height = col("height")
    width = col("width")
    cell = col("cell")
    row = pmod(xxhash64("node"), height)
    column = pmod(xxhash64("node"), width)
    column_cells = sequence(column, column + (height - 1) * width, width)
    row_cells = sequence(row * width, (row + 1) * width - 1)
    cells = (
        when(~is_query, column_cells)
        .when(~is_target, row_cells)
        .otherwise(array_union(column_cells, row_cells))
    )
    return (
        members.where(is_query | is_target)
        .join(grids, "group")
        .withColumn("cell", explode(cells))
        .select(
            xxhash64("group", cell).alias("tile"),
            (is_query & (cell - cell % width == row * width)).alias("is_seeker"),
            (is_target & (cell % width == column)).alias("is_target"),
            *members.drop("group", "seeks", "sought", "load").columns,
        )
    )


def map_tiles(
    tiles: DataFrame, compare: Callable[[pa.RecordBatch], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``compare`` to each tile. Most tiles are tiny, so many share one Arrow batch."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for _, tile_batches in group_consecutive_batches(batches, "tile"):
            yield from compare(pa.concat_batches(list(tile_batches)))

    return map_to_rows(
        tiles.repartition("tile").sortWithinPartitions("tile"),
        process_partition,
        schema,
    )


def assign_component_ids(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum id in each node's connected component, and ``leads``.

    ``nodes`` has unique ``node`` and ``digest`` columns, and a nullable, non-unique ``first_id``.
    ``leads`` marks exactly one representative per component: the node with the lowest id, nulls
    last, with ties broken by digest.
    """
    components = materialize(connected_components(nodes, "node", links))
    sort_key = struct(isnull("first_id").alias("unnamed"), "first_id", "digest")
    representatives = materialize(
        components.groupBy("component")
        .agg(F.min(sort_key).alias("leader"), count("*").alias("nodes"))
        .where("nodes > 1")
    )
    representative = coalesce("leader", sort_key)
    return components.join(representatives, "component", "left").select(
        *nodes.columns,
        representative["first_id"].alias("component_id"),
        (representative["digest"] == col("digest")).alias("leads"),
    )
