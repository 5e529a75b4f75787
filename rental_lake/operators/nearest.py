"""Exact geospatial k-nearest-neighbour search whose cost scales with output size, not density.

A fixed grid compares all pairs of points in a dense cell. Instead, points are grouped into small
voxels. Each voxel gets an upper bound on its search radius, and then probes a grid whose cells are
about that size. Voxels and cells are cubes in 3D Cartesian space, so the poles and the antimeridian
need no special handling.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    lag,
    least,
    lit,
    log2,
    sequence,
    spark_partition_id,
    struct,
    transform,
    when,
)

from rental_lake.functions.arrays import prevent_inlining
from rental_lake.functions.geo import (
    cartesian,
    great_circle_m,
    grid_column,
    grid_row,
    z_order,
)
from rental_lake.operators.ranking import top_n_per_key
from rental_lake.sources.scratch import materialize

_AXES = ("x", "y", "z")
_CURVE_BITS = 30

# Distances within a voxel of this size round to 0, and none from its centre exceeds the radius.
_VOXEL_SIZE_M = 0.25
_VOXEL_RADIUS_M = 0.22


def find_nearest_neighbours(
    points: DataFrame, id_column: str, group_column: str, k: int, max_distance_m: int
) -> DataFrame:
    """Find each point's ``k`` nearest neighbours in the same group within ``max_distance_m``.

    ``points`` must have valid ``latitude`` and ``longitude``. Returns ``neighbour_id``, a 1-based
    ``rank`` and ``distance_m``. Distances are rounded to whole metres before any comparison, and
    ties go to the smaller id.
    """
    points_3d = points.withColumn("_at", cartesian(col("latitude"), col("longitude")))
    points_3d = points_3d.withColumn("_spot", _voxel_centre(col("_at")))
    # Points with identical coordinates tie, so only the smallest ids among them can be neighbours.
    location_key = [group_column, "latitude", "longitude"]
    candidates = materialize(
        top_n_per_key(points_3d, location_key, [id_column], k + 1, "_rank")
    )
    candidates = candidates.withColumnRenamed(id_column, "neighbour_id")

    voxels = _compute_voxel_bounds(candidates, group_column, k, max_distance_m)
    pairs = (
        points_3d.join(
            _find_candidate_pairs(voxels, candidates, group_column, max_distance_m),
            [group_column, "_spot"],
        )
        .withColumn(
            "distance_m", _round_metres(great_circle_m(col("_at"), col("_other_at")))
        )
        .where(
            (col("distance_m") <= max_distance_m)
            & (col(id_column) != col("neighbour_id"))
        )
    )
    nearest = top_n_per_key(
        pairs, [id_column], ["distance_m", "neighbour_id"], k, "rank"
    )
    return nearest.select(id_column, "neighbour_id", "rank", "distance_m")


def _round_metres(metres: Column) -> Column:
    return floor(metres + 0.5).cast("int")


def _voxel_centre(position: Column) -> Column:
    grid_coords = {axis: floor(position[axis] / _VOXEL_SIZE_M) + 0.5 for axis in _AXES}
    return struct(
        *((coord * _VOXEL_SIZE_M).alias(axis) for axis, coord in grid_coords.items())
    )


def _compute_voxel_bounds(
    candidates: DataFrame, group_column: str, k: int, max_distance_m: int
) -> DataFrame:
    """Bound each voxel's neighbours by radius from its centre (``_reach``) and id (``_max_id``).

    A voxel with more than ``k`` points only needs to search distance 0 and ids up to its ``k + 1``
    smallest. Otherwise, any ``k`` other voxels give an upper bound on the distance, and adjacent
    ones on the Z-order curve give a tight bound.
    """
    row = grid_row(col("latitude"), _CURVE_BITS)
    column = grid_column(col("longitude"), _CURVE_BITS)
    curve_window = Window.partitionBy("_slice", group_column).orderBy("_curve", "_spot")
    adjacent_voxels = [
        lag("_spot", offset).over(curve_window) for offset in range(-k, k + 1) if offset
    ]
    distances = transform("_beside", lambda other: great_circle_m(col("_spot"), other))
    kth_distance_bound = _round_metres(
        array_sort(distances)[k - 1] + 2 * _VOXEL_RADIUS_M
    )
    search_distance = when(col("_max_id").isNotNull(), 0).otherwise(
        least(kth_distance_bound, lit(max_distance_m))
    )
    return (
        top_n_per_key(
            candidates, [group_column, "_spot"], ["neighbour_id"], k + 1, "_rank"
        )
        .groupBy(group_column, "_spot")
        .agg(
            F.min(z_order(row, column)).alias("_curve"),
            when(count("*") > k, F.max("neighbour_id")).alias("_max_id"),
        )
        .repartitionByRange(group_column, "_curve")
        .withColumn("_slice", spark_partition_id())
        .withColumn("_beside", array(*adjacent_voxels))
        .withColumn("_reach", prevent_inlining(search_distance + 0.5 + _VOXEL_RADIUS_M))
        .select(group_column, "_spot", "_reach", "_max_id")
    )


def _find_candidate_pairs(
    voxels: DataFrame, candidates: DataFrame, group_column: str, max_distance_m: int
) -> DataFrame:
    """Pair each voxel with the points within its bounds by probing at most eight grid cells."""
    search_radius = col("_reach")
    levels = sequence(lit(1), lit(math.ceil(math.log2(2 * (max_distance_m + 1)))))

    def to_cell_index(coordinate: Column) -> Column:
        return floor(coordinate / expr("shiftleft(1L, _level)"))

    probes = voxels.withColumn("_level", ceil(log2(2 * search_radius)).cast("int"))
    index = candidates.select(
        group_column,
        "neighbour_id",
        col("_at").alias("_other_at"),
        explode(levels).alias("_level"),
    )
    for axis in _AXES:
        centre = col("_spot")[axis]
        overlapping_cells = sequence(
            to_cell_index(centre - search_radius), to_cell_index(centre + search_radius)
        )
        probes = probes.withColumn(axis, explode(overlapping_cells))
        index = index.withColumn(axis, to_cell_index(col("_other_at")[axis]))
    # Prevent a broadcast join: the planner's size estimate for the index omits the exploded levels.
    return (
        probes.join(index.hint("merge"), [group_column, "_level", *_AXES])
        .where(col("_max_id").isNull() | (col("neighbour_id") <= col("_max_id")))
        .where(great_circle_m(col("_spot"), col("_other_at")) <= search_radius)
        .select(group_column, "_spot", "neighbour_id", "_other_at")
    )
