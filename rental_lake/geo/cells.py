"""Listing supply aggregated by geohash cell."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    inline,
    left,
    lit,
    struct,
    try_divide,
)

from rental_lake.functions.geo import cell_geohash, geohash, grid_column, grid_row
from rental_lake.functions.numbers import null_if_not_positive
from rental_lake.lake import Lake
from rental_lake.operators.graphs import connected_components
from rental_lake.sources.scratch import materialize

HEATMAP_CELL_LENGTHS = (4, 5, 6)

# (row, column) offsets to four of a cell's eight neighbours; symmetry covers the other four.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def listing_geohashes(lake: Lake) -> DataFrame:
    return lake["listings"].select("room_id", geohash().alias("geohash"))


def heatmap(
    lake: Lake, cell_lengths: tuple[int, ...] = HEATMAP_CELL_LENGTHS
) -> DataFrame:
    """Return the live listing count and mean latest price per cell at each geohash precision."""
    price = null_if_not_positive("search_price")
    latest_prices = lake.newest_snapshots.select("room_id", "search_price")
    return (
        _get_listings_with_grid_cells(lake)
        .join(latest_prices, "room_id", "left")
        .groupBy("row", "column")
        .agg(
            count("*").alias("rooms"),
            count(price).alias("priced"),
            F.sum(price).alias("sum"),
        )
        .withColumn("geohash", cell_geohash(col("row"), col("column")))
        .withColumn("cell_length", explode(lit(list(cell_lengths))))
        .groupBy(left("geohash", "cell_length").alias("cell"), "cell_length")
        .agg(
            F.sum("rooms").alias("listing_count"),
            F.sum("priced").alias("priced_count"),
            try_divide(F.sum("sum"), F.sum("priced")).alias("mean_price"),
        )
    )


def supply_hotspots(lake: Lake) -> DataFrame:
    """Cluster adjacent cells with at least the mean live listing count into hotspots."""
    cells = (
        _get_listings_with_grid_cells(lake)
        .groupBy("row", "column")
        .agg(count("*").alias("listing_count"))
    )
    dense_cells = materialize(
        cells.where(
            col("listing_count") >= cells.agg(avg("listing_count")).scalar()
        ).withColumn("cell", cell_geohash(col("row"), col("column")))
    )
    neighbour_coords = [
        struct(
            (col("row") + d_row).alias("row"), (col("column") + d_col).alias("column")
        )
        for d_row, d_col in _NEIGHBOUR_OFFSETS
    ]
    edges = (
        dense_cells.select(
            col("cell").alias("neighbour"), inline(array(*neighbour_coords))
        )
        .join(dense_cells, ["row", "column"])
        .select("cell", "neighbour")
    )
    components = connected_components(dense_cells, "cell", edges).withColumnRenamed(
        "component", "hotspot_id"
    )
    sizes = components.groupBy("hotspot_id").agg(
        count("*").alias("hotspot_cells"),
        F.sum("listing_count").alias("hotspot_listings"),
    )
    return components.join(sizes, "hotspot_id").select(
        "cell", "listing_count", *sizes.columns
    )


def _get_listings_with_grid_cells(lake: Lake) -> DataFrame:
    latitude = col("latitude")
    longitude = col("longitude")
    return lake.live_listings.where(
        latitude.isNotNull() & longitude.isNotNull()
    ).select(
        "room_id",
        grid_row(latitude).alias("row"),
        grid_column(longitude).alias("column"),
    )
