"""Spatial joins that match listings to markets and to their nearest neighbours."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence

from rental_lake.functions.geo import grid_column, grid_row
from rental_lake.lake import Lake
from rental_lake.operators.nearest import find_nearest_neighbours

COMP_COUNT = 5
COMP_RADIUS_M = 2_000

# Tiles are 0.7 by 1.4 degrees, so a city's bounding box overlaps one to four of them.
_TILE_BITS = 8


def markets_by_box(lake: Lake) -> DataFrame:
    """Match listings to markets by bounding box and flag pairs already linked by discovery.

    The grid tile is the join key, so each listing is compared only with boxes overlapping its tile.
    """
    latitude = col("latitude")
    longitude = col("longitude")
    row_bounds = [grid_row(col(corner), _TILE_BITS) for corner in ("sw_lat", "ne_lat")]
    column_bounds = [
        grid_column(col(corner), _TILE_BITS) for corner in ("sw_lng", "ne_lng")
    ]
    market_tiles = (
        lake["markets"]
        .withColumn("row", explode(sequence(*row_bounds)))
        .withColumn("column", explode(sequence(*column_bounds)))
    )
    links = lake["listing_markets"].distinct().withColumn("is_linked", lit(True))
    return (
        lake["listings"]
        .select("room_id", latitude, longitude)
        .withColumn("row", grid_row(latitude, _TILE_BITS))
        .withColumn("column", grid_column(longitude, _TILE_BITS))
        .join(market_tiles, ["row", "column"])
        .where(latitude.between(col("sw_lat"), col("ne_lat")))
        .where(longitude.between(col("sw_lng"), col("ne_lng")))
        .select("room_id", "market_id")
        .join(links, ["room_id", "market_id"], "left")
        .fillna({"is_linked": False})
    )


def nearest_comps(
    lake: Lake, count: int = COMP_COUNT, radius_m: int = COMP_RADIUS_M
) -> DataFrame:
    """For each live listing, find the nearest live listings with the same number of bedrooms."""
    listings = lake.live_listings.where(
        (col("bedrooms") >= 0)
        & col("latitude").between(-90, 90)
        & col("longitude").between(-180, 180)
    ).select("room_id", "bedrooms", "latitude", "longitude")
    neighbours = find_nearest_neighbours(
        listings, "room_id", "bedrooms", count, radius_m
    )
    return neighbours.withColumnsRenamed(
        {"neighbour_id": "comp_room_id", "rank": "comp_rank"}
    )
