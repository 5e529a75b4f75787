"""Entry points for geospatial queries over the listings in an input directory."""

from pyspark.sql import DataFrame, SparkSession

from rental_lake.geo import cells, proximity
from rental_lake.lake import Lake


def listing_geohashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six-character geohash of each listing."""
    return cells.listing_geohashes(Lake.open(spark, data_dir))


def geohash_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live listing count and mean price per cell at three geohash precisions."""
    return cells.heatmap(Lake.open(spark, data_dir))


def supply_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent dense cells into hotspots, regardless of market bounding boxes."""
    return cells.supply_hotspots(Lake.open(spark, data_dir))


def assign_markets_by_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match listings to markets by bounding box and identify pairs that discovery missed."""
    return proximity.markets_by_box(Lake.open(spark, data_dir))


def nearest_comps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest competitors for each live listing: the five nearest with the same bedroom count."""
    return proximity.nearest_comps(Lake.open(spark, data_dir))
