"""Cluster live listings into product segments by price, size and amenities."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, avg, col, lit, ln, stddev_pop

from rental_lake.lake import Lake
from rental_lake.sources.scratch import materialize

NUM_SEGMENTS = 6

_SIZE_FEATURES = ("bedrooms", "person_capacity", "amenity_count")
_SEED = 7


def listing_segments(lake: Lake, segments: int = NUM_SEGMENTS) -> DataFrame:
    """Cluster live listings with k-means on standardised features.

    Listings missing a price or any feature are excluded. Segments are numbered by ascending price.
    """
    complete_listings = lake.live_listings.select("room_id", *_SIZE_FEATURES).dropna()
    listings = materialize(complete_listings.join(lake.newest_prices, "room_id"))
    features = [ln("price"), *(col(c).cast("double") for c in _SIZE_FEATURES)]
    count, means, stddevs = listings.agg(
        F.count("*"), array(*map(avg, features)), array(*map(stddev_pop, features))
    ).first()
    if count == 0:
        return listings.select("room_id", "price", lit(0).alias("segment"))

    scaled = [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, mean, stddev in zip(features, means, stddevs, strict=True)
    ]
    dataset = listings.withColumn("features", array_to_vector(array(*scaled)))
    model = KMeans(k=segments, seed=_SEED, maxIter=100, tol=0.01, solver="row").fit(
        dataset
    )
    centroid_prices = [centroid[0] for centroid in model.clusterCenters()]
    clusters_by_price = sorted(
        range(len(centroid_prices)), key=centroid_prices.__getitem__
    )
    segment = array_position(lit(clusters_by_price), col("prediction")) - 1
    return model.transform(dataset).select(
        "room_id", "price", segment.cast("int").alias("segment")
    )
