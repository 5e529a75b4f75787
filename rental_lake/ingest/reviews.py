"""Parse reviewer locations and ratings from review responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, lit, posexplode

from rental_lake.functions.arrays import coalesce_to_empty_array
from rental_lake.functions.dates import iso_utc_time
from rental_lake.functions.text import null_if_empty
from rental_lake.ingest.responses import ROOT_PATHS, is_usable, parse_responses
from rental_lake.operators.ranking import first_per_key

_REVIEWS_TYPE = """array<struct<
    id: string,
    rating: double,
    createdAt: string,
    reviewer: struct<country: string, city: string>>>"""


def parse_reviews(fetches: DataFrame) -> DataFrame:
    fields = {"reviews": (f"{ROOT_PATHS['reviews']}.reviews", _REVIEWS_TYPE)}
    return parse_responses(fetches, "reviews", fields)


def get_latest_reviews(responses: DataFrame) -> DataFrame:
    """Return the most recently fetched record for each room and review id."""
    reviews_with_id = _explode_reviews(responses).where(col("review_id").isNotNull())
    latest_first = [desc("scraped_at"), desc("fetch_id"), desc("position")]
    return first_per_key(reviews_with_id, ["room_id", "review_id"], latest_first).drop(
        "position"
    )


def build_review_summaries(responses: DataFrame) -> DataFrame:
    """Return the distinct review count, mean rating and latest fetch time for each room."""
    return aggregate_reviews_by_room(get_latest_reviews(responses))


def aggregate_reviews_by_room(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("room_id").agg(
        count("*").alias("review_count"),
        avg("rating").alias("rating_value"),
        F.max("scraped_at").alias("scraped_at"),
    )


def get_fetched_rooms(responses: DataFrame) -> DataFrame:
    """Return the fetch time of each room's latest usable page, even if it has no reviews."""
    pages = responses.where(is_usable())
    return pages.groupBy("room_id").agg(F.max("fetched_at").alias("scraped_at"))


def reviews_without_id(responses: DataFrame) -> DataFrame:
    """Return the reviews that ``get_latest_reviews`` skips for a missing id, with the reason."""
    reviews_missing_id = _explode_reviews(responses).where(col("review_id").isNull())
    return reviews_missing_id.select("fetch_id", lit("no_review_id").alias("reason"))


def _explode_reviews(responses: DataFrame) -> DataFrame:
    return (
        responses.where(is_usable())
        .select(
            "*",
            posexplode(coalesce_to_empty_array(col("reviews"))).alias(
                "position", "review"
            ),
        )
        .select(
            "room_id",
            null_if_empty("review.id").alias("review_id"),
            null_if_empty("review.reviewer.country").alias("guest_country"),
            null_if_empty("review.reviewer.city").alias("guest_city"),
            iso_utc_time(col("review.createdAt")).alias("created_at"),
            col("fetched_at").alias("scraped_at"),
            "review.rating",
            "fetch_id",
            "position",
        )
    )
