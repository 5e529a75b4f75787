"""Distinguish owner blocks from guest bookings.

A calendar shows both as unavailable, so blocks inflate occupancy. Their patterns differ, though:
guests book short runs of nights in listings visible in search, and often leave a review afterwards.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    lit,
    percentile,
    sequence,
    struct,
    try_divide,
    when,
)

from rental_lake.clock import MONTH_DAYS, WEEK_DAYS, YEAR_DAYS
from rental_lake.functions.dates import in_trailing_window
from rental_lake.lake import Lake
from rental_lake.occupancy.history import is_booked, was_offered
from rental_lake.operators.timeline import asof_join
from rental_lake.sources.scratch import materialize

BOOKING = "booking"
OWNER_BLOCK = "owner_block"
RELEASED = "released"
UNKNOWN = "unknown"

# Guests can leave a review for this many days after checking out.
REVIEW_WINDOW_DAYS = 14

# A room is treated as permanently closed once this many nights were observed, none ever available.
_NEVER_OPEN_THRESHOLD_NIGHTS = 15


def classify_closures(lake: Lake) -> DataFrame:
    """Return a label and reason for each run of consecutive nights that became unavailable together.

    - ``reopened``: every night is available again, so no stay took place.
    - ``never_open``: the room was observed for longer than a typical stay and was never available.
    - ``reviewed``: the run lasted at most a month and was the room's last to end before a review.
    - ``too_long``: the run exceeds both Tukey's outer fence for stay length and one week.
    - ``not_in_search``: the run closed over a month after the listing last appeared in search.
    - ``closed_when_first_seen``: there is no evidence of whether a guest or the owner closed it.
    - ``usual_stay``: the closure was observed and no other rule applies, so it counts as a booking.

    ``closed_on`` is null for nights that were already unavailable when first observed.
    """
    runs = materialize(_find_unavailable_runs(lake.night_history))
    is_never_open = ~col("room_was_offered") & (
        col("room_nights") >= _NEVER_OPEN_THRESHOLD_NIGHTS
    )
    days_since_last_seen = datediff("closed_on", col("last_seen").cast("date"))
    classification = coalesce(
        _label_when(RELEASED, "reopened", col("reopened_nights") == col("nights")),
        _label_when(OWNER_BLOCK, "never_open", is_never_open),
        _label_when(
            BOOKING, "reviewed", (col("reviews") > 0) & (col("nights") <= MONTH_DAYS)
        ),
        _label_when(
            OWNER_BLOCK, "too_long", col("nights") > _stay_length_upper_fence(runs)
        ),
        _label_when(OWNER_BLOCK, "not_in_search", days_since_last_seen > MONTH_DAYS),
        _label_when(UNKNOWN, "closed_when_first_seen", col("closed_on").isNull()),
        _label_when(BOOKING, "usual_stay", lit(True)),
    )
    return (
        runs.join(
            _count_reviews_per_run(runs, lake["review_guests"]),
            ["room_id", "first_night"],
            "left",
        )
        .join(lake["listings"].select("room_id", "last_seen"), "room_id", "left")
        .withColumn("verdict", classification)
        .select(
            "room_id", "first_night", "last_night", "nights", "closed_on", "verdict.*"
        )
    )


def compute_adjusted_occupancy(lake: Lake) -> DataFrame:
    """Compute each market's trailing-year occupancy, before and after removing false bookings.

    Owner-blocked nights count as neither offered nor booked. Released nights count as vacant.
    """
    in_trailing_year = in_trailing_window("night", lake.as_of, YEAR_DAYS)
    label = col("label")
    false_bookings = (
        classify_closures(lake)
        .where(col("closed_on").isNotNull() & (label != BOOKING))
        .select(
            "room_id",
            label,
            explode(sequence("first_night", "last_night")).alias("night"),
        )
        .where(in_trailing_year)
        .transform(lake.in_markets)
        .groupBy("market_id")
        .agg(
            count_if(label == OWNER_BLOCK).alias("owner_block_nights"),
            count_if(label == RELEASED).alias("released_nights"),
        )
    )
    unadjusted_counts = (
        lake.in_markets(lake.offered_nights.where(in_trailing_year))
        .groupBy("market_id")
        .agg(
            count("*").alias("offered_nights"),
            count_if(is_booked()).alias("closed_nights"),
        )
    )
    offered = col("offered_nights")
    closed = col("closed_nights")
    blocked = col("owner_block_nights")
    released = col("released_nights")
    return (
        lake.for_every_market(unadjusted_counts, false_bookings)
        .fillna(0)
        .withColumns(
            {
                "occupancy_est": try_divide(closed, offered),
                "adjusted_occupancy": try_divide(
                    closed - blocked - released, offered - blocked
                ),
            }
        )
    )


def _label_when(label: str, reason: str, condition: Column) -> Column:
    return when(
        condition, struct(lit(label).alias("label"), lit(reason).alias("reason"))
    )


def _find_unavailable_runs(history: DataFrame) -> DataFrame:
    room_window = Window.partitionBy("room_id")
    row_number = F.row_number().over(
        Window.partitionBy("room_id", "closed_on").orderBy("night")
    )
    room_stats = {
        "room_was_offered": bool_or(was_offered()).over(room_window),
        "room_nights": count("*").over(room_window),
    }
    return (
        history.withColumns(room_stats)
        .where(is_booked() | ~col("last_available"))
        .withColumnRenamed("became_unavailable_on", "closed_on")
        .withColumn("run", date_sub("night", row_number))
        .groupBy("room_id", "closed_on", "run", *room_stats)
        .agg(
            F.min("night").alias("first_night"),
            F.max("night").alias("last_night"),
            count("*").cast("int").alias("nights"),
            count_if("last_available").alias("reopened_nights"),
        )
    )


def _stay_length_upper_fence(runs: DataFrame) -> Column:
    q1 = percentile("nights", 0.25)
    q3 = percentile("nights", 0.75)
    upper_fence = greatest(q3 + 3 * (q3 - q1), lit(WEEK_DAYS))
    return runs.where(col("closed_on").isNotNull()).agg(upper_fence).scalar()


def _count_reviews_per_run(runs: DataFrame, reviews: DataFrame) -> DataFrame:
    daily_review_counts = (
        reviews.where(col("created_at").isNotNull())
        .groupBy("room_id", col("created_at").cast("date").alias("day"))
        .count()
    )
    stays = runs.where(col("reopened_nights") < col("nights")).select(
        "room_id", "first_night", date_add("last_night", 1).alias("check_out")
    )
    attributed_reviews = asof_join(
        daily_review_counts,
        stays,
        on="room_id",
        left_key=["room_id", "day"],
        left_time="day",
        right_time="check_out",
        tie_break="first_night",
        within_days=REVIEW_WINDOW_DAYS,
    )
    return attributed_reviews.groupBy("room_id", "match.first_night").agg(
        F.sum("count").alias("reviews")
    )
