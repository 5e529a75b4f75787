"""Derive stays, lead times and booking curves from inferred bookings."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    inline,
    lit,
    max_by,
    percentile,
    struct,
    trunc,
    when,
)

from rental_lake.functions.dates import year_month
from rental_lake.functions.numbers import share
from rental_lake.occupancy.bitmaps import unpack_bitmaps
from rental_lake.occupancy.history import is_booked

PACE_LEAD_DAYS = (0, 3, 7, 14, 21, 28)


def infer_stays(history: DataFrame) -> DataFrame:
    """Group a room's consecutive nights that were booked on the same day into stays."""
    booked = history.where(is_booked()).withColumnRenamed(
        "became_unavailable_on", "booked_on"
    )
    row_number = F.row_number().over(
        Window.partitionBy("room_id", "booked_on").orderBy("night")
    )
    return (
        booked.withColumn("_run", date_sub("night", row_number))
        .groupBy("room_id", "booked_on", "_run")
        .agg(
            F.min("night").alias("check_in"),
            count("*").cast("int").alias("nights"),
            count_if("last_available").cast("int").alias("reopened_nights"),
        )
        .select(
            "room_id",
            "check_in",
            date_add("check_in", "nights").alias("check_out"),
            "nights",
            "booked_on",
            datediff("check_in", "booked_on").alias("lead_days"),
            "reopened_nights",
        )
    )


def compute_booking_lead_times(
    history: DataFrame, room_markets: DataFrame | None = None
) -> DataFrame:
    """Compute booking lead-time statistics and the share of reopened nights per market and month.

    ``room_markets`` maps rooms to markets; omit it if ``history`` already has a row per night and
    market. Lead times are whole days, so the exact percentile buffers at most a few hundred
    distinct values.
    """
    lead_days = datediff("night", "became_unavailable_on")
    market_history = (
        history if room_markets is None else history.join(room_markets, "room_id")
    )
    return (
        market_history.where(is_booked())
        .groupBy("market_id", year_month("night").alias("year_month"))
        .agg(
            count("*").alias("booked_nights"),
            avg(lead_days).alias("mean_lead_days"),
            percentile(lead_days, 0.5).alias("median_lead_days"),
            percentile(lead_days, 0.9).alias("p90_lead_days"),
            share(col("last_available")).alias("reopened_share"),
        )
    )


def compute_booking_pace(
    daily: DataFrame,
    room_markets: DataFrame,
    as_of: date,
    leads: tuple[int, ...] = PACE_LEAD_DAYS,
) -> DataFrame:
    """Compute the share of past nights known to be unavailable, per market, month and lead time."""

    def open_at(lead_days: int) -> Column:
        is_known = datediff("night", "as_of") >= lead_days
        return max_by("available", when(is_known, col("as_of"))).alias(
            f"open_{lead_days}"
        )

    def count_nights_at(lead_days: int) -> Column:
        return struct(
            lit(lead_days).alias("lead_days"),
            count(f"open_{lead_days}").alias("known_nights"),
            count_if(~col(f"open_{lead_days}")).alias("blocked_nights"),
        )

    per_room = (
        unpack_bitmaps(daily.repartition("room_id", "block"))
        .where(col("night") < lit(as_of))
        .groupBy("room_id", "block", "night")
        .agg(*map(open_at, leads))
        .groupBy("room_id", "block", trunc("night", "month").alias("month"))
        .agg(array(*map(count_nights_at, leads)).alias("counts"))
    )
    return (
        per_room.join(room_markets, "room_id")
        .select("market_id", year_month("month").alias("year_month"), inline("counts"))
        .groupBy("market_id", "year_month", "lead_days")
        .agg(*(F.sum(c).alias(c) for c in ("known_nights", "blocked_nights")))
        .where(col("known_nights") > 0)
        .withColumn("blocked_share", col("blocked_nights") / col("known_nights"))
    )
