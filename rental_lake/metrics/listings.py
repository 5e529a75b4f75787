"""Listing-level performance metrics and competitor benchmarks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    try_divide,
    when,
    zeroifnull,
)

from rental_lake.clock import MONTH_DAYS, YEAR_DAYS
from rental_lake.functions.dates import in_trailing_window, since
from rental_lake.functions.numbers import null_if_not_positive, share
from rental_lake.lake import Lake
from rental_lake.occupancy.history import is_booked, compute_night_outcomes


def listing_performance(lake: Lake) -> DataFrame:
    """Compute each listing's occupancy and revenue over the trailing year.

    A booked night is valued at its last listed price, falling back to the room's mean search price.
    """
    booked_price = when(is_booked(), null_if_not_positive("last_price"))
    room_totals = (
        compute_night_outcomes(lake.priced_daily_bitmaps)
        .where(in_trailing_window("night", lake.as_of, YEAR_DAYS))
        .groupBy("room_id")
        .agg(
            count_if(is_booked()).alias("occupied_nights"),
            count_if(~is_booked()).alias("vacant_nights"),
            count(booked_price).alias("priced_nights"),
            F.sum(booked_price).alias("asked"),
        )
    )
    avg_search_prices = lake.priced_snapshots.groupBy("room_id").agg(
        avg("search_price").alias("usual")
    )
    occupied_nights = col("occupied_nights")
    priced_nights = col("priced_nights")
    revenue = col("asked") + (occupied_nights - priced_nights) * zeroifnull("usual")
    nights_with_rate = when(col("usual").isNull(), priced_nights).otherwise(
        occupied_nights
    )
    return (
        lake["listings"]
        .select("room_id")
        .join(room_totals, "room_id", "left")
        .fillna(0, room_totals.columns[1:])
        .join(avg_search_prices, "room_id", "left")
        .select(
            "room_id",
            occupied_nights,
            "vacant_nights",
            try_divide(occupied_nights, occupied_nights + col("vacant_nights")).alias(
                "occupancy_est"
            ),
            try_divide(revenue, nights_with_rate).alias("adr"),
            revenue.alias("revenue_est"),
        )
    )


def comp_set_benchmark(lake: Lake) -> DataFrame:
    """Compare each tracked room's rate and occupancy with the mean of its competitor set peers.

    The peer mean is derived from the set total minus the room's own value, avoiding a self-join.
    """
    rates = (
        lake.priced_snapshots.where(since("as_of", lake.as_of, MONTH_DAYS))
        .groupBy("room_id")
        .agg(avg("search_price").alias("adr"))
    )
    occupancy = (
        lake.for_rooms(lake["comp_set_members"])
        .offered_nights.where(in_trailing_window("night", lake.as_of, YEAR_DAYS))
        .groupBy("room_id")
        .agg(share(is_booked()).alias("occupancy_est"))
    )
    members = (
        lake["comp_set_members"]
        .select("comp_set_id", "room_id")
        .join(rates, "room_id", "left")
        .join(occupancy, "room_id", "left")
    )
    metrics = ("adr", "occupancy_est")
    totals = members.groupBy("comp_set_id").agg(
        (count("*") - 1).alias("peer_count"),
        *(F.sum(metric).alias(f"{metric}_sum") for metric in metrics),
        *(count(metric).alias(f"{metric}_count") for metric in metrics),
    )

    def compute_peer_mean(metric: str) -> Column:
        peer_count = col(f"{metric}_count") - col(metric).isNotNull().cast("int")
        return try_divide(col(f"{metric}_sum") - zeroifnull(metric), peer_count)

    return members.join(totals, "comp_set_id").select(
        "comp_set_id",
        "room_id",
        *metrics,
        "peer_count",
        compute_peer_mean("adr").alias("peer_adr"),
        compute_peer_mean("occupancy_est").alias("peer_occupancy"),
        try_divide("adr", compute_peer_mean("adr")).alias("rate_index"),
        try_divide("occupancy_est", compute_peer_mean("occupancy_est")).alias(
            "occupancy_index"
        ),
    )
