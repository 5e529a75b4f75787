"""Market demand metrics: historical occupancy, forward demand, seasonality and event lift."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    greatest,
    least,
    lit,
    nullifzero,
    size,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from rental_lake.clock import MONTH_DAYS, QUARTER_DAYS, YEAR_DAYS, days_before
from rental_lake.functions.dates import (
    in_trailing_window,
    in_forward_window,
    year_month,
)
from rental_lake.lake import Lake
from rental_lake.occupancy.history import is_booked

FORWARD_HORIZONS = (MONTH_DAYS, QUARTER_DAYS)
EVENT_BASELINE_DAYS = 28


def count_offered_rooms(lake: Lake, first_night: date | None = None) -> DataFrame:
    """Count the ``rooms`` offered per market and night, grouped by their outcome's effective dates.

    ``offered_by`` is the later of the night itself and the date it was first observed as available.
    ``booked_by`` is the equivalent for being observed as booked, and is null for unbooked rooms.
    """
    nights = lake.offered_since(first_night) if first_night else lake.offered_nights
    effective_dates = [
        greatest("first_open_on", "night").alias("offered_by"),
        when(is_booked(), greatest("became_unavailable_on", "night")).alias(
            "booked_by"
        ),
    ]
    per_night = lake.in_markets(nights).groupBy("market_id", "night", *effective_dates)
    return per_night.agg(count("*").alias("rooms"))


def count_blocked_per_night(lake: Lake, horizon_days: int) -> DataFrame:
    """Count total and blocked calendar rooms per market and night over the next ``horizon_days``."""
    return (
        lake.in_markets(
            lake.availability.where(
                in_forward_window("night", lake.as_of, horizon_days)
            )
        )
        .groupBy("market_id", "night")
        .agg(
            count("*").alias("rooms"),
            count_if(~col("available")).alias("blocked_rooms"),
        )
    )


def compute_market_occupancy(lake: Lake) -> DataFrame:
    """Compute each market's booked share of offered nights over the trailing year.

    A market with no offered nights falls back to the blocked share of the coming month, which owner
    blocks inflate. The estimate is flagged as partial if it uses this fallback or has fewer than
    30 days of history.
    """
    in_trailing_year = in_trailing_window("night", lake.as_of, YEAR_DAYS)
    # Read an extra month to match the trend's lookback, so Spark can compute both from one scan.
    historical = (
        count_offered_rooms(lake, days_before(lake.as_of, MONTH_DAYS + YEAR_DAYS))
        .groupBy("market_id")
        .agg(
            _occupancy_rate(in_trailing_year).alias("past"),
            nullifzero(size(collect_set(when(in_trailing_year, col("night"))))).alias(
                "past_days"
            ),
        )
    )
    forward = (
        count_blocked_per_night(lake, MONTH_DAYS)
        .groupBy("market_id")
        .agg(
            (F.sum("blocked_rooms") / F.sum("rooms")).alias("forward"),
            least(F.sum("rooms"), lit(MONTH_DAYS)).alias("forward_days"),
        )
    )
    used_forward = col("past").isNull()
    return lake.for_every_market(historical, forward).select(
        "market_id",
        coalesce("past", "forward").alias("occupancy_est"),
        coalesce("past_days", "forward_days").cast("int").alias("window_days"),
        used_forward.alias("used_forward"),
        (used_forward | (col("past_days") < MONTH_DAYS)).alias("is_partial"),
    )


def market_forward(
    lake: Lake, horizons: tuple[int, ...] = FORWARD_HORIZONS
) -> DataFrame:
    """Compute the blocked and available shares of calendar nights per market and horizon."""
    horizon = explode(lit(list(horizons)))
    totals = (
        count_blocked_per_night(lake, max(horizons))
        .withColumn("horizon_days", horizon)
        .where(datediff("night", lit(lake.as_of)) < col("horizon_days"))
        .groupBy("market_id", "horizon_days")
        .agg(F.sum("rooms").alias("nights"), F.sum("blocked_rooms").alias("blocked"))
    )
    market_horizons = lake.for_every_market().withColumn("horizon_days", horizon)
    nights = col("nights")
    blocked = col("blocked")
    shares = market_horizons.join(totals, ["market_id", "horizon_days"], "left").select(
        "market_id",
        "horizon_days",
        zeroifnull(nights).alias("listing_nights"),
        (blocked / nights).alias("blocked_pct"),
        ((nights - blocked) / nights).alias("available_pct"),
    )
    return lake.dated(shares)


def market_seasonality(lake: Lake) -> DataFrame:
    """Compute each market's monthly blocked share and mean rate over all current calendar nights.

    Missing nightly prices are imputed with the room's mean search price in that market.
    """
    avg_search_prices = (
        lake["search_snapshots"]
        .groupBy("market_id", "room_id")
        .agg(avg("search_price").alias("usual_price"))
    )
    room_months = lake.in_markets(aggregate_room_months(lake.calendars))
    priced_months = room_months.join(
        avg_search_prices, ["market_id", "room_id"], "left"
    )
    return lake.in_configured_markets(aggregate_market_months(priced_months))


def aggregate_room_months(calendars: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate calendar nights by room, ``month`` and ``group_cols``."""
    return calendars.groupBy(
        "room_id", trunc("night", "month").alias("month"), *group_cols
    ).agg(
        count("*").alias("nights"),
        count_if(~col("available")).alias("blocked"),
        count("price").alias("priced"),
        zeroifnull(F.sum("price")).alias("price_sum"),
    )


def aggregate_market_months(room_months: DataFrame, *group_cols: str) -> DataFrame:
    """Compute seasonality from ``aggregate_room_months`` rows with a market and ``usual_price``."""
    nights = col("nights")
    priced_nights = col("priced")
    rate_sum = col("price_sum") + (nights - priced_nights) * zeroifnull("usual_price")
    nights_with_rate = when(col("usual_price").isNull(), priced_nights).otherwise(
        nights
    )
    return room_months.groupBy(
        "market_id", year_month("month").alias("year_month"), *group_cols
    ).agg(
        (F.sum("blocked") / F.sum(nights)).alias("occupancy_est"),
        try_divide(F.sum(rate_sum), F.sum(nights_with_rate)).alias("adr"),
        F.sum(nights).alias("listing_nights"),
    )


def event_demand_lift(lake: Lake) -> DataFrame:
    """Compare occupancy during each event with the preceding four weeks, per targeted market."""

    def build_period_metrics(
        period: str, first_night: Column, last_night: Column
    ) -> list[Column]:
        in_period = col("night").between(first_night, last_night)
        return [
            zeroifnull(_rooms(in_period)).alias(f"{period}_nights"),
            _occupancy_rate(in_period).alias(f"{period}_occupancy"),
        ]

    start = col("start_date")
    return (
        lake.in_configured_markets(lake.market_events)
        .join(count_offered_rooms(lake), "market_id", "left")
        .groupBy("event_id", "market_id", "demand")
        .agg(
            *build_period_metrics("event", start, col("end_date")),
            *build_period_metrics(
                "baseline", date_sub(start, EVENT_BASELINE_DAYS), date_sub(start, 1)
            ),
        )
        .select(
            "event_id",
            "market_id",
            "demand",
            "event_nights",
            "baseline_nights",
            "event_occupancy",
            "baseline_occupancy",
            try_divide("event_occupancy", "baseline_occupancy").alias(
                "occupancy_ratio"
            ),
        )
    )


def _rooms(condition: Column) -> Column:
    return F.sum(when(condition, col("rooms")))


def _occupancy_rate(in_period: Column) -> Column:
    """Aggregate ``count_offered_rooms`` rows into a period's occupancy; null if no nights match."""
    return zeroifnull(_rooms(in_period & col("booked_by").isNotNull())) / _rooms(
        in_period
    )
