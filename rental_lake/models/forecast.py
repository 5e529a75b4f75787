"""Forecast each market's final occupancy and rate for upcoming nights.

Bookings follow a proportional-hazards model. The *baseline hazard* gives the booking rate of an
available night at each lead time. It is scaled by the night's *demand* multiplier: the product of
market, weekday, event and market-month effects, each fitted as the ratio of observed to expected
bookings. Expected bookings account for how long a night was observed, so scraping gaps are not
mistaken for low demand.

Booked rooms are assumed to stay booked. Available rooms are exposed to the remaining hazard, and
rooms not yet observed that far ahead get the same cumulative hazard as past nights.

Calendar data is aggregated to counts per market, night and lead time in a single pass. Downstream
data size depends only on the date range and the number of markets.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    dayofweek,
    exp,
    expr,
    greatest,
    least,
    lit,
    log1p,
    month,
    try_divide,
    when,
    zeroifnull,
)

from rental_lake.clock import QUARTER_DAYS, days_after, days_before
from rental_lake.functions.dates import explode_date_range, in_trailing_window
from rental_lake.functions.numbers import null_if_not_positive
from rental_lake.lake import Lake
from rental_lake.occupancy.history import is_booked, compute_night_outcomes
from rental_lake.sources.scratch import materialize

# Effects in fitting order. Each is shrunk towards 1 (no effect) by this many pseudo-bookings.
_EFFECT_PRIOR_WEIGHTS = {
    ("market_id",): 10,
    ("weekday",): 10,
    ("event_demand",): 10,
    ("market_id", "month"): 200,
}

# Rooms are scraped at least weekly, so a longer gap means the room is no longer tracked.
_OBSERVED_DAYS = 8
# Lookback window, in nights, for a market's average number of observed rooms.
_SUPPLY_DAYS = 14

_COUNT_COLUMNS = (
    "offered",
    "booked",
    "open",
    "booked_prices",
    "booked_sum",
    "open_prices",
    "open_sum",
)


@dataclass(frozen=True)
class _BookingHazard:
    """Daily booking hazard per lead-time band: 0, 1, 2-3, 4-7 days and so on."""

    hazards: list[float]

    def left_at(self, lead_col: str) -> Column:
        """Return the cumulative hazard remaining between the given lead time and the night."""
        terms = (
            hazard * _days_in_band(lead_col, band)
            for band, hazard in enumerate(self.hazards)
        )
        return sum(terms, lit(0.0))


def occupancy_forecast(
    lake: Lake, days: int = QUARTER_DAYS, priced_daily: DataFrame | None = None
) -> DataFrame:
    """Return current bookings and forecasts per market for each of the next ``days`` nights.

    ``forecast_adr`` is the average rate of booked nights; ``forecast_rate`` covers all offered
    nights. Only scrapes before the reporting date are used, so an earlier date gives a backtest.
    Estimates are null if no market has past nights to fit on. Pass ``priced_daily`` to reuse the
    lake's priced observations if they are already materialized.
    """
    observations = lake.priced_daily_bitmaps if priced_daily is None else priced_daily
    counts = materialize(_count_by_lead_time(lake, observations))
    nights = _fit_and_apply_effects(
        _build_market_nights(lake, counts, _fit_booking_hazard(counts), days)
    )

    def to_probability(hazard: Column) -> Column:
        return 1 - exp(-col("demand") * hazard)

    # The final days before a night are rarely scraped, so last-minute bookings go unobserved.
    remaining_hazard = try_divide("hazard_left", "open") - col("unseen_hazard")
    offered = col("offered")
    booked = col("booked")
    recent_supply = when(in_trailing_window("night", lake.as_of, _SUPPLY_DAYS), offered)
    avg_supply = avg(recent_supply).over(Window.partitionBy("market_id"))
    estimates = {
        "pickup": to_probability(greatest(remaining_hazard, lit(0))),
        "seasonal_occupancy": to_probability(col("whole_hazard")),
        "unwatched": greatest(avg_supply - offered, lit(0)) + 1,
    }
    pickup = col("pickup")
    unobserved = col("unwatched")
    imputed_bookings = unobserved * col("seasonal_occupancy")
    occupancy = (booked + col("open") * pickup + imputed_bookings) / (
        offered + unobserved
    )
    adr = try_divide(
        col("booked_sum")
        + col("open_sum") * pickup
        + imputed_bookings * col("usual_rate"),
        col("booked_prices") + col("open_prices") * pickup + imputed_bookings,
    )
    asking_total = col("booked_sum") + col("open_sum") + unobserved * col("usual_rate")
    asking_rate = asking_total / (
        col("booked_prices") + col("open_prices") + unobserved
    )
    return (
        nights.withColumns(estimates)
        .where(col("lead_days") >= 0)
        .select(
            "market_id",
            "night",
            "lead_days",
            "event_demand",
            offered.alias("watched_rooms"),
            booked.alias("booked_rooms"),
            "seasonal_occupancy",
            occupancy.alias("forecast_occupancy"),
            coalesce(adr, "usual_rate").alias("forecast_adr"),
            asking_rate.alias("forecast_rate"),
        )
        .withColumn("forecast_revpar", col("forecast_occupancy") * col("forecast_adr"))
    )


def _count_by_lead_time(lake: Lake, priced_daily: DataFrame) -> DataFrame:
    """Aggregate offered nights and prices by the lead-time range in which they were available."""

    def lead_days(day: Column | str) -> Column:
        return greatest(datediff("night", day), lit(0))

    past_observations = priced_daily.where(col("as_of") < lit(lake.as_of))
    days_since_open = datediff(least("night", lit(lake.as_of)), "last_open_on")
    is_open = ~is_booked() & (days_since_open <= _OBSERVED_DAYS)
    price = null_if_not_positive("last_price")
    booked_price = when(is_booked(), price)
    open_price = when(is_open, price)
    return (
        lake.in_markets(compute_night_outcomes(past_observations))
        .groupBy(
            "market_id",
            "night",
            lead_days("first_open_on").alias("first_lead"),
            lead_days(coalesce("became_unavailable_on", "last_open_on")).alias(
                "last_lead"
            ),
        )
        .agg(
            count("*").alias("offered"),
            count_if(is_booked()).alias("booked"),
            count_if(is_open).alias("open"),
            count(booked_price).alias("booked_prices"),
            F.sum(booked_price).alias("booked_sum"),
            count(open_price).alias("open_prices"),
            F.sum(open_price).alias("open_sum"),
        )
    )


def _days_in_band(lead_col: str, band: int) -> Column:
    """Count the days in the band with a lead time below ``lead_col``."""
    start, end = (1 << band) // 2, 1 << band
    return expr(f"greatest(least({lead_col}, {end}) - {start}, 0)")


def _fit_booking_hazard(counts: DataFrame) -> _BookingHazard:
    """Estimate the baseline hazard as bookings per day at risk, from counts per lead-time range.

    Lead times are pooled into bands that double in width. A separate rate per lead time would
    absorb the effects of the few nights observed at that lead time.
    """
    exposed = counts.where(col("first_lead") > col("last_lead"))
    bands = range((exposed.agg(F.max("first_lead")).first()[0] or 0).bit_length() + 1)

    def estimate_hazard(band: int) -> Column:
        days_at_risk = _days_in_band("first_lead", band) - _days_in_band(
            "last_lead", band
        )
        in_band = col("last_lead").between((1 << band) // 2, (1 << band) - 1)
        bookings = F.sum(when(in_band, col("booked")))
        return zeroifnull(try_divide(bookings, F.sum(col("offered") * days_at_risk)))

    return _BookingHazard(list(exposed.agg(*map(estimate_hazard, bands)).first()))


def _build_market_nights(
    lake: Lake, counts: DataFrame, baseline: _BookingHazard, days: int
) -> DataFrame:
    """Build the market-night grid with counts and events, from observed history to the horizon."""
    entry_hazard = baseline.left_at("first_lead")
    exit_hazard = baseline.left_at("last_lead")
    totals = counts.groupBy("market_id", "night").agg(
        *(F.sum(c).alias(c) for c in _COUNT_COLUMNS),
        F.sum(col("offered") * (entry_hazard - exit_hazard)).alias("hazard_faced"),
        F.sum(col("open") * exit_hazard).alias("hazard_left"),
    )
    global_stats = counts.where(col("night") < lit(lake.as_of)).agg(
        (-log1p(-F.sum("booked") / (F.sum("offered") + 1))).alias("whole_hazard"),
        (F.sum(col("open") * exit_hazard) / (F.sum("open") + 1)).alias("unseen_hazard"),
        coalesce(
            try_divide(F.sum("booked_sum"), F.sum("booked_prices")),
            try_divide(F.sum("open_sum"), F.sum("open_prices")),
        ).alias("usual_rate"),
    )
    start_date = days_before(lake.as_of, _SUPPLY_DAYS)
    end_date = days_after(lake.as_of, days - 1)
    earlier_nights = lake.in_configured_markets(
        totals.where(col("night") < lit(start_date))
    )
    grid = lake.for_every_market().withColumn(
        "night", explode_date_range(start_date, end_date)
    )
    grid = grid.union(earlier_nights.select(grid.columns))
    return (
        grid.join(totals, ["market_id", "night"], "left")
        .fillna(0)
        .join(_classify_event_demand(lake, grid), ["market_id", "night"], "left")
        .withColumn("lead_days", datediff("night", lit(lake.as_of)))
        .withColumns({"weekday": dayofweek("night"), "month": month("night")})
        .withColumns(
            {c: lit(v).cast("double") for c, v in global_stats.first().asDict().items()}
        )
    )


def _classify_event_demand(lake: Lake, nights: DataFrame) -> DataFrame:
    """Label each market-night as 'high' or 'low' demand by majority vote of its events."""
    net_score = F.sum(when(col("demand") == "high", 1).when(col("demand") == "low", -1))
    return (
        nights.join(lake.market_events, "market_id")
        .where(col("night").between(col("start_date"), col("end_date")))
        .groupBy("market_id", "night")
        .agg(
            when(net_score > 0, "high").when(net_score < 0, "low").alias("event_demand")
        )
    )


def _fit_and_apply_effects(nights: DataFrame) -> DataFrame:
    """Fit effects sequentially on past nights, scaling ``demand`` and ``usual_rate`` by each."""

    def fit_effect(observed: Column, expected: Column, keys: tuple[str, ...]) -> Column:
        def sum_with_prior(value: Column) -> Column:
            past_value = when(col("lead_days") < 0, value).otherwise(0)
            return (
                F.sum(past_value).over(Window.partitionBy(*keys))
                + _EFFECT_PRIOR_WEIGHTS[keys]
            )

        return sum_with_prior(observed) / sum_with_prior(expected)

    demand = col("demand")
    rate = col("usual_rate")
    nights = nights.withColumn("demand", lit(1.0))
    for keys in _EFFECT_PRIOR_WEIGHTS:
        demand_effect = fit_effect(col("booked"), col("hazard_faced") * demand, keys)
        rate_effect = fit_effect(col("booked_sum") / rate, col("booked_prices"), keys)
        nights = nights.withColumns(
            {"demand": demand * demand_effect, "usual_rate": rate * rate_effect}
        )
    return nights
