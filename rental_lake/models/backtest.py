"""Backtest the forecast at historical cutoff dates against actual outcomes."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, when

from rental_lake.functions.numbers import null_if_not_positive, share
from rental_lake.lake import Lake
from rental_lake.models.forecast import occupancy_forecast
from rental_lake.occupancy.history import is_booked, get_last_priced_nights
from rental_lake.session import run_concurrently
from rental_lake.sources.scratch import materialize


def run_backtest(lake: Lake, cutoffs: Sequence[date]) -> DataFrame:
    """Return actual, baseline and forecast values per cutoff, market and night since the cutoff.

    The baseline is the market's historical mean. Only offered nights of rooms scraped before the
    cutoff are included.
    """
    if not cutoffs or max(cutoffs) >= lake.as_of:
        raise ValueError(f"Give one or more cutoffs before {lake.as_of}")
    lake = lake.with_distinct_links()
    daily_bitmaps = materialize(lake.priced_daily_bitmaps)
    outcomes = materialize(
        get_last_priced_nights(daily_bitmaps).where(col("night") < lit(lake.as_of))
    )

    def build_metrics(prefix: str) -> list[Column]:
        rate = avg(null_if_not_positive("last_price"))
        return [
            share(is_booked()).alias(f"{prefix}_occupancy"),
            rate.alias(f"{prefix}_rate"),
        ]

    def evaluate_cutoff(cutoff: date) -> DataFrame:
        train_bitmaps = daily_bitmaps.where(col("as_of") < lit(cutoff))
        is_past = col("night") < lit(cutoff)
        past_nights = lake.in_markets(
            get_last_priced_nights(train_bitmaps).where(is_past)
        )
        forecast = occupancy_forecast(
            lake.on(cutoff), (lake.as_of - cutoff).days, train_bitmaps
        ).select("market_id", "night", "forecast_occupancy", "forecast_rate")
        return (
            lake.in_markets(
                outcomes.where(~is_past).join(train_bitmaps, "room_id", "left_semi")
            )
            .groupBy("market_id", "night")
            .agg(count("*").alias("room_nights"), *build_metrics("actual"))
            .join(
                past_nights.groupBy("market_id").agg(*build_metrics("baseline")),
                "market_id",
                "left",
            )
            .join(forecast, ["market_id", "night"])
            .select(lit(cutoff).alias("cutoff"), "*")
        )

    results = run_concurrently(
        daily_bitmaps.sparkSession,
        *(partial(evaluate_cutoff, cutoff) for cutoff in set(cutoffs)),
    )
    return reduce(DataFrame.union, results)


def compute_backtest_errors(results: DataFrame) -> DataFrame:
    """Compute forecast and baseline mean absolute errors per cutoff, weighted by room nights."""

    def compute_weighted_mae(model: str, metric: str) -> Column:
        actual = col(f"actual_{metric}")
        baseline = col(f"baseline_{metric}")
        weight = when(actual.isNotNull() & baseline.isNotNull(), col("room_nights"))
        total_error = F.sum(weight * F.abs(col(f"{model}_{metric}") - actual))
        return (total_error / F.sum(weight)).alias(f"{model}_{metric}_error")

    models = "forecast", "baseline"
    errors = [
        compute_weighted_mae(model, metric)
        for metric in ("occupancy", "rate")
        for model in models
    ]
    return results.groupBy("cutoff").agg(*errors).orderBy("cutoff")
