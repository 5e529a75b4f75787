"""Entry points that fit a model on an input directory and return its predictions.

Trained models are saved to ``model_dir`` (a temporary directory by default) and reloaded for
scoring. Holdout metrics are logged and saved alongside the model as ``holdout.json``.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rental_lake.clock import DEFAULT_AS_OF, days_before
from rental_lake.lake import Lake
from rental_lake.models import backtest, blocks, bookings, forecast, prices, segments
from rental_lake.models.training import report_model_metrics
from rental_lake.sources.scratch import materialize, create_scratch_folder

log = logging.getLogger(__name__)

BACKTEST_CUTOFFS = tuple(days_before(DEFAULT_AS_OF, days) for days in (90, 60, 30))


def nightly_price_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train the price model and return each listing's predicted and actual nightly price."""
    model_dir = model_dir or create_scratch_folder(spark, "price-model")
    dataset = materialize(prices.build_price_dataset(Lake.open(spark, data_dir)))
    prices.train_price_model(dataset, model_dir)
    predictions = prices.predict_prices(dataset, model_dir)
    report_model_metrics(spark, model_dir, prices.evaluate_price_model(predictions))
    return predictions


def booking_probability_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train the booking model and score past nights that were available a week ahead."""
    model_dir = model_dir or create_scratch_folder(spark, "booking-model")
    dataset = materialize(bookings.build_booking_dataset(Lake.open(spark, data_dir)))
    bookings.train_booking_model(dataset, model_dir)
    predictions = bookings.predict_bookings(dataset, model_dir)
    report_model_metrics(spark, model_dir, bookings.evaluate_booking_model(predictions))
    return predictions


def amenity_price_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the within-market price effect of each amenity and each additional bedroom."""
    return prices.amenity_price_effects(Lake.open(spark, data_dir))


def listing_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster live listings into six product segments."""
    return segments.listing_segments(Lake.open(spark, data_dir))


def market_occupancy_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each market's final occupancy and rate for the next 90 nights."""
    return forecast.occupancy_forecast(Lake.open(spark, data_dir))


def forecast_backtest(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = BACKTEST_CUTOFFS
) -> DataFrame:
    """Refit the forecast at each cutoff and return it with actuals and historical market means."""
    results = materialize(backtest.run_backtest(Lake.open(spark, data_dir), cutoffs))
    for errors in backtest.compute_backtest_errors(results).collect():
        log.info("Backtest errors: %s", errors.asDict())
    return results


def owner_block_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each run of unavailable nights as booking, owner block, released or unknown."""
    return blocks.classify_closures(Lake.open(spark, data_dir))


def occupancy_without_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return market occupancy before and after excluding owner blocks and released nights."""
    return blocks.compute_adjusted_occupancy(Lake.open(spark, data_dir))
