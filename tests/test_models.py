"""Evaluate models against holdout data, synthetic ground truth and closed-form solutions."""

import json
import math
import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, count, explode, lit, sequence

from rental_lake.lake import Lake
from rental_lake.models import blocks, bookings, forecast, prices, queries, segments
from rental_lake.sources.dataset import Dataset
from rental_lake.sources.scratch import materialize
from tests import samples
from tests.samples import links, market, scrape, make_snapshot
from tests.support import TODAY, at, get_data_dir, day, sort_rows, collect_tuples


def test_price_model_beats_median_baseline_on_holdout(spark, tmp_path):
    scored = queries.nightly_price_model(
        spark, get_data_dir("sf0.01"), str(tmp_path)
    ).toPandas()
    assert (
        np.isfinite(scored.predicted_price).all() and (scored.predicted_price > 0).all()
    )
    holdout = scored[scored.is_holdout].dropna()
    median = scored[~scored.is_holdout].actual_price.median()
    error = np.abs(np.log(holdout.predicted_price / holdout.actual_price)).mean()
    assert error <= 0.75 * np.abs(np.log(median / holdout.actual_price)).mean()
    metrics = json.loads((tmp_path / "holdout.json").read_text())
    assert metrics["mean_log_error"] == pytest.approx(error)


def test_price_model_matches_closed_form_ridge_solution(spark, tmp_path):
    dataset_df = materialize(
        prices.build_price_dataset(Lake.open(spark, get_data_dir("sf0.01")))
    )
    prices.train_price_model(dataset_df, str(tmp_path))
    scored_df = prices.predict_prices(dataset_df, str(tmp_path))
    rows = scored_df.join(dataset_df.select("room_id", "traits"), "room_id").toPandas()
    rows = rows[~rows.is_holdout].dropna()
    design = (
        pd.get_dummies(rows.traits.explode()).groupby(level=0).sum().to_numpy(float)
    )
    design = design - design.mean(axis=0)
    label = np.log(rows.actual_price.to_numpy())
    # Spark divides the regularization penalty by the label's standard deviation.
    penalty = 3 / label.std() * np.eye(design.shape[1])
    expected = (
        design @ np.linalg.solve(design.T @ design + penalty, design.T @ label)
        + label.mean()
    )
    assert np.abs(np.log(rows.predicted_price) - expected).mean() < 0.01


def test_holdout_prices_do_not_affect_predictions(spark, tmp_path):
    def train_and_predict(name, snapshots):
        listings = [
            {"room_id": room, "bedrooms": room % 3 or None} for room in range(20)
        ]
        inputs = samples.inputs(spark, listings=listings, search_snapshots=snapshots)
        dataset_df = prices.build_price_dataset(Lake(inputs))
        model_dir = str(tmp_path / name)
        prices.train_price_model(dataset_df, model_dir)
        return dict(
            collect_tuples(
                prices.predict_prices(dataset_df, model_dir),
                "room_id",
                "predicted_price",
            )
        )

    training = [
        make_snapshot(room, 100.0 * (1 + room % 3)) for room in range(20) if room % 5
    ]
    holdout = [make_snapshot(room, 1e9) for room in range(0, 20, 5)]
    assert train_and_predict("with", training + holdout) == pytest.approx(
        train_and_predict("without", training)
    )
    assert all(
        0 < price < math.inf
        for price in train_and_predict("untrained", holdout).values()
    )


def test_collinear_amenities_yield_null_coefficients(spark):
    rng = random.Random(1)
    amenity_options = ["pool wifi", "parking", "air conditioning", ""]
    listings = [
        {
            "room_id": room,
            "last_seen": at(-1),
            "bedrooms": room % 4,
            "amenities_json": " ".join(rng.sample(amenity_options, room % 3)),
        }
        for room in range(60)
    ]
    inputs = samples.inputs(
        spark,
        markets=[market("bay")],
        listings=listings,
        listing_markets=links("bay", *range(60)),
        search_snapshots=[
            make_snapshot(room, rng.uniform(50, 500)) for room in range(60)
        ],
    )
    effects_df = prices.amenity_price_effects(Lake(inputs))
    assert collect_tuples(effects_df, "coefficient", "cases") == [(None, 60)] * 5


def test_booking_model_meets_auc_and_calibration_thresholds_on_holdout(spark, tmp_path):
    scored = queries.booking_probability_model(
        spark, get_data_dir("sf0.01"), str(tmp_path)
    ).toPandas()
    assert scored.probability.between(0, 1).all()
    holdout = scored[scored.is_holdout]
    booked_probs, vacant_probs = (
        holdout.probability[holdout.was_booked == label].to_numpy()
        for label in (True, False)
    )
    auc = (np.sign(booked_probs[:, None] - vacant_probs).mean() + 1) / 2
    assert len(holdout) >= 1_000 and auc >= 0.55
    assert holdout.probability.mean() == pytest.approx(
        holdout.was_booked.mean(), abs=0.08
    )
    metrics = json.loads((tmp_path / "holdout.json").read_text())
    assert metrics["auc"] == pytest.approx(auc, abs=1e-3)


def test_booking_dataset_matches_brute_force_without_future_leakage(spark):
    def build_dataset(rows):
        return bookings.build_booking_dataset(
            Lake(samples.inputs(spark, calendar_scrapes=rows))
        )

    rows = samples.generate_random_scrapes(seed=5)
    expected = []
    for (room, night), timeline in samples.group_observations_by_night(rows).items():
        early = [obs for obs in timeline if obs[0] <= night - timedelta(days=7)]
        later = [is_open for _, is_open in timeline[len(early) :]]
        if night < TODAY and early and early[-1][1] and later:
            expected.append((room, night, early[-1][0], not all(later)))
    assert collect_tuples(build_dataset(rows).drop("traits")) == sorted(expected)

    cutoff = day(-20)
    altered = [
        r | {"available": r["available"] and r["scraped_at"].date() <= cutoff}
        for r in rows
    ]
    before, after = (
        collect_tuples(
            build_dataset(feed).where(col("decided_on") <= cutoff).drop("was_booked")
        )
        for feed in (rows, altered)
    )
    assert before and before == after


def test_segments_are_compact_and_ordered_by_price(spark):
    lake = Lake.open(spark, get_data_dir("sf0.01"))
    rows = segments.listing_segments(lake).join(lake["listings"], "room_id").toPandas()
    features = rows[["bedrooms", "person_capacity", "amenity_count"]].assign(
        price=np.log(rows.price)
    )
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(rows.segment).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (
        list(centroids.index) == list(range(6))
        and centroids.price.is_monotonic_increasing
    )
    assert (distances.argmin(axis=1) == rows.segment).mean() >= 0.95
    assert (
        distances[rows.index, rows.segment].sum() <= 0.5 * (scaled**2).to_numpy().sum()
    )


@pytest.mark.parametrize("rooms", [0, 3])
def test_segmentation_handles_too_few_distinct_listings(spark, rooms):
    base_listing = {
        "last_seen": at(-1),
        "bedrooms": 1,
        "person_capacity": 2,
        "amenity_count": 3,
    }
    inputs = samples.inputs(
        spark,
        listings=[base_listing | {"room_id": room} for room in range(rooms)],
        search_snapshots=[make_snapshot(room, 10.0) for room in range(rooms)],
    )
    assert collect_tuples(segments.listing_segments(Lake(inputs))) == [
        (room, 10.0, 0) for room in range(rooms)
    ]


def test_forecast_backtest_beats_on_the_books_and_historical_mean_baselines(spark):
    data_dir, cutoff = get_data_dir("sf0.1"), day(-28)
    lake = Lake.open(spark, data_dir)
    agg_exprs = count("*").alias("offered"), count("became_unavailable_on").alias(
        "booked"
    )
    per_night = lake.in_markets(lake.offered_nights).groupBy("market_id", "night")
    nights = per_night.agg(*agg_exprs).toPandas()
    history = (
        nights[nights.night < cutoff].groupby("market_id")[["booked", "offered"]].sum()
    )
    predicted = forecast.occupancy_forecast(
        Lake.open(spark, data_dir, cutoff)
    ).toPandas()
    assert len(predicted) == 90 * predicted.market_id.nunique()
    assert (
        predicted.forecast_occupancy.between(0, 1).all()
        and (predicted.forecast_adr > 0).all()
    )
    joined = predicted.merge(nights[nights.night < TODAY]).query("watched_rooms > 0")
    joined = joined[joined.market_id.isin(history.index)]

    def weighted_mae(estimate):
        return np.average(
            np.abs(estimate - joined.booked / joined.offered), weights=joined.offered
        )

    on_the_books_mae = weighted_mae(joined.booked_rooms / joined.watched_rooms)
    historical_mae = weighted_mae(
        joined.market_id.map(history.booked / history.offered)
    )
    assert weighted_mae(joined.forecast_occupancy) < 0.8 * min(
        on_the_books_mae, historical_mae
    )


def test_occupancy_and_rate_forecasts_beat_historical_mean_at_backtest_cutoffs(spark):
    rows = queries.forecast_backtest(spark, get_data_dir("sf0.01")).toPandas()
    assert (
        rows.room_nights.sum() > 10_000 and rows.forecast_occupancy.between(0, 1).all()
    )
    for metric in ("occupancy", "rate"):
        valid_rows = rows.dropna(subset=[f"actual_{metric}", f"baseline_{metric}"])
        estimates = valid_rows[[f"forecast_{metric}", f"baseline_{metric}"]]
        abs_errors = estimates.sub(valid_rows[f"actual_{metric}"], axis=0).abs()
        forecast_mae, baseline_mae = np.average(
            abs_errors, axis=0, weights=valid_rows.room_nights
        )
        assert forecast_mae < baseline_mae, metric


def test_price_model_keeps_all_high_cardinality_features(spark, tmp_path):
    dataset_df = spark.range(7_000).selectExpr(
        "id AS room_id",
        "array(concat('area=', id)) AS traits",
        "100.0D + id % 7 AS actual_price",
    )
    prices.train_price_model(dataset_df, str(tmp_path))
    assert PipelineModel.load(f"{tmp_path}/pipeline").stages[-1].numFeatures > 5_600


def test_detects_injected_owner_blocks(spark):
    data_dir = get_data_dir("sf0.01")
    closed_on = day(-21)
    nights = 12
    lake = Lake.open(spark, data_dir)
    in_block = col("night").between(day(-14), day(-15 + nights))
    stayed_open = col("became_unavailable_on").isNull() & (
        col("first_open_on") < closed_on
    )
    open_counts_df = (
        lake.offered_nights.where(in_block & stayed_open).groupBy("room_id").count()
    )
    rescraped_df = lake.daily_bitmaps.where(col("as_of").between(closed_on, day(-14)))
    eligible_df = open_counts_df.where(col("count") == nights).join(
        rescraped_df, "room_id", "left_semi"
    )
    rooms = [room for (room,) in collect_tuples(eligible_df, "room_id")]
    # Simulate an owner block on twelve unbooked nights in each of these rooms.
    is_blocked = (
        col("room_id").isin(rooms) & in_block & (col("scraped_at") >= lit(closed_on))
    )
    feed_df = lake["calendar_scrapes"].withColumn(
        "available", col("available") & ~is_blocked
    )
    closures_df = blocks.classify_closures(
        Lake(Dataset(spark, data_dir, {"calendar_scrapes": feed_df}))
    )
    flagged_df = closures_df.where(
        "label = 'owner_block' AND closed_on IS NOT NULL"
    ).select("room_id", explode(sequence("first_night", "last_night")).alias("night"))
    hits = [
        hit
        for (hit,) in collect_tuples(flagged_df, col("room_id").isin(rooms) & in_block)
    ]
    assert len(rooms) >= 10
    assert sum(hits) >= 0.7 * len(hits) and sum(hits) >= 0.7 * nights * len(rooms)


def scraped_twice(room, sold):
    return scrape(room, at(-80), -70, "o" * 70, 100.0) + scrape(
        room, at(-75), -70, sold
    )


def scraped_daily(room, sold):
    daily_scrapes = [
        scrape(room, at(n), n, outcome + "o" * 5, 100.0)
        for n, outcome in enumerate(sold, -70)
    ]
    return [row for scrape_rows in daily_scrapes for row in scrape_rows]


@pytest.mark.parametrize("scraped", [scraped_twice, scraped_daily])
def test_forecast_applies_demand_lift_from_past_events(spark, scraped):
    sold = "".join(
        "x" if 30 <= night < 40 or night % 5 == 0 else "o" for night in range(70)
    )
    rows = [row for room in range(20) for row in scraped(room, sold)]
    events = [
        {
            "event_id": name,
            "start_date": day(start),
            "end_date": day(start + 9),
            "demand": "high",
        }
        for name, start in [("past", -40), ("coming", 20)]
    ]
    inputs = samples.inputs(
        spark,
        markets=[market("bay")],
        demand_events=events,
        listing_markets=links("bay", *range(20)),
        calendar_scrapes=rows,
    )
    predicted = (
        forecast.occupancy_forecast(Lake(inputs)).toPandas().set_index("lead_days")
    )
    assert predicted.forecast_occupancy[25] > 2 * predicted.forecast_occupancy[32]
    assert predicted.forecast_adr.to_numpy() == pytest.approx(100.0)


def test_distinguishes_owner_blocks_from_bookings(spark):
    def make_closure(room, pattern):
        return scrape(room, at(-60), -50, "o" * 40) + scrape(
            room, at(-55), -50, pattern
        )

    rows = [
        *make_closure(1, "xxo" * 13),
        *make_closure(2, "x" * 25),
        *make_closure(3, "x" * 25),
        *make_closure(4, "xx"),
        *scrape(4, at(-54), -50, "oo"),
        *scrape(5, at(-55), -50, "x" * 30),
        *make_closure(6, "xx"),
        *scrape(7, at(-55), -50, "oxxxo"),
    ]
    inputs = samples.inputs(
        spark,
        markets=[market("bay")],
        calendar_scrapes=rows,
        listings=[{"room_id": 6, "last_seen": at(-200)}],
        listing_markets=links("bay", *range(1, 7)),
        review_guests=[{"room_id": 3, "review_id": "r", "created_at": at(-22)}],
    )
    labelled = collect_tuples(
        blocks.classify_closures(Lake(inputs)), "room_id", "nights", "label", "reason"
    )
    assert sort_rows(set(labelled)) == [
        (1, 2, "booking", "usual_stay"),
        (2, 25, "owner_block", "too_long"),
        (3, 25, "booking", "reviewed"),
        (4, 2, "released", "reopened"),
        (5, 30, "owner_block", "never_open"),
        (6, 2, "owner_block", "not_in_search"),
        (7, 3, "unknown", "closed_when_first_seen"),
    ]
    assert collect_tuples(blocks.compute_adjusted_occupancy(Lake(inputs))) == [
        ("bay", 200, 80, 27, 2, 0.4, 51 / 173)
    ]
