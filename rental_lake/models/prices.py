"""Price models: predicted nightly price per listing and the price effect of each amenity."""

import math

import numpy as np
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    covar_pop,
    exp,
    ln,
    lower,
    percentile_approx,
    rint,
    substring,
    trim,
    zeroifnull,
)

from rental_lake.functions.geo import geohash
from rental_lake.lake import Lake
from rental_lake.metrics.amenities import (
    AMENITY_KEYWORDS,
    amenity_cases,
    with_amenity_flags,
)
from rental_lake.models import training
from rental_lake.sources.dataset import create_dataframe

# L2 penalty that shrinks each coefficient towards zero, as an equivalent number of listings.
_RIDGE_PENALTY = 3.0
# Geohash cells of this length are about 20 by 40 kilometres.
_AREA_CELL_LENGTH = 4

_EFFECT_TERMS = ("bedrooms", *AMENITY_KEYWORDS)
_RANK_TOLERANCE = 1e-11


def build_price_dataset(lake: Lake) -> DataFrame:
    """Build size, type, amenity and location features per listing, with its ``actual_price``."""
    listing_features = training.build_listing_features(
        lake,
        with_amenity_flags(lake["listings"], "amenities_json"),
        type=lower(trim("property_type")),
        bedrooms=col("bedrooms"),
        bathrooms=rint("bathrooms"),
        guests=ceil(col("person_capacity") / 2),
        rating=rint(col("rating_value") * 2) / 2,
        superhost=col("is_superhost"),
        area=substring(geohash(), 1, _AREA_CELL_LENGTH),
        **{amenity: col(amenity) for amenity in AMENITY_KEYWORDS},
    )
    prices = lake.newest_prices.withColumnRenamed("price", "actual_price")
    return listing_features.join(prices, "room_id", "left")


def train_price_model(dataset: DataFrame, model_dir: str) -> None:
    """Fit and save a ridge regression model of log price."""
    train_count = dataset.where(
        ~training.is_holdout() & col("actual_price").isNotNull()
    ).count()
    penalty = _RIDGE_PENALTY / max(train_count, 1)
    ridge = LinearRegression(
        solver="l-bfgs", standardization=False, regParam=penalty, tol=1e-5
    )
    labelled = dataset.withColumn("label", ln("actual_price"))
    training.train_and_save(labelled, ridge, [0.0], model_dir)


def predict_prices(dataset: DataFrame, model_dir: str) -> DataFrame:
    """Score listings with a saved price model."""
    return training.apply_saved_model(dataset, model_dir).select(
        "room_id",
        training.is_holdout().alias("is_holdout"),
        "actual_price",
        exp("prediction").alias("predicted_price"),
    )


def evaluate_price_model(predictions: DataFrame) -> dict:
    """Compute holdout mean absolute log error for the model and a training-median baseline."""
    actual = ln("actual_price")
    median = (
        predictions.where(~col("is_holdout"))
        .agg(percentile_approx(actual, 0.5))
        .scalar()
    )
    holdout = predictions.where("is_holdout").withColumn("median", median)
    metrics = holdout.agg(
        F.count(actual).alias("rooms"),
        avg(F.abs(ln("predicted_price") - actual)).alias("mean_log_error"),
        avg(F.abs(col("median") - actual)).alias("mean_log_error_of_median"),
    )
    return metrics.first().asDict()


def amenity_price_effects(lake: Lake) -> DataFrame:
    """Regress log price on bedrooms and amenities using OLS with market fixed effects.

    Demeaning within each market is equivalent to fitting one intercept per market. Spark sums the
    centred cross-products, leaving five equations to solve regardless of the number of listings.
    """
    dataset = amenity_cases(lake).where(
        col("price").isNotNull() & (col("bedrooms") >= 0)
    )
    variables = [*(col(term).cast("double") for term in _EFFECT_TERMS), ln("price")]
    pairs = [(i, j) for i in range(len(variables)) for j in range(i + 1)]
    cross_products = [
        (covar_pop(variables[i], variables[j]) * F.count("*")) for i, j in pairs
    ]
    per_market = dataset.groupBy("market_id").agg(
        F.count("*").alias("cases"), array(*cross_products).alias("products")
    )
    count, *sums = per_market.agg(
        zeroifnull(F.sum("cases")),
        *(zeroifnull(F.sum(col("products")[index])) for index in range(len(pairs))),
    ).first()

    scatter = np.zeros((len(variables), len(variables)))
    for (i, j), total in zip(pairs, sums, strict=True):
        scatter[i, j] = scatter[j, i] = total
    rows = [{"term": term, "cases": count} for term in _EFFECT_TERMS]
    for row, coefficient in zip(
        rows, _solve_normal_equations(scatter[:-1, :-1], scatter[:-1, -1]), strict=False
    ):
        row.update(coefficient=coefficient, price_factor=math.exp(coefficient))
    schema = "term string, coefficient double, price_factor double, cases bigint"
    return create_dataframe(dataset.sparkSession, rows, schema)


def _solve_normal_equations(scatter: np.ndarray, target: np.ndarray) -> list[float]:
    """Solve the normal equations, returning an empty list if there is no unique solution."""
    scale = np.sqrt(np.diag(scatter))
    if not scale.all():
        return []
    if np.linalg.eigvalsh(scatter / np.outer(scale, scale)).min() < _RANK_TOLERANCE:
        return []
    return np.linalg.solve(scatter, target).tolist()
