"""Shared training utilities: holdout split, categorical features and model persistence."""

import json
import logging
from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    lit,
    sort_array,
)

from rental_lake.functions.arrays import coalesce_to_empty_array
from rental_lake.lake import Lake
from rental_lake.sources.dataset import create_dataframe
from rental_lake.sources.files import Folder
from rental_lake.sources.scratch import materialize

log = logging.getLogger(__name__)

# One in this many rooms is held out from training for evaluation.
HOLDOUT_MODULUS = 5

# Use the maximum vector size so that no feature is dropped from the vocabulary.
_MAX_VOCAB_SIZE = 2**31 - 1
_PRIOR_WEIGHT = 1e-6
# The prior rows' only feature, shared by all training rows. A feature unique to the prior would
# have near-zero variance and stall the solver, which scales features by their standard deviation.
_BIAS_FEATURE = "any"
_TRAINING_SCHEMA = "traits array<string>, label double, weight double"


def is_holdout() -> Column:
    return col("room_id") % HOLDOUT_MODULUS == 0


def traits(**values: Column) -> Column:
    """Encode features as categorical tokens such as ``bedrooms=2``. Null is its own category.

    Each token gets its own coefficient, so a numeric outlier cannot skew a prediction.
    """
    return array(*(concat_ws("=", lit(k), v.cast("string")) for k, v in values.items()))


def build_listing_features(
    lake: Lake, listings: DataFrame, **values: Column
) -> DataFrame:
    """Build each listing's ``traits`` from the given features, plus one token per linked market."""
    markets = (
        lake["listing_markets"]
        .groupBy("room_id")
        .agg(
            sort_array(collect_list(concat(lit("market="), "market_id"))).alias(
                "markets"
            )
        )
    )
    return listings.join(markets, "room_id", "left").select(
        "room_id",
        concat(traits(**values), coalesce_to_empty_array(col("markets"))).alias(
            "traits"
        ),
    )


def train_and_save(
    dataset: DataFrame,
    estimator: Estimator,
    prior_labels: Sequence[float],
    model_dir: str,
) -> None:
    """Fit and save a model that predicts ``label`` from ``traits``, excluding holdout rooms.

    Identical examples are aggregated into weighted rows, so the estimator iterates over far fewer
    rows. ``prior_labels`` have negligible weight and only matter when there is no training data.
    """
    prior = [
        {"traits": [_BIAS_FEATURE], "label": y, "weight": _PRIOR_WEIGHT}
        for y in prior_labels
    ]
    training_data = (
        dataset.where(~is_holdout() & col("label").isNotNull())
        .groupBy("traits", "label")
        .agg(count("*").cast("double").alias("weight"))
        .withColumn("traits", array_append("traits", _BIAS_FEATURE))
        .union(create_dataframe(dataset.sparkSession, prior, _TRAINING_SCHEMA))
    )
    vectorizer = CountVectorizer(
        inputCol="traits", outputCol="features", vocabSize=_MAX_VOCAB_SIZE
    )
    pipeline = Pipeline(stages=[vectorizer, estimator.setWeightCol("weight")])
    pipeline.fit(materialize(training_data)).save(f"{model_dir}/pipeline")


def apply_saved_model(dataset: DataFrame, model_dir: str) -> DataFrame:
    return PipelineModel.load(f"{model_dir}/pipeline").transform(dataset)


def report_model_metrics(spark: SparkSession, model_dir: str, metrics: Mapping) -> None:
    """Log the holdout metrics and write them to ``holdout.json`` in the model directory."""
    log.info("Held-out quality of the model in %s: %s", model_dir, metrics)
    Folder(spark, model_dir).create("holdout.json", json.dumps(metrics).encode())
