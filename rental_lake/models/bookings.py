"""Predict the booking probability of nights that are still available a week ahead."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    concat,
    count_if,
    datediff,
    dayofweek,
    lit,
    month,
    rint,
    try_divide,
    unix_date,
    zeroifnull,
)

from rental_lake.clock import WEEK_DAYS
from rental_lake.functions.arrays import last_element, coalesce_to_empty_array
from rental_lake.lake import Lake
from rental_lake.models import training
from rental_lake.occupancy.bitmaps import get_block_id, closed
from rental_lake.occupancy.nights import Night, aggregate_per_night

DECISION_LEAD_DAYS = WEEK_DAYS

# Probabilities are rounded to this many decimal places before computing ROC AUC.
_ROC_DECIMALS = 4


def build_booking_dataset(lake: Lake) -> DataFrame:
    """Build features and booking labels for past nights.

    A night is included if it was available at its last observation at least a week ahead
    (``decided_on``) and was observed again later. To avoid leakage, ``traits`` use no scrapes
    from after ``decided_on``.
    """
    room_window = Window.partitionBy("room_id").orderBy(unix_date("as_of"))

    def closed_share_bucket(frame_start: int) -> Column:
        frame = room_window.rangeBetween(frame_start, Window.currentRow)
        share = F.sum(bit_count(closed())).over(frame) / F.sum(bit_count("seen")).over(
            frame
        )
        return F.round(share * 10).cast("int")

    def build_night_columns(night: Night) -> list[Column]:
        ahead = night.where(
            lambda day: datediff(night.date, day["as_of"]) >= DECISION_LEAD_DAYS
        )
        decision_observation = last_element(ahead.days)
        while_closed = night.where(lambda day: ~night.is_in(day["open"]))
        return [
            decision_observation.alias("look"),
            night.is_in(decision_observation["open"]).alias("available"),
            night.last_day().alias("last_seen_on"),
            while_closed.last_day().alias("last_closed_on"),
        ]

    demand = {
        "closed_now": closed_share_bucket(Window.currentRow),
        "closed_so_far": closed_share_bucket(Window.unboundedPreceding),
    }
    past = lake.daily_bitmaps.withColumns(demand).where(
        col("block") <= get_block_id(lake.as_of)
    )
    nights = (
        aggregate_per_night(past, build_night_columns, list(demand))
        .withColumns(
            {"decided_on": col("look.as_of"), **{c: col("look")[c] for c in demand}}
        )
        .where(col("night") < lit(lake.as_of))
        .where(col("available") & (col("last_seen_on") > col("decided_on")))
    )
    listing_features = training.build_listing_features(
        lake, lake["listings"], rating=rint(col("rating_value") * 4) / 4
    )
    night_features = training.traits(
        weekday=dayofweek("night"), month=month("night"), **{c: col(c) for c in demand}
    )
    return nights.join(listing_features, "room_id", "left").select(
        "room_id",
        "night",
        "decided_on",
        (col("last_closed_on") > col("decided_on"))
        .eqNullSafe(True)
        .alias("was_booked"),
        concat(night_features, coalesce_to_empty_array(col("traits"))).alias("traits"),
    )


def train_booking_model(dataset: DataFrame, model_dir: str) -> None:
    """Fit and save a logistic regression model."""
    estimator = LogisticRegression(
        regParam=0.01, standardization=False, maxIter=15, tol=1e-4
    )
    labelled = dataset.withColumn("label", col("was_booked").cast("double"))
    training.train_and_save(labelled, estimator, [0.0, 1.0], model_dir)


def predict_bookings(dataset: DataFrame, model_dir: str) -> DataFrame:
    """Score nights with a saved booking model."""
    return training.apply_saved_model(dataset, model_dir).select(
        *dataset.drop("traits").columns,
        training.is_holdout().alias("is_holdout"),
        vector_to_array("probability")[1].alias("probability"),
    )


def evaluate_booking_model(predictions: DataFrame) -> dict:
    """Compute ROC AUC, mean predicted probability and booked share on the holdout set."""
    booked, vacant = col("booked"), col("vacant")
    holdout = predictions.where("is_holdout")
    buckets = holdout.groupBy(F.round("probability", _ROC_DECIMALS).alias("level")).agg(
        count_if("was_booked").cast("double").alias("booked"),
        count_if(~col("was_booked")).cast("double").alias("vacant"),
    )
    negatives_below = F.sum(vacant).over(Window.orderBy("level")) - vacant / 2
    night_count = F.sum(booked + vacant)
    pair_count = F.sum(booked) * F.sum(vacant)
    metrics = buckets.withColumn("outranked", negatives_below).agg(
        zeroifnull(night_count).cast("bigint").alias("nights"),
        try_divide(F.sum(booked * col("outranked")), pair_count).alias("auc"),
        (F.sum(col("level") * (booked + vacant)) / night_count).alias(
            "mean_probability"
        ),
        (F.sum(booked) / night_count).alias("booked_share"),
    )
    return metrics.first().asDict()
