"""Per-key time series operators. Time bucketing spreads hot keys across partitions."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    lag,
    last,
    lead,
    lit,
    struct,
    unix_date,
    when,
)

from rental_lake.operators.ranking import first_per_key

_RUN_CHUNK_DAYS = 32


def _chunk(time_col: str, days: int) -> Column:
    return floor(unix_date(col(time_col).cast("date")) / days)


def asof_join(
    left: DataFrame,
    right: DataFrame,
    *,
    on: str,
    left_key: Sequence[str],
    left_time: str,
    right_time: str,
    tie_break: str,
    within_days: int,
) -> DataFrame:
    """Join each left row to the latest right row at or before its time, as the struct ``match``.

    ``match`` is null if there is no such row within ``within_days``. Ties on time resolve to the
    smallest ``tie_break``. The two sides are unioned and sorted by time rather than joined, which
    avoids join fan-out. Each left row searches its own time bucket and the previous one.
    """
    bucket = _chunk(left_time, within_days)
    left_bucketed = left.select(
        "*",
        col(left_time).alias("_time"),
        explode(array(bucket, bucket - 1)).alias("_chunk"),
    )
    right_bucketed = right.select(
        on,
        col(right_time).alias("_time"),
        _chunk(right_time, within_days).alias("_chunk"),
        struct(*right.drop(on).columns).alias("match"),
    )
    running_window = (
        Window.partitionBy(on, "_chunk")
        .orderBy("_time", col(f"match.{tie_break}").desc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched_at = col(f"_found.{right_time}")
    candidates = (
        left_bucketed.unionByName(right_bucketed, allowMissingColumns=True)
        .withColumn("_found", last("match", ignorenulls=True).over(running_window))
        .where(col("match").isNull())
    )
    within_tolerance = matched_at >= col(left_time) - lit(timedelta(days=within_days))
    return first_per_key(candidates, left_key, [matched_at.desc()]).select(
        *left.columns, when(within_tolerance, col("_found")).alias("match")
    )


def build_validity_periods(
    df: DataFrame, keys: Sequence[str], time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``value_cols`` into validity periods.

    Returns ``valid_from``, ``valid_to`` (the next period's start), ``rows`` and the structs
    ``state`` and ``previous_state``. Comparison is null-safe, and times must be unique per key.

    Periods are first built within time buckets. Only a bucket's first and last periods can cross
    its boundaries, so only those two are regrouped by key and merged.
    """
    observations = df.select(
        *keys,
        _chunk(time_col, _RUN_CHUNK_DAYS).alias("_chunk"),
        col(time_col).alias("valid_from"),
        lit(None).cast(df.schema[time_col].dataType).alias("valid_to"),
        struct(*value_cols).alias("state"),
        when(lit(False), struct(*value_cols)).alias("previous_state"),
        lit(1).alias("rows"),
    )
    bucket_periods = _merge_adjacent_periods(observations, [*keys, "_chunk"])
    is_interior = col("previous_state").isNotNull() & col("valid_to").isNotNull()
    regrouped = bucket_periods.withColumn("_chunk", when(is_interior, col("_chunk")))
    return _merge_adjacent_periods(regrouped, [*keys, "_chunk"]).drop("_chunk")


def _merge_adjacent_periods(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge adjacent periods with equal state, filling null ``previous_state`` and ``valid_to``.

    Only rows that start a merged period are kept. Each derives its end and row count from the
    ``_prior_*`` columns of the next such row, or from the ``_group_*`` columns if it is the last.
    """
    window = Window.partitionBy(*keys).orderBy("valid_from")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_cols = {
        "previous_state": coalesce("previous_state", lag("state").over(window)),
        "_prior_end": coalesce(lag("valid_to").over(window), "valid_from"),
        "_prior_rows": F.sum("rows").over(window) - col("rows"),
        "_group_end": last("valid_to").over(full_window),
        "_group_rows": F.sum("rows").over(full_window),
    }
    valid_to = coalesce(lead("_prior_end").over(window), "_group_end")
    cumulative_rows = coalesce(lead("_prior_rows").over(window), "_group_rows")
    return (
        periods.withColumns(window_cols)
        .where(~col("state").eqNullSafe(col("previous_state")))
        .withColumns(
            {"valid_to": valid_to, "rows": cumulative_rows - col("_prior_rows")}
        )
        .select(periods.columns)
    )
