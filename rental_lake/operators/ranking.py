"""Top-N selection and row numbering within ordered groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from rental_lake.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: SortOrder, limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit in every task before the shuffle, so no single task receives all rows
    of a hot key. This only applies up to ``spark.sql.optimizer.windowGroupLimitThreshold``; larger
    limits fall back to ``add_row_numbers``.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if limit <= threshold:
        window = Window.partitionBy(*keys).orderBy(*order)
        ranked = df.withColumn(rank_col, row_number().over(window))
    else:
        ranked = add_row_numbers(df, keys, order, rank_col).withColumn(
            rank_col, col(rank_col).cast("int")
        )
    return ranked.where(col(rank_col) <= limit)


def first_per_key(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the first row of each group. ``order`` should break all ties between distinct rows."""
    return top_n_per_key(df, keys, order, 1, "_rank").drop("_rank")


def add_row_numbers(
    df: DataFrame, keys: Sequence[str], order: SortOrder, rank_col: str
) -> DataFrame:
    """Add 1-based row numbers within each group, tolerating skew. Keys must not be null.

    ``row_number`` would sort an entire group in one task. Instead, rows are range-partitioned
    evenly, and each partition is offset by the group's row count in the preceding partitions.
    """
    # Range boundaries are sampled, so materialize to give both reads below the same partitioning.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumns(
            {"_slice": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    running_count = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_slice"))
    offsets = (
        partitioned.groupBy("_slice", *keys)
        .agg(count("*").alias("_rows"), F.max("_id").alias("_last_id"))
        .select("_slice", *keys, (running_count - col("_last_id")).alias("_shift"))
    )
    with_offsets = partitioned.join(offsets, ["_slice", *keys])
    return with_offsets.select(
        *df.columns, (col("_id") + col("_shift")).alias(rank_col)
    )
