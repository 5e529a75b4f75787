"""Versioned replacement of groups of rows in append-only tables.

A writer appends a full snapshot of a group, such as a room's calendar, with a higher ``version``.
If the group has no rows left, it appends one tombstone with ``is_empty`` set. Any engine can read
the current state by selecting each group's highest version and dropping the tombstones.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

VERSION_SCHEMA = "version bigint, is_empty boolean"


def build_version(
    df: DataFrame,
    version: int,
    groups: DataFrame | None = None,
    non_empty: DataFrame | None = None,
) -> DataFrame:
    """Tag ``df`` with ``version``, adding a tombstone for each of ``groups`` that has no rows.

    Pass the keys of the groups that have rows as ``non_empty`` to avoid computing ``df`` twice.
    """
    df = df.withColumn("is_empty", lit(False))
    if groups is not None:
        empty_groups = groups.join(
            df if non_empty is None else non_empty, groups.columns, "left_anti"
        )
        tombstones = empty_groups.withColumn("is_empty", lit(True))
        df = df.unionByName(tombstones, allowMissingColumns=True)
    return df.withColumn("version", lit(version).cast("bigint"))


def get_latest_versions(
    df: DataFrame, keys: Sequence[str], updates: DataFrame | None
) -> DataFrame:
    """Return the rows of each group's latest version, excluding tombstones.

    ``updates`` must contain every version after a group's first; pass None if there are none.
    Only ``updates`` is aggregated, so a large table with few appends is read without a shuffle.
    """
    df = df.where(~col("is_empty"))
    if updates is None:
        return df
    latest_versions = updates.groupBy(*keys).agg(F.max("version").alias("_newest"))
    is_current = isnull("_newest") | (col("version") == col("_newest"))
    return (
        df.join(latest_versions, list(keys), "left")
        .where(is_current)
        .select(df.columns)
    )
