"""Merge and upsert operations on keyed tables, as pure functions: ``(stored, incoming) -> merged``.

Key columns must not be null and, unless documented otherwise, keys must be unique on each side.
Merges are idempotent, so rerunning a batch is safe.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when


def get_new_rows(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in ``stored``, deduplicated by key."""
    return incoming.dropDuplicates(list(keys)).join(
        stored.select(*keys), list(keys), "left_anti"
    )


def insert_missing(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Insert rows with new keys, leaving stored rows unchanged."""
    return stored.unionByName(get_new_rows(stored, incoming, keys))


def replace_groups(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    groups: DataFrame | None = None,
) -> DataFrame:
    """Delete all stored rows in the given groups, then insert the incoming rows.

    ``groups`` defaults to the groups present in ``incoming``. Pass it explicitly to delete a group
    that has no replacement rows.
    """
    replaced_keys = incoming.select(*keys).distinct() if groups is None else groups
    return stored.join(replaced_keys, list(keys), "left_anti").unionByName(incoming)


def upsert_replace(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert incoming rows, replacing the entire stored row when the key matches."""
    return replace_groups(stored, incoming, keys, incoming.select(*keys))


def upsert_coalesce(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    overwrite: Collection[str] = (),
    keep_stored: Collection[str] = (),
    greatest: Collection[str] = (),
) -> DataFrame:
    """Upsert incoming rows, updating each column only where the incoming value is not null.

    For matched keys, ``overwrite`` columns take the incoming value even if it is null,
    ``keep_stored`` columns keep the stored value even if it is null, and ``greatest`` columns take
    the larger of the two. Columns missing from ``incoming`` are unchanged.
    """
    merged_columns = _build_merge_columns(
        stored, incoming, keys, overwrite, keep_stored, greatest
    )
    return join_old_and_new(stored, incoming, keys, "full").select(merged_columns)


def update_matched(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    overwrite: Collection[str] = (),
    greatest: Collection[str] = (),
) -> DataFrame:
    """Like ``upsert_coalesce``, but incoming rows with unmatched keys are ignored."""
    merged_columns = _build_merge_columns(
        stored, incoming, keys, overwrite, (), greatest
    )
    return join_old_and_new(stored, incoming, keys, "left").select(merged_columns)


def upsert_newest(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    version: str | Sequence[str],
    keep_stored: Collection[str] = (),
) -> DataFrame:
    """Upsert whole rows, keeping the highest ``version`` per key so late-arriving data is safe.

    A null version counts as the oldest, and ties go to the incoming row. For existing keys,
    ``keep_stored`` columns retain their stored values regardless of version.
    """
    version = [version] if isinstance(version, str) else version
    is_newer_or_equal = struct(*map(new, version)) >= struct(*map(old, version))
    incoming_wins = col("_new").isNotNull() & is_newer_or_equal

    def merge_column(column: str) -> Column:
        use_incoming = col("_old").isNull() if column in keep_stored else incoming_wins
        return when(use_incoming, new(column)).otherwise(old(column)).alias(column)

    merged_columns = [
        column if column in keys else merge_column(column) for column in stored.columns
    ]
    return join_old_and_new(stored, incoming, keys, "full").select(merged_columns)


def get_changed_rows(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``after`` that are new or differ from ``before``."""
    joined = join_old_and_new(before, after.select(before.columns), keys, "right")
    return joined.where(~col("_old").eqNullSafe(col("_new"))).select(*keys, "_new.*")


def old(column: str) -> Column:
    return col(f"_old.{column}")


def new(column: str) -> Column:
    return col(f"_new.{column}")


def join_old_and_new(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys``, nesting other columns in ``_old`` and ``_new`` (null for a missing row)."""

    def nest_value_columns(df: DataFrame, struct_name: str) -> DataFrame:
        value_columns = [c for c in df.columns if c in stored.columns and c not in keys]
        return df.select(*keys, struct(*value_columns).alias(struct_name))

    return nest_value_columns(stored, "_old").join(
        nest_value_columns(incoming, "_new"), list(keys), how
    )


def _build_merge_columns(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    overwrite: Collection[str],
    keep_stored: Collection[str],
    greatest: Collection[str],
) -> list[Column]:
    def merge_column(column: str) -> Column:
        if column in keys:
            return col(column)
        old_value, new_value = old(column), new(column)
        if column not in incoming.columns:
            return old_value
        if column in overwrite:
            return when(col("_new").isNull(), old_value).otherwise(new_value)
        if column in keep_stored:
            return when(col("_old").isNull(), new_value).otherwise(old_value)
        return (
            F.greatest(new_value, old_value)
            if column in greatest
            else coalesce(new_value, old_value)
        )

    return [merge_column(column).alias(column) for column in stored.columns]
