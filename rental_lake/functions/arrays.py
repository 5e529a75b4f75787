"""Array helpers that treat null arrays as empty."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    explode,
    flatten,
    lit,
    try_element_at,
)


def coalesce_to_empty_array(items: Column) -> Column:
    return coalesce(items, array())


def flatten_non_null(arrays: Column) -> Column:
    """Flatten an array of arrays, preserving order and skipping null inner arrays."""
    return coalesce_to_empty_array(flatten(array_compact(arrays)))


def last_element(items: Column) -> Column:
    return try_element_at(items, lit(-1))


def prevent_inlining(expression: Column) -> Column:
    """Wrap an expensive expression in a generator so downstream filters do not re-evaluate it.

    Predicate pushdown inlines a projected expression into every filter pushed below the
    projection. The optimiser cannot inline the output of a generator.
    """
    return explode(array(expression))
