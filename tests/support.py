"""Helpers for building small tables and comparing results."""

import math
import os
from collections.abc import Iterable
from datetime import date, datetime, time, timedelta
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from rental_lake.clock import DEFAULT_AS_OF
from rental_lake.sources.dataset import create_dataframe
from rental_lake.sources.tables import TABLES

TODAY = DEFAULT_AS_OF


def get_data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def day(offset: int) -> date:
    """Return the date ``offset`` days after the reporting date."""
    return TODAY + timedelta(days=offset)


def at(offset: int, hour: float = 12) -> datetime:
    """Return the timestamp at ``hour``, ``offset`` days after the reporting date."""
    return datetime.combine(day(offset), time()) + timedelta(hours=hour)


def make_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    columns = StructType.fromDDL(ddl).fieldNames()
    return create_dataframe(
        spark, [dict(zip(columns, row, strict=True)) for row in rows], ddl
    )


def table(spark: SparkSession, name: str, rows: Iterable[dict] = ()) -> DataFrame:
    return create_dataframe(spark, list(rows), TABLES[name].ddl)


def tables(spark: SparkSession, **rows: Iterable[dict]) -> dict[str, DataFrame]:
    return {name: table(spark, name, table_rows) for name, table_rows in rows.items()}


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: Column | str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    return sort_rows(tuple(row.values()) for row in collect_dicts(selected_df))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first."""
    return sorted(rows, key=_sort_key)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each known table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        if path.stem in TABLES:
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
    return connection


def fetch_rows(connection: duckdb.DuckDBPyConnection, statement: str) -> list[dict]:
    result = connection.sql(statement)
    return [dict(zip(result.columns, row, strict=True)) for row in result.fetchall()]


def run_sql(statement: str, data_dir: str) -> list[dict]:
    with connect_duckdb(data_dir) as connection:
        return fetch_rows(connection, statement)


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that columns and rows match, ignoring row order and float summation-order error."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if actual:
        assert list(actual[0]) == list(
            expected[0]
        ), f"{list(actual[0])} != {list(expected[0])}"
    actual = sorted(actual, key=_row_key)
    expected = sorted(expected, key=_row_key)
    for row, expected_row in zip(actual, expected, strict=True):
        diffs = {
            c: (row[c], expected_row[c])
            for c in row
            if not _is_close(row[c], expected_row[c])
        }
        assert not diffs, f"(got, expected) {diffs} in {row}"


def _is_close(a: Any, b: Any) -> bool:
    if isinstance(a, float) and isinstance(b, float | int):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _sort_key(values: Iterable[Any]) -> list[tuple]:
    return [
        (v is not None, repr(v) if isinstance(v, list | dict) else v) for v in values
    ]


def _row_key(row: dict) -> tuple:
    """Build a sort key with non-float values first, so rounding error cannot reorder rows."""
    exact_values = [
        None if isinstance(value, float) else value for value in row.values()
    ]
    return _sort_key(exact_values), _sort_key(row.values())
