"""Bucketed, sorted tables in plain directories, so joins shuffle only the non-bucketed side.

Spark keeps bucketing metadata only in its catalog, so an external table is registered temporarily
to write data or create a reader. Dropping the table does not delete its files.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def write_bucketed(
    df: DataFrame, path: str, keys: Sequence[str], num_buckets: int
) -> None:
    """Write one file per bucket, bucketed by the first key column and sorted by all key columns."""
    writer = (
        df.repartition(num_buckets, keys[0])
        .write.bucketBy(num_buckets, keys[0])
        .sortBy(*keys)
    )
    with _temporary_table_name(df.sparkSession) as name:
        writer.saveAsTable(name, "parquet", path=path)


def read_bucketed(
    spark: SparkSession, path_glob: str, ddl: str, keys: Sequence[str], num_buckets: int
) -> DataFrame:
    """Read the ``write_bucketed`` output directories that match a glob as one bucketed table."""
    location = path_glob.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as name:
        spark.sql(f"""CREATE TABLE {name} ({ddl}) USING parquet
            CLUSTERED BY ({keys[0]}) SORTED BY ({", ".join(keys)}) INTO {num_buckets} BUCKETS
            LOCATION '{location}'""")
        return spark.table(name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"rental_lake_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
