"""Input tables: a read-only directory with one ``<table>.parquet`` file or directory per table."""

from collections.abc import Mapping, Sequence
from typing import Any, Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rental_lake.session import apply_defaults
from rental_lake.sources.files import Folder
from rental_lake.sources.tables import TABLES

Records = Sequence[Mapping[str, Any]]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, without schema inference."""
    return spark.read.schema(TABLES[name].ddl).parquet(f"{data_dir}/{name}.parquet")


def create_arrow_table(records: Records, schema: StructType) -> pa.Table:
    """Create an Arrow table from a small list of records. Missing fields become null."""
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def create_dataframe(spark: SparkSession, records: Records, ddl: str) -> DataFrame:
    """Create a DataFrame from a small list of records, using Arrow to avoid Python workers."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(create_arrow_table(records, schema), schema)


class Dataset:
    """Looks up the tables in an input directory by name. ``overrides`` take precedence."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        overrides: Mapping[str, DataFrame] | None = None,
    ):
        apply_defaults(spark)
        self._spark = spark
        self._folder = Folder(spark, data_dir)
        self._overrides = overrides or {}

    def __contains__(self, name: str) -> bool:
        return name in self._overrides or self._folder.exists(f"{name}.parquet")

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        return read_table(self._spark, self._folder.path, name)

    def __or__(self, overrides: Mapping[str, DataFrame]) -> Self:
        return type(self)(
            self._spark, self._folder.path, {**self._overrides, **overrides}
        )

    def has_files(self, name: str) -> bool:
        return name not in self._overrides and name in self

    def files(self, name: str) -> DataFrame:
        """List each table file's ``path``, ``length`` and ``modified`` time without opening it."""
        files_df = self._spark.read.format("binaryFile").load(
            f"{self._folder.path}/{name}.parquet"
        )
        return files_df.selectExpr(
            "path", "length", "unix_millis(modificationTime) AS modified"
        )

    def read_files(self, name: str, paths: Sequence[str]) -> DataFrame:
        reader = self._spark.read.schema(TABLES[name].ddl).option(
            "basePath", self._folder.path
        )
        return reader.parquet(*paths)
