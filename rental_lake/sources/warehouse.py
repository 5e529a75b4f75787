"""Output tables: plain Parquet, written to new folders and then published by ``swap``.

A warehouse may be seeded from an input dataset. Input rows are read in place until a table is
rewritten, so appending to a large history never copies it.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date
from io import BytesIO
from typing import Any, Self

import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from rental_lake.operators.merge import get_changed_rows, get_new_rows
from rental_lake.operators.versions import build_version, get_latest_versions
from rental_lake.session import apply_defaults
from rental_lake.sources.buckets import read_bucketed, write_bucketed
from rental_lake.sources.counting import RowCounter
from rental_lake.sources.dataset import Dataset, Records, create_arrow_table
from rental_lake.sources.scratch import create_scratch_folder
from rental_lake.sources.swap import (
    INPUT,
    LOADED,
    TableFolders,
    new_folder,
    partition_of,
    version_of,
)
from rental_lake.sources.tables import TABLES

DEFAULT_ROOM_BUCKETS = 8


class Warehouse(TableFolders):
    """Reads and writes the tables under ``root`` by name.

    Tables keyed by room are split into ``room_buckets`` buckets, and a merge reads only those that
    it affects. The bucket count is fixed by the first write to ``root``.

    Concurrent jobs, such as two streams, each need their own instance.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        inputs: Dataset | dict[str, DataFrame] | None = None,
        room_buckets: int = DEFAULT_ROOM_BUCKETS,
    ):
        apply_defaults(spark)
        super().__init__(spark, root, room_buckets)
        self.spark = spark
        self.inputs = {} if inputs is None else inputs

    @classmethod
    def temporary(cls, spark: SparkSession, data_dir: str) -> Self:
        """Create a warehouse over the tables in ``data_dir`` for the application's lifetime."""
        return cls(
            spark, create_scratch_folder(spark, "warehouse"), Dataset(spark, data_dir)
        )

    def fed(self, input_overrides: Mapping[str, DataFrame]) -> Self:
        """Return a new instance over the same root, with the given input feeds overridden."""
        inputs = self.inputs | dict(input_overrides)
        warehouse = type(self)(self.spark, self.root.path, inputs, self.room_buckets)
        warehouse.followers = self.followers
        return warehouse

    def __contains__(self, name: str) -> bool:
        return self.listed(name) != [INPUT] or name in self.inputs

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    def has_input(self, name: str) -> bool:
        return INPUT in self.listed(name) and name in self.inputs

    def read(self, name: str, partitions: Collection[Any] | None = None) -> DataFrame:
        """Read a snapshot of a table or the given partitions. Later writes do not affect it."""
        return self._with_input(name, partitions).select(TABLES[name].columns)

    def read_since(self, name: str, start_partition: date | int) -> DataFrame:
        """Read partitions from ``start_partition`` onwards. Input dataset rows are not filtered."""
        parse = date.fromisoformat if isinstance(start_partition, date) else int
        partitions = set(map(partition_of, self.folders(name)))
        df = self.read_written(
            name, [value for value in partitions if parse(value) >= start_partition]
        )
        return self.inputs[name].unionByName(df) if self.has_input(name) else df

    def read_written(
        self, name: str, partitions: Collection[Any] | None = None
    ) -> DataFrame:
        """Read only the rows written to the warehouse, excluding the input dataset."""
        return self.read_folders(name, self.folders(name, partitions)).select(
            TABLES[name].columns
        )

    def read_after(self, name: str, version: int) -> DataFrame:
        """Read the rows written after ``version``, which may include older, compacted rows."""
        newer_folders = [
            folder for folder in self.folders(name) if version_of(folder) > version
        ]
        return self.read_folders(name, newer_folders).select(TABLES[name].columns)

    def read_matching(
        self, name: str, batch: DataFrame, join_keys: Sequence[str]
    ) -> DataFrame:
        """Semi-join a table with ``batch`` on ``join_keys``, reading only the batch's partitions."""
        existing = self.read(name, self.partitions_of(name, batch))
        return existing.join(batch, list(join_keys), "left_semi")

    def read_folders(self, name: str, folders: Sequence[str]) -> DataFrame:
        """Read the current rows from the given folders, including provenance columns."""
        table = TABLES[name]
        if not folders:
            return _conform_to_schema(
                name, self.spark.range(1).limit(0).drop("id"), table.columns
            )
        df = (
            self._scan_current(name, folders)
            if table.group
            else self._scan(name, folders)
        )
        return df.select(list(table.stored_types))

    def read_by_bucket(self, name: str) -> DataFrame:
        """Read a bucketed table's written rows so that a join on room shuffles only the other side.

        Intended for joining with a batch. Reports use ``read``, since a bucketed join runs only one
        task per bucket.
        """
        table, folders = TABLES[name], self.folders(name)
        if not folders:
            return self.read_folders(name, folders)
        path_glob = f"{self.root.uri}/{name}/{{{','.join(folders)}}}"
        return read_bucketed(
            self.spark, path_glob, table.ddl, table.key, self.room_buckets
        )

    def partitions_of(self, name: str, df: DataFrame) -> list[Any] | None:
        """Return the distinct partition values of ``df``, or None to mean the whole table."""
        if TABLES[name].partitioning is None or name not in self:
            return None
        return [row[0] for row in df.select(self._partition(name)).distinct().collect()]

    def write(
        self,
        name: str,
        df: DataFrame,
        groups: DataFrame | None = None,
        folder: str | None = None,
        regroup: bool = False,
        count: RowCounter | None = None,
        filled: DataFrame | None = None,
    ) -> list[str]:
        """Write ``df`` in the table's layout and return the new folders for ``swap``."""
        table = TABLES[name]
        folder = folder or new_folder(self._next_version(name))
        path = f"{self.root.uri}/{name}/{folder}"
        partitioning = table.partitioning
        df = self._with_partition(name, _conform_to_schema(name, df))
        if table.group:
            groups = None if groups is None else self._with_partition(name, groups)
            df = build_version(df, version_of(folder), groups, filled)
        if table.is_bucketed:
            write_bucketed(df, path, table.key, self.room_buckets)
            return [folder]
        if not partitioning:
            df = (df.hint("rebalance") if regroup else df).sortWithinPartitions(
                *table.key
            )
        elif regroup or partitioning.regroup:
            df = cluster_for_write(df, partitioning.column, table.key)
        writer = (count.watch(df) if count else df).write
        writer.parquet(path, partitionBy=partitioning and partitioning.column)
        return self._partition_folders(name, folder) if partitioning else [folder]

    def append(self, name: str, df: DataFrame) -> None:
        with self.atomic():
            self.swap(name, [], self.write(name, df))

    def append_missing(self, name: str, df: DataFrame) -> None:
        """Append only the rows whose key does not exist yet, so that retries are idempotent."""
        existing = self.read(name, self.partitions_of(name, df))
        self.append(name, get_new_rows(existing, df, TABLES[name].key))

    def append_records(self, name: str, records: Records) -> None:
        """Append a few rows to an unpartitioned, unbucketed table without running a Spark job."""
        folder = new_folder(self._next_version(name))
        buffer = BytesIO()
        pq.write_table(create_arrow_table(records, TABLES[name].schema), buffer)
        self.root.create(f"{name}/{folder}/records.parquet", buffer.getvalue())
        self.swap(name, [], [folder])

    def replace_records(self, name: str, records: Records) -> None:
        with self.atomic():
            self.swap(name, self.listed(name), [])
            self.append_records(name, records)

    def replace(
        self,
        name: str,
        df: DataFrame,
        partitions: Collection[Any] | None = None,
        count: RowCounter | None = None,
    ) -> None:
        """Overwrite the whole table, or only the given partitions, with ``df``."""
        with self.atomic():
            if partitions is not None and self.has_input(name):
                self.append(
                    name, self.inputs[name].where(~self._is_in(name, partitions))
                )
            old_folders = [INPUT, *self.folders(name, partitions)]
            self.swap(name, old_folders, self.write(name, df, count=count))

    def replace_groups(
        self,
        name: str,
        df: DataFrame,
        groups: DataFrame | None = None,
        label: str = LOADED,
        filled: DataFrame | None = None,
    ) -> None:
        """Append ``df`` as a new version of its groups. Any ``groups`` not in ``df`` become empty.

        A writer whose rows are already in compacted layout can indicate that with ``label``. One
        that derives its rows per group can pass the non-empty groups as ``filled``; ``df`` is then
        computed once and written without a shuffle.
        """
        with self.atomic():
            if self.has_input(name):
                self.replace(name, self[name])
            folder = new_folder(self._next_version(name), label)
            regroup = groups is not None and filled is None
            self.swap(
                name, [], self.write(name, df, groups, folder, regroup, filled=filled)
            )

    def merge(
        self,
        name: str,
        batch: DataFrame,
        merge_fn: Callable[..., DataFrame],
        **options: Any,
    ) -> None:
        """Upsert ``batch``, replacing rows that share its keys with ``merge_fn(existing, batch, key)``.

        The first merge copies in the input dataset's rows. After that, a table with row-level
        versioning gets a new version of each changed row, and any other table has the batch's
        partitions rewritten.
        """
        table, key = TABLES[name], list(TABLES[name].key)
        missing_provenance = (
            table.stored_types.keys() - table.columns - set(batch.columns)
        )
        batch = batch.withColumns(
            {c: lit(None).cast(table.stored_types[c]) for c in missing_provenance}
        )
        with self.atomic():
            is_first_merge = self.has_input(name) or not self.folders(name)
            partitions = None if is_first_merge else self.partitions_of(name, batch)
            existing = self._with_input(name, partitions)
            if is_first_merge or table.group != table.key:
                self.replace(
                    name, merge_fn(existing, batch, key, **options), partitions
                )
                return
            matched = existing.join(batch, key, "left_semi")
            merged = merge_fn(matched, batch, key, **options)
            self.replace_groups(
                name, get_changed_rows(matched, _conform_to_schema(name, merged), key)
            )

    def _with_input(self, name: str, partitions: Collection[Any] | None) -> DataFrame:
        folders = self.folders(name, partitions)
        if not self.has_input(name):
            return self.read_folders(name, folders)
        input_df = self.inputs[name].where(self._is_in(name, partitions))
        input_df = (
            _conform_to_schema(name, input_df) if TABLES[name].provenance else input_df
        )
        return (
            input_df.unionByName(self.read_folders(name, folders))
            if folders
            else input_df
        )

    def _partition(self, name: str) -> Column:
        return expr(
            TABLES[name].partitioning.expression.format(room_buckets=self.room_buckets)
        )

    def _with_partition(self, name: str, df: DataFrame) -> DataFrame:
        partitioning = TABLES[name].partitioning
        is_missing = partitioning and partitioning.column not in df.columns
        return (
            df.withColumn(partitioning.column, self._partition(name))
            if is_missing
            else df
        )

    def _is_in(self, name: str, partitions: Collection[Any] | None) -> Column:
        if not partitions:
            return lit(partitions is None)
        # Parquet statistics allow file skipping on the range predicate, but not on the IN list.
        partition_expr = self._partition(name)
        return partition_expr.between(
            min(partitions), max(partitions)
        ) & partition_expr.isin(list(partitions))

    def _scan_current(self, name: str, folders: Sequence[str]) -> DataFrame:
        """Read the latest version of each group.

        A group never changes partition, so only partitions with multiple folders need a join.
        """
        group_key = TABLES[name].group
        base_folders = {partition_of(folder): folder for folder in reversed(folders)}
        delta_folders = sorted(set(folders) - set(base_folders.values()))
        if not delta_folders:
            return get_latest_versions(self._scan(name, folders), group_key, None)
        folders_to_merge = sorted(
            {base_folders[partition_of(folder)] for folder in delta_folders}.union(
                delta_folders
            )
        )
        df = get_latest_versions(
            self._scan(name, folders_to_merge),
            group_key,
            self._scan(name, delta_folders),
        )
        unchanged_folders = sorted(set(folders) - set(folders_to_merge))
        return (
            df.unionByName(self._scan_current(name, unchanged_folders))
            if unchanged_folders
            else df
        )

    def _scan(self, name: str, folders: Sequence[str]) -> DataFrame:
        table = TABLES[name]
        base_path = f"{self.root.uri}/{name}"
        reader = self.spark.read.schema(table.file_ddl).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{folder}" for folder in folders))


def cluster_for_write(
    df: DataFrame, partition_column: str, sort_columns: Sequence[str]
) -> DataFrame:
    """Rebalance and sort ``df`` so that small partitions get one file and large ones get several."""
    return df.hint("rebalance", partition_column).sortWithinPartitions(
        partition_column, *sort_columns
    )


def _conform_to_schema(
    name: str, df: DataFrame, optional_columns: Collection[str] = ()
) -> DataFrame:
    """Cast ``df`` to the stored schema, using null for missing provenance and optional columns."""
    table = TABLES[name]
    source_columns = set(df.columns) | (set(table.columns) - set(optional_columns))
    column_exprs = {
        c: f"`{c}`" if c in source_columns else "NULL" for c in table.stored_types
    }
    return df.selectExpr(
        *(
            f"cast({column_exprs[c]} AS {data_type}) AS `{c}`"
            for c, data_type in table.stored_types.items()
        )
    )
