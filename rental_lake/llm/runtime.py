"""Runtime helpers for the corpus operators: shipping code to executors and shared file access."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rental_lake.llm.batches import to_batches
from rental_lake.sources.files import Folder
from rental_lake.sources.scratch import (
    create_scratch_folder,
    scratch_scope,
    create_step_folder,
)

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Ship the library to executors, once per application, so they need not have it installed."""
    package_dir = Path(__file__).resolve().parents[1]
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    folder = Folder(spark, create_scratch_folder(spark, "library"))
    zip_name = f"{package_dir.name}-{uuid4().hex}.zip"
    folder.create(zip_name, buffer.getvalue())
    sc.addPyFile(f"{folder.path}/{zip_name}")
    _shipped_app_ids.add(sc.applicationId)


def map_to_rows(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]], ddl: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields tuples instead of record batches."""
    ship_library(df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return df.mapInArrow(lambda batches: to_batches(func(batches), schema), ddl)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each action in the block as soon as it completes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame], path: str | None = None
) -> DataFrame:
    """Materialize the result of ``build`` as Parquet and clean up its intermediate files.

    Without a ``path``, the result is itself intermediate and is deleted once an enclosing result
    is written.
    """
    path = path or f"{create_step_folder(spark)}/rows"
    with scratch_scope(), releasing_shuffles(spark):
        df = build()
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(
    df: DataFrame, struct_col: Column, fields: Sequence[str] = ()
) -> DataFrame:
    """Add a struct's ``fields`` (all by default) as columns, replacing any of the same name."""
    temp_name = unique_column_name(df, "result")
    df = df.withColumn(temp_name, struct_col)
    fields = fields or df.schema[temp_name].dataType.names
    return df.withColumns({field: col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def to_valid_utf8(name: str) -> Column:
    """Cast a column to a string that Python can decode, replacing invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(col(name).cast("string"))


def text_or_empty(name: str) -> Column:
    return coalesce(to_valid_utf8(name), lit(""))


def resolve_task_path(folder: Folder) -> str:
    """Resolve a possibly relative folder to a path for ``open_file`` and ``publish_file``."""
    return folder.uri.removeprefix("file:")


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads. Unlike Spark's readers, this works inside a task."""
    fs, file_path = _resolve_filesystem(path)
    return fs.open_input_file(file_path)


@contextmanager
def publish_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so readers never see a partial file."""
    fs, file_path = _resolve_filesystem(path)
    parent_dir = file_path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.{uuid4().hex}.draft"
    fs.create_dir(parent_dir)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, file_path)
