"""Intermediate results, written to shared cluster storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from rental_lake.sources.files import TemporaryFolder

_scoped_step_folders: ContextVar[list[TemporaryFolder]] = ContextVar("steps_in_scope")


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="rental-lake-")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the folder set by ``spark.checkpoint.dir``, which is optional only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return _get_local_temp_folder()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared folder that exists for the lifetime of the application."""
    return TemporaryFolder(spark, get_checkpoint_folder(spark), purpose).path


def create_step_folder(spark: SparkSession) -> str:
    """Create an empty shared folder that the enclosing ``scratch_scope``, if any, cleans up."""
    folder = TemporaryFolder(spark, get_checkpoint_folder(spark), "step")
    _scoped_step_folders.get([]).append(folder)
    return folder.path


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Eagerly compute ``df`` and truncate its lineage by writing it to shared storage.

    Unlike a checkpoint, Parquet supports column pruning and gives the planner an accurate size,
    whereas an estimate would multiply with every pass of an iterative job. The result is bound to
    the ``spark`` session, if one is given.
    """
    spark = spark or df.sparkSession
    path = f"{create_step_folder(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data materialized in the block on exit, so that streams do not accumulate it."""
    step_folders: list[TemporaryFolder] = []
    token = _scoped_step_folders.set(step_folders)
    try:
        yield
    finally:
        _scoped_step_folders.reset(token)
        for folder in step_folders:
            folder.discard()
