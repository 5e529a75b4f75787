"""Stage checkpointing that lets a long-running job resume after an interruption."""

import json
from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64, zeroifnull

from rental_lake.llm.runtime import materialize_result
from rental_lake.sources.files import Folder


class StageCheckpoints:
    """Checkpoints for one pipeline run over the files under ``inputs``, stored in ``folder``.

    Each stage attempt writes to a new path, which is recorded in a commit marker on completion.
    Markers are keyed by the stage's input, so a stage reruns if an input file changes or an
    upstream stage reran, but not if only its code changes. Checkpoints are never deleted.
    """

    def __init__(self, spark: SparkSession, folder: str, inputs: Sequence[str]):
        self.rows: dict[str, int] = {}
        self._spark = spark
        self._folder = Folder(spark, folder)
        self._previous = "-".join(_compute_fingerprint(spark, path) for path in inputs)

    def advance(self, stage: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Load the next stage's checkpoint, building it if missing. Record its count in ``rows``."""
        marker_path = f"{stage}/after-{self._previous}.json"
        if not self._folder.exists(marker_path):
            attempt_id = uuid4().hex
            row_count = materialize_result(
                self._spark, build, self._path(stage, attempt_id)
            ).count()
            self._folder.create(
                marker_path,
                json.dumps({"attempt": attempt_id, "rows": row_count}).encode(),
            )
        marker = json.loads(self._folder.read_text(marker_path))
        self._previous, self.rows[stage] = marker["attempt"], marker["rows"]
        return self._spark.read.parquet(self._path(stage, marker["attempt"]))

    def _path(self, stage: str, attempt_id: str) -> str:
        return f"{self._folder.path}/{stage}/{attempt_id}"


def _compute_fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the paths, sizes and modification times of a table's files without opening them."""
    files_df = spark.read.format("binaryFile").load(path)
    combined_hash = bit_xor(xxhash64("path", "length", "modificationTime"))
    return files_df.agg(F.hex(zeroifnull(combined_hash))).first()[0]
