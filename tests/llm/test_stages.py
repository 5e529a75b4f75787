from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from rental_lake.llm.runtime import materialize_result
from rental_lake.llm.stages import StageCheckpoints
from tests.support import collect_tuples


@pytest.fixture
def run(spark, tmp_path):
    """Provide a two-stage job over four numbers that returns the built stage names and output rows."""
    source_path = f"{tmp_path}/numbers"
    spark.range(4).write.parquet(source_path)

    def run_stages(second_stage_expr="id * 2"):
        checkpoints = StageCheckpoints(spark, f"{tmp_path}/work", [source_path])
        built_stages = []

        def run_stage(stage, df):
            return checkpoints.advance(stage, lambda: built_stages.append(stage) or df)

        odd_df = run_stage("odd", spark.read.parquet(source_path).where("id % 2 = 1"))
        doubled_rows = collect_tuples(
            run_stage("doubled", odd_df.selectExpr(f"{second_stage_expr} AS id"))
        )
        assert checkpoints.rows == {
            "odd": len(doubled_rows),
            "doubled": len(doubled_rows),
        }
        return built_stages, doubled_rows

    return run_stages


def test_job_resumes_from_failed_stage(run):
    with pytest.raises(PySparkException, match="stopped"):
        run("if(id = 3, raise_error('stopped'), id)")
    assert run() == (["doubled"], [(2,), (6,)])
    assert run() == ([], [(2,), (6,)])


def test_new_input_file_reruns_all_stages(spark, tmp_path, run):
    run()
    spark.range(5, 6).write.mode("append").parquet(f"{tmp_path}/numbers")
    assert run() == (["odd", "doubled"], [(2,), (6,), (10,)])


def test_materialize_result_deletes_intermediate_files(spark):
    intermediate_files = []

    def build():
        intermediate_df = materialize_result(spark, lambda: spark.range(3))
        intermediate_files.extend(
            Path(urlparse(file).path) for file in intermediate_df.inputFiles()
        )
        return intermediate_df

    assert materialize_result(spark, build).count() == 3
    assert intermediate_files and not any(file.exists() for file in intermediate_files)
