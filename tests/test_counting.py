"""Tests that row counts for the run log are collected during writes."""

from pyspark.sql.functions import col
from rental_lake.sources.counting import materialize_with_count
from tests.support import day, table


def test_row_count_does_not_trigger_extra_spark_job(spark):
    sc = spark.sparkContext
    sc.setJobGroup("counted", "a counted write")
    df, row_count = materialize_with_count(spark.range(1_000).where(col("id") % 3 == 0))
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert row_count == df.count() == 334
    assert len(sc.statusTracker().getJobIdsForGroup("counted")) == 1
