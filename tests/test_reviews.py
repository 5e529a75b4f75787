"""Tests for incremental updates to each room's review count and mean rating."""

from pyspark.sql.functions import col

from rental_lake.plans.intake import load_reviews
from rental_lake.sources.dataset import Dataset, read_table
from rental_lake.sources.warehouse import Warehouse
from rental_lake.sql_definitions import build_sql_statement
from tests.samples import make_review_fetch
from tests.support import (
    assert_same_rows,
    at,
    get_data_dir,
    collect_dicts,
    run_sql,
    table,
    collect_tuples,
)


def test_late_arriving_and_updated_reviews_use_latest_version(spark, tmp_path):
    initial_fetches = [
        make_review_fetch(
            5, 1, [("a", 1), ("a", 4), ("b", None), ("", 9)], fetched_at=at(-1)
        ),
        make_review_fetch(6, 2, [("a", 5)], fetched_at=at(-3)),
        make_review_fetch(7, 3, []),
        make_review_fetch(8, 4, [("a", 5)], http_status=500),
    ]
    late_fetches = [
        make_review_fetch(1, 1, [("b", 5), ("c", 3)], fetched_at=at(-2)),
        make_review_fetch(2, 1, [("a", 2)], fetched_at=at(-1)),
        make_review_fetch(3, 2, [("a", None)], fetched_at=at(-2)),
    ]
    warehouse = Warehouse(spark, tmp_path, room_buckets=2)
    batches = [
        table(spark, "raw_fetches", fetches)
        for fetches in (initial_fetches, late_fetches, initial_fetches)
    ]
    results = [load_reviews(warehouse, batch_df) for batch_df in batches]
    assert [result.rows_written for result in results] == [3, 4, 3]
    assert collect_tuples(warehouse["reviews_meta"]) == [
        (1, 3, 3.5, at(-1)),
        (2, 1, None, at(-2)),
        (3, 0, None, at(-1, 7)),
    ]
    skipped = collect_tuples(warehouse["skipped_responses"], "fetch_id", "reason")
    assert skipped == [(5, "no_review_id"), (8, "http_error")]


def test_loading_files_out_of_order_matches_full_recompute(spark, tmp_path):
    data_dir = get_data_dir("sf0.01")
    input_dir = tmp_path / "in"
    fetches_df = read_table(spark, data_dir, "raw_fetches")
    is_late = col("fetched_at") < at(-2)
    warehouse = Warehouse(spark, tmp_path / "warehouse", Dataset(spark, input_dir))
    for batch_df in (fetches_df.where(~is_late), fetches_df.where(is_late)):
        batch_df.write.mode("append").parquet(f"{input_dir}/raw_fetches.parquet")
        assert load_reviews(warehouse).rows_written > 0
    assert load_reviews(warehouse).rows_written == 0
    expected = run_sql(build_sql_statement("reviews_meta"), data_dir)
    assert_same_rows(collect_dicts(warehouse["reviews_meta"]), expected)
