"""Raw data ingestion jobs: response quarantine, reviews and external property feeds."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rental_lake.ingest import calendars, pages, property_feeds, quotes, reviews, search
from rental_lake.ingest.responses import (
    ROOT_PATHS,
    validate_fetches,
    is_usable,
    skipped_responses,
)
from rental_lake.operators.merge import upsert_coalesce, upsert_newest
from rental_lake.plans.stages import StageResult, run_stage
from rental_lake.session import run_concurrently
from rental_lake.sources.counting import materialize_with_count
from rental_lake.sources.deliveries import ingest_new_rows
from rental_lake.sources.scratch import materialize
from rental_lake.sources.warehouse import Warehouse


def materialize_parsed(responses: DataFrame) -> DataFrame:
    """Materialize parsed responses without their raw text, for reuse within a job."""
    return materialize(responses.drop("url", "body", "json_text"))


def record_skipped_responses(warehouse: Warehouse, *skipped: DataFrame) -> None:
    """Append the records a load skipped to the ``skipped_responses`` table."""
    warehouse.append_missing(
        "skipped_responses", reduce(DataFrame.unionByName, skipped)
    )


def report_all_skipped(warehouse: Warehouse) -> StageResult:
    """Record what the loads would skip across all responses, without running the loads."""
    skip_finders = {
        search.parse_search: lambda df: search.get_skipped_results(
            df, search.extract_result_cards(df)
        ),
        search.parse_map: lambda df: search.get_skipped_results(
            df, search.extract_map_cards(df)
        ),
        pages.parse_pages: pages.pages_without_facts,
        calendars.parse_calendars: calendars.undated_entries,
        quotes.parse_prices: quotes.unquoted_stays,
        reviews.parse_reviews: reviews.reviews_without_id,
    }

    def find_skipped(parser: Callable[[DataFrame], DataFrame]) -> DataFrame:
        responses = materialize_parsed(parser(warehouse["raw_fetches"]))
        return skipped_responses(responses, skip_finders[parser](responses))

    def run_job() -> int:
        skipped_dfs = run_concurrently(
            warehouse.spark, *(partial(find_skipped, parser) for parser in skip_finders)
        )
        unknown_fetches = validate_fetches(
            warehouse["raw_fetches"].where(~col("kind").isin(*ROOT_PATHS))
        )
        skipped = reduce(
            DataFrame.unionByName, skipped_dfs, skipped_responses(unknown_fetches)
        )
        skipped, rows_written = materialize_with_count(skipped)
        record_skipped_responses(warehouse, skipped)
        return rows_written

    return run_stage(warehouse, "skipped_responses", run_job)


def quarantine_fetches(warehouse: Warehouse) -> StageResult:
    """Validate new responses, store usable ones by kind, and quarantine the rest for refetching."""

    def run_job() -> int:
        processed_ids = warehouse["usable_fetches"].select("fetch_id")
        processed_ids = processed_ids.union(
            warehouse["quarantined_fetches"].select("fetch_id")
        )
        new_fetches = warehouse["raw_fetches"].join(
            processed_ids, "fetch_id", "left_anti"
        )
        validated, rows_written = materialize_with_count(validate_fetches(new_fetches))
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.append("usable_fetches", validated.where(is_usable())),
            lambda: warehouse.append(
                "quarantined_fetches", validated.where(~is_usable())
            ),
        )
        return rows_written

    return run_stage(warehouse, "quarantine", run_job)


def load_reviews(
    warehouse: Warehouse, delivery: DataFrame | None = None
) -> StageResult:
    """Load review responses from the ``delivery`` batch, or from new input files if it is None.

    A review's latest version replaces the entire row, regardless of arrival order. Reviews missing
    from later pages are retained. Reviewers are written to ``review_guests``, and each fetched
    room's review count and rating to ``reviews_meta``.
    """

    def run_job() -> int:
        new_fetches = (
            ingest_new_rows(warehouse, "raw_fetches", "reviews")
            if delivery is None
            else delivery
        )
        responses = materialize_parsed(reviews.parse_reviews(new_fetches))
        latest_reviews, rows_written = materialize_with_count(
            reviews.get_latest_reviews(responses)
        )
        skipped = skipped_responses(responses, reviews.reviews_without_id(responses))
        run_concurrently(
            warehouse.spark,
            lambda: _upsert_reviews(warehouse, "review_guests", latest_reviews),
            lambda: _summarise_reviews(
                warehouse, latest_reviews, reviews.get_fetched_rooms(responses)
            ),
            lambda: record_skipped_responses(warehouse, skipped),
        )
        return rows_written

    return run_stage(warehouse, "reviews", run_job)


def _upsert_reviews(
    warehouse: Warehouse, table: str, latest_reviews: DataFrame
) -> None:
    warehouse.merge(
        table, latest_reviews, upsert_newest, version=["scraped_at", "fetch_id"]
    )


def _summarise_reviews(
    warehouse: Warehouse, latest_reviews: DataFrame, rooms: DataFrame
) -> None:
    """Recompute the fetched rooms' aggregates, since running sums would depend on load order."""
    _upsert_reviews(warehouse, "review_ratings", latest_reviews)
    summaries = reviews.aggregate_reviews_by_room(
        warehouse.read_matching("review_ratings", rooms, ["room_id"])
    )
    updates = rooms.join(summaries.drop("scraped_at"), "room_id", "left").fillna(
        {"review_count": 0}
    )
    merge_rules = {"overwrite": ["rating_value"], "greatest": ["scraped_at"]}
    warehouse.merge("reviews_meta", updates, upsert_coalesce, **merge_rules)


def load_property_feeds(warehouse: Warehouse) -> StageResult:
    """Upsert sales, property prices and rents, and quarantine the records that lack a key."""

    def run_job() -> int:
        latest_valid = property_feeds.get_latest_valid_records(
            warehouse["property_feeds"]
        )
        records, rows_written = materialize_with_count(latest_valid)
        invalid = property_feeds.get_invalid_records(warehouse["property_feeds"])

        def upsert_feed(feed: str, table: str) -> None:
            updates = records.where(col("feed") == feed)
            warehouse.merge(table, updates, upsert_newest, version="record_id")

        run_concurrently(
            warehouse.spark,
            lambda: warehouse.append_missing("quarantined_property_records", invalid),
            *(
                partial(upsert_feed, feed, table)
                for feed, table in property_feeds.FEED_TABLES.items()
            ),
        )
        return rows_written

    return run_stage(warehouse, "property_feeds", run_job)
