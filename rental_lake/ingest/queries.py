"""Entry points that flatten the raw responses in an input directory."""

from pyspark.sql import DataFrame, SparkSession

from rental_lake.ingest import pages, reviews, search, urls
from rental_lake.sources.dataset import read_table

_CARD_KEY = ("fetch_id", "result_index")
_CARD_DETAIL_COLUMNS = (
    "title",
    "name",
    "rating_value",
    "review_count",
    "latitude",
    "longitude",
    "badges",
)
_UNIT_PRICE_COLUMNS = ("unit_amount", "unit_currency", "discounted_amount")


def _read_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_fetches")


def _read_cards(
    spark: SparkSession, data_dir: str, explained: bool = False
) -> DataFrame:
    return search.extract_result_cards(
        search.parse_search(_read_fetches(spark, data_dir), explained)
    )


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.extract_listing_pages(
        pages.parse_pages(_read_fetches(spark, data_dir))
    )


def search_result_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stay on a search page with its room id, rating, location, badges and images."""
    cards = _read_cards(spark, data_dir)
    return cards.select(
        *_CARD_KEY, "market_id", "as_of", "room_id", *_CARD_DETAIL_COLUMNS, "images"
    )


def search_result_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric nightly, discounted and total prices of every search result."""
    return _read_cards(spark, data_dir).select(
        *_CARD_KEY,
        "room_id",
        *_UNIT_PRICE_COLUMNS,
        "qualifier",
        "total_amount",
        "total_currency"
    )


def map_result_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stay in a map view with its room id and prices."""
    cards = search.extract_map_cards(search.parse_map(_read_fetches(spark, data_dir)))
    return cards.select(
        *_CARD_KEY,
        "market_id",
        "room_id",
        *_CARD_DETAIL_COLUMNS,
        *_UNIT_PRICE_COLUMNS,
        "total_amount"
    )


def search_price_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price breakdown line items of every search result."""
    return search.explode_price_breakdown(_read_cards(spark, data_dir, explained=True))


def search_result_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaning fee, service fee and long-stay discount of every search result."""
    return search.extract_fees(_read_cards(spark, data_dir, explained=True))


def search_page_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawl's pages, numbered in cursor order, with the reason pagination stopped."""
    return search.resolve_page_chains(
        search.parse_search(_read_fetches(spark, data_dir))
    )


def search_url_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective filters of every search request."""
    return urls.extract_url_filters(_read_fetches(spark, data_dir))


def extract_page_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the embedded JSON state and language from every listing page."""
    return pages.extract_page_states(pages.parse_pages(_read_fetches(spark, data_dir)))


def flatten_listing_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing page's location, room type, ratings, host, description and counts."""
    return pages.extract_page_details(_read_fetches(spark, data_dir))


def listing_page_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's co-hosts, images, rules, highlights, location notes and overview."""
    return pages.explode_page_entries(_read_pages(spark, data_dir))


def listing_amenities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per amenity on each listing page, with its group."""
    return pages.explode_page_amenities(_read_pages(spark, data_dir))


def listing_room_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the guest, bedroom, bed and bathroom counts from each room's latest page."""
    return pages.get_latest_room_counts(_read_pages(spark, data_dir))


def review_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean rating of each room's fetched reviews."""
    return reviews.build_review_summaries(
        reviews.parse_reviews(_read_fetches(spark, data_dir))
    )
