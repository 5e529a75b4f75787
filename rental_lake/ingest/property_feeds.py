"""Validate and deduplicate external feeds of sale listings, price comps and long-term rents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, when

from rental_lake.ingest.search import DEFAULT_CURRENCY
from rental_lake.operators.ranking import first_per_key

FEED_TABLES = {
    "sale": "property_sales",
    "price_comp": "property_prices",
    "rent": "property_rents",
}


def get_latest_valid_records(feeds: DataFrame) -> DataFrame:
    """Apply corrections: keep the valid record with the highest id per feed, market, item and day."""
    valid_records = feeds.where(_rejection_reason().isNull()).withColumn(
        "_item", _item()
    )
    latest_records = first_per_key(
        valid_records, ["feed", "market_id", "_item", "as_of"], [desc("record_id")]
    )
    return latest_records.drop("_item").fillna({"currency": DEFAULT_CURRENCY})


def get_invalid_records(feeds: DataFrame) -> DataFrame:
    """Return distinct records with a missing or invalid key, with the rejection reason."""
    return (
        feeds.withColumn("reason", _rejection_reason())
        .where(col("reason").isNotNull())
        .distinct()
    )


def _item() -> Column:
    """Return the item key: the external listing id for sales, otherwise the bedroom count."""
    is_sale = col("feed") == "sale"
    return when(is_sale, col("listing_ext_id")).otherwise(
        col("bedrooms").cast("string")
    )


def _rejection_reason() -> Column:
    return (
        when(col("feed").isNull() | ~col("feed").isin(*FEED_TABLES), "unknown_feed")
        .when(col("market_id").isNull(), "no_market")
        .when(col("as_of").isNull(), "no_date")
        .when(_item().isNull(), "no_item")
    )
