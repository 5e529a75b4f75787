"""Data quality checks: calendar feed coverage, key uniqueness and referential integrity."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count_distinct, count_if, lit, when

from rental_lake.functions.numbers import null_if_not_positive
from rental_lake.lake import Lake, TableProvider
from rental_lake.occupancy.bitmaps import block_id_col, night_bitmap_agg, unpack_bitmaps
from rental_lake.occupancy.history import is_booked
from rental_lake.sources.dataset import create_dataframe
from rental_lake.sources.tables import TABLES

LATE_ARRIVAL_THRESHOLD = timedelta(hours=24)

AUDITED_TABLES = (
    "listings",
    "listing_markets",
    "search_snapshots",
    "price_quotes",
    "review_guests",
    "comp_set_members",
    "calendar_scrapes",
)


def calendar_totals(stored: TableProvider) -> DataFrame:
    """Compute per-night control totals (rows, rooms, closed rows) for stored calendar tables."""
    table_specs = {
        "current_calendars": ("calendars", ~col("available")),
        "daily_observations": ("calendar_observations", ~col("available")),
        "occupancy_flips": ("occupancy_flips", lit(True)),
        "night_history": ("night_history", is_booked()),
    }
    totals = (
        _compute_night_totals(stored[table], is_closed).select(
            lit(name).alias("table_name"), "*"
        )
        for name, (table, is_closed) in table_specs.items()
    )
    return reduce(DataFrame.union, totals)


def _compute_night_totals(df: DataFrame, is_closed: Column) -> DataFrame:
    """Count rows, distinct rooms and closed rows per night.

    Rooms are counted from one bitmap per room and block to avoid shuffling individual nights.
    """
    counts = df.groupBy("night").agg(
        F.count("*").alias("row_count"), count_if(is_closed).alias("closed_rows")
    )
    bitmaps = df.groupBy("room_id", block_id_col("night").alias("block")).agg(
        night_bitmap_agg(lit(True)).alias("seen"), lit(0).cast("bigint").alias("open")
    )
    rooms = (
        unpack_bitmaps(bitmaps).groupBy("night").agg(F.count("room_id").alias("rooms"))
    )
    return counts.join(rooms, "night", "left").select(
        "night", "row_count", "rooms", "closed_rows"
    )


def scrape_coverage(lake: Lake) -> DataFrame:
    """Count scraped rooms and duplicate, late and unpriced rows per scraping market and day."""
    is_late = col("received_at") > col("scraped_at") + lit(LATE_ARRIVAL_THRESHOLD)
    row_counts = {
        "rows_received": F.count("*"),
        "distinct_rows": _count_distinct_nights(lit(True)),
        "late_rows": when(is_late, _count_distinct_nights(lit(True))).otherwise(0),
        "unpriced_rows": _count_distinct_nights(null_if_not_positive("price").isNull()),
    }
    sum_exprs = {name: F.sum(name).alias(name) for name in row_counts}
    return (
        lake["calendar_scrapes"]
        .groupBy(
            "market_id", "room_id", "scraped_at", "received_at", block_id_col("night")
        )
        .agg(*(count.alias(name) for name, count in row_counts.items()))
        .groupBy("market_id", "room_id", col("scraped_at").cast("date").alias("as_of"))
        .agg(*sum_exprs.values(), count_distinct("scraped_at").alias("scrapes"))
        .groupBy("market_id", "as_of")
        .agg(
            sum_exprs["rows_received"],
            sum_exprs["distinct_rows"],
            F.count("*").alias("rooms"),
            F.sum("scrapes").alias("scrapes"),
            sum_exprs["late_rows"],
            sum_exprs["unpriced_rows"],
        )
    )


def integrity_audit(lake: Lake, tables: tuple[str, ...] = AUDITED_TABLES) -> DataFrame:
    """Count duplicate keys and orphaned room or market references in each room-related table."""

    def build_room_lookup(name: str) -> DataFrame:
        return lake[name].select("room_id", lit(True).alias(f"in_{name}")).distinct()

    def count_unmatched_rows(name: str) -> Column:
        return F.sum(when(col(f"in_{name}").isNull(), col("rows")))

    audit_counts = (
        reduce(
            DataFrame.union, (_compute_room_audit_counts(lake, name) for name in tables)
        )
        .join(build_room_lookup("listings"), "room_id", "left")
        .join(build_room_lookup("listing_markets"), "room_id", "left")
        .groupBy("table_name")
        .agg(
            F.sum("rows").alias("row_count"),
            (F.sum("rows") - F.sum("keys")).alias("repeated_rows"),
            count_unmatched_rows("listings").alias("unknown_room_rows"),
            count_unmatched_rows("listing_markets").alias("unlinked_room_rows"),
            F.sum("strays").alias("unknown_market_rows"),
        )
    )
    names = [{"table_name": name} for name in tables]
    audited_tables = create_dataframe(
        audit_counts.sparkSession, names, "table_name string"
    )
    return audited_tables.join(audit_counts, "table_name", "left").fillna(0)


def _count_distinct_nights(condition: Column) -> Column:
    return bit_count(night_bitmap_agg(condition))


def _compute_room_audit_counts(lake: Lake, table_name: str) -> DataFrame:
    """Count a table's rows, distinct keys and rows with an unknown market, per room."""
    df, is_orphan = lake[table_name], lit(False)
    if "market_id" in df.columns:
        markets = (
            lake["markets"].select("market_id", lit(True).alias("is_known")).distinct()
        )
        df = df.join(markets, "market_id", "left")
        is_orphan = col("market_id").isNotNull() & col("is_known").isNull()
    if table_name == "calendar_scrapes":
        group_cols = ["room_id", "scraped_at", block_id_col("night")]
        key_count = _count_distinct_nights(lit(True))
    else:
        group_cols = TABLES[table_name].key
        key_count = lit(1)
    return (
        df.groupBy(*group_cols)
        .agg(
            F.count("*").alias("rows"),
            key_count.alias("keys"),
            count_if(is_orphan).alias("strays"),
        )
        .groupBy("room_id")
        .agg(*(F.sum(c).alias(c) for c in ("rows", "keys", "strays")))
        .withColumn("table_name", lit(table_name))
    )
