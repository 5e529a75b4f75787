"""Encode calendars as bitmaps to avoid shuffling the largest table.

Nights are grouped into blocks of 64. Each scrape of a block is stored as two 64-bit integers:
``seen`` has a bit set for each listed night, and ``open`` for each available night.
Packing is a plain ``bit_or`` aggregation, so it runs map-side and deduplicates rows at no extra
cost. About twenty times fewer rows reach the first shuffle.

A scrape is keyed by ``room_id``, ``scraped_at`` and ``fetch_id``. ``fetch_id`` is null for scrapes
from the calendar feed and set for those parsed from a raw response.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    bitwise_not,
    col,
    date_from_unix_date,
    desc,
    explode,
    expr,
    lit,
    rank,
    sequence,
    shiftright,
    unix_date,
    when,
)

_BLOCK_BITS = 6
BLOCK_NIGHTS = 1 << _BLOCK_BITS

_SCRAPE_KEY = ("room_id", "scraped_at", "fetch_id")


def block_id_col(night: Column | str) -> Column:
    return shiftright(unix_date(night), _BLOCK_BITS)


def get_block_id(night: date) -> int:
    return (night - date(1970, 1, 1)).days >> _BLOCK_BITS


def night_bitmap_agg(condition: Column) -> Column:
    """Aggregate the rows of one block into a bitmap of the nights that match ``condition``."""
    # A 64-bit shift uses only the low six bits of the shift distance, so no modulo is needed.
    return bit_or(when(condition, expr("shiftleft(1L, unix_date(night))")).otherwise(0))


def closed() -> Column:
    """Return the bitmap of nights observed as unavailable."""
    return col("seen").bitwiseAND(bitwise_not("open"))


def has_night(bitmap: Column | str) -> Column:
    """Check whether the bit for the row's night is set. Only valid after ``unpack_bitmaps``."""
    return bit_get(bitmap, "_offset") == 1


def pack_bitmaps(scrapes: DataFrame, *extra_cols: str) -> DataFrame:
    """Pack nights into bitmaps, grouped by scrape, block and any ``extra_cols`` such as price."""
    if "fetch_id" not in scrapes.columns:
        scrapes = scrapes.withColumn("fetch_id", lit(None).cast("bigint"))
    return (
        scrapes.groupBy(*_SCRAPE_KEY, block_id_col("night").alias("block"), *extra_cols)
        .agg(
            night_bitmap_agg(lit(True)).alias("seen"),
            night_bitmap_agg(col("available")).alias("open"),
        )
        .withColumn("as_of", col("scraped_at").cast("date"))
    )


def repack_bitmaps(bitmaps: DataFrame, *extra_cols: str) -> DataFrame:
    """Merge partial bitmaps, grouped by scrape, block and any ``extra_cols``."""
    return bitmaps.groupBy(*_SCRAPE_KEY, "as_of", "block", *extra_cols).agg(
        bit_or("seen").alias("seen"), bit_or("open").alias("open")
    )


def get_latest_scrape(bitmaps: DataFrame, *keys: str) -> DataFrame:
    """Return all rows of the latest scrape in each group.

    On equal timestamps, a parsed response takes precedence over the feed. Spark drops older
    scrapes in each task before the shuffle, so frequently scraped rooms do not cause skew here.
    """
    window = Window.partitionBy(*keys).orderBy(desc("scraped_at"), desc("fetch_id"))
    ranked = bitmaps.withColumn("_rank", rank().over(window))
    return ranked.where(col("_rank") == 1).drop("_rank")


def get_latest_per_day(bitmaps: DataFrame) -> DataFrame:
    """Return daily observations, keeping only each room's latest scrape of the day."""
    return get_latest_scrape(bitmaps, "room_id", "as_of")


def get_latest_per_room(bitmaps: DataFrame) -> DataFrame:
    """Return current calendars. Each room's latest scrape fully replaces its earlier ones."""
    return get_latest_scrape(bitmaps, "room_id")


def unpack_bitmaps(bitmaps: DataFrame, bitmap_col: str = "seen") -> DataFrame:
    """Explode ``bitmap_col`` into one row per set bit, adding ``night`` and ``available``."""
    offsets = explode(sequence(lit(0), lit(BLOCK_NIGHTS - 1)))
    night = date_from_unix_date(col("block") * BLOCK_NIGHTS + col("_offset"))
    return (
        bitmaps.withColumn("_offset", offsets)
        .where(has_night(bitmap_col))
        .withColumns({"night": night, "available": has_night("open")})
    )
