"""Apply search URL filters to the stored listings to measure each crawl's market coverage."""

from collections.abc import Iterable
from functools import reduce
from operator import and_, ge, le

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    explode,
    flatten,
    isnull,
    lit,
    sequence,
    shiftleft,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from rental_lake.functions.geo import grid_column, grid_row
from rental_lake.geo.key_ranges import Box
from rental_lake.ingest.search import (
    MISSING_ROOM_ID,
    parse_search,
    extract_result_cards,
)
from rental_lake.ingest.urls import with_search_bounds
from rental_lake.lake import Lake
from rental_lake.operators.ranking import first_per_key
from rental_lake.sources.dataset import create_dataframe
from rental_lake.sources.scratch import materialize

# Each filter is (listing column, comparison operator, search bound column).
_RANGE_FILTERS = (
    ("latitude", ge, "sw_lat"),
    ("latitude", le, "ne_lat"),
    ("longitude", ge, "sw_lng"),
    ("longitude", le, "ne_lng"),
    ("price", ge, "price_min"),
    ("price", le, "price_max"),
)
_SIZE_FILTERS = (
    ("bedrooms", ge, "min_bedrooms"),
    ("beds", ge, "min_beds"),
    ("bathrooms", ge, "min_bathrooms"),
    ("person_capacity", ge, "adults"),
)

# Grid resolutions with tile heights of about 10, 80 and 600 km.
_GRID_BITS = (11, 8, 5)
_MAX_TILES = 64
_GLOBAL_TILE_ID = 0


class UrlSearch:
    """Listing filters parsed from a search URL."""

    def __init__(self, spark: SparkSession, url: str):
        search = with_search_bounds(
            create_dataframe(spark, [{"url": url}], "url string")
        )
        bounds = search.first()
        corners = bounds.sw_lat, bounds.sw_lng, bounds.ne_lat, bounds.ne_lng
        self.box = None if None in corners else Box(*corners)
        self._bounds = {
            name: lit(bounds[name]).cast(dtype) for name, dtype in search.dtypes
        }

    def matches(self, listings: DataFrame) -> DataFrame:
        """Return the priced listings that match the search filters."""
        with_bounds = listings.withColumns(self._bounds)
        return with_bounds.where(
            _matches_range_filters() & _matches_size_and_type()
        ).drop(*self._bounds)


def crawl_coverage(lake: Lake) -> DataFrame:
    """Count the stored listings that match each crawl's URL and compute the fraction it found.

    A crawl's URL comes from its first search request, even if that request failed. Listings from
    all markets are counted, live or not. ``coverage`` is null if no listing matches.
    """
    requests = lake["raw_fetches"].where(col("kind") == "search")
    first_requests = first_per_key(requests, ["crawl_id"], ["fetch_id"])
    crawls = materialize(
        with_search_bounds(first_requests.select("crawl_id", "market_id", "url"))
    )
    search_struct = struct(*crawls.drop("crawl_id", "market_id").columns)
    found_counts = (
        extract_result_cards(parse_search(requests))
        .where(col("room_id") != MISSING_ROOM_ID)
        .select("crawl_id", "room_id")
        .distinct()
        .join(
            lake.priced_listings.withColumn("is_stored", lit(True)), "room_id", "left"
        )
        .join(crawls, "crawl_id")
        .groupBy("crawl_id")
        .agg(
            count("*").alias("rooms_found"),
            count_if(
                col("is_stored") & _matches_range_filters() & _matches_size_and_type()
            ).alias("matches_found"),
        )
    )
    crawls = crawls.select("crawl_id", "market_id", search_struct.alias("search"))
    match_counts = _count_matches(
        crawls.select("search").distinct(), lake.priced_listings
    )
    return (
        crawls.join(match_counts, "search", "left")
        .join(found_counts, "crawl_id", "left")
        .select(
            "crawl_id", "market_id", "matching_listings", "rooms_found", "matches_found"
        )
        .fillna(0)
        .withColumn("coverage", try_divide("matches_found", "matching_listings"))
    )


def _count_matches(searches: DataFrame, listings: DataFrame) -> DataFrame:
    """Count ``matching_listings`` per distinct ``search``, omitting searches with no matches.

    Crawls reuse a few bounding boxes and price ranges, so these are deduplicated and joined to
    listings on tile ID, yielding each pair at most once. Searches are then joined to listing
    counts pre-aggregated by size and property type.
    """
    bounds = struct(*(bound for *_, bound in _RANGE_FILTERS))
    searches = searches.select("search", "search.*").withColumn("range", bounds)
    ranges = searches.select("range").distinct().select("range", "range.*")
    listing_counts = (
        listings.withColumn("tile", explode(_listing_tile_ids()))
        .join(ranges.withColumn("tile", explode(_bbox_tile_ids())), "tile")
        .where(_matches_range_filters())
        .groupBy("range", "property_type", *(column for column, *_ in _SIZE_FILTERS))
        .agg(count("*").alias("listings"))
    )
    matched = searches.join(listing_counts, "range").where(_matches_size_and_type())
    return matched.groupBy("search").agg(F.sum("listings").alias("matching_listings"))


def _matches_filters(filters: Iterable[tuple]) -> Column:
    """Combine filters with AND. A null bound always matches; a null value fails any set bound."""
    predicates = (
        isnull(bound) | op(col(column), col(bound)) for column, op, bound in filters
    )
    return reduce(and_, predicates)


def _matches_range_filters() -> Column:
    return _matches_filters(_RANGE_FILTERS)


def _matches_size_and_type() -> Column:
    matches_type = isnull("room_types") | array_contains(
        "room_types", col("property_type")
    )
    return _matches_filters(_SIZE_FILTERS) & matches_type


def _tile_id(bits: int, row: Column, column: Column) -> Column:
    """Encode a tile ID. A leading 1 bit prevents collisions between grid resolutions."""
    return shiftleft(row + (1 << bits), bits) + column


def _listing_tile_ids() -> Column:
    latitude = col("latitude")
    longitude = col("longitude")
    tiles = (
        _tile_id(n, grid_row(latitude, n), grid_column(longitude, n))
        for n in _GRID_BITS
    )
    return array(*tiles, lit(_GLOBAL_TILE_ID))


def _bbox_tile_ids() -> Column:
    """Return a bounding box's tile IDs at the finest resolution that fits within ``_MAX_TILES``.

    Unbounded or oversized boxes fall back to the global tile, which contains every listing.
    """

    def get_covering_tiles(bits: int) -> Column:
        rows = sequence(*(grid_row(col(edge), bits) for edge in ("sw_lat", "ne_lat")))
        columns = sequence(
            *(grid_column(col(edge), bits) for edge in ("sw_lng", "ne_lng"))
        )
        tiles = transform(
            rows, lambda r: transform(columns, lambda c: _tile_id(bits, r, c))
        )
        return when(size(rows) * size(columns) <= _MAX_TILES, flatten(tiles))

    return coalesce(*map(get_covering_tiles, _GRID_BITS), array(lit(_GLOBAL_TILE_ID)))
