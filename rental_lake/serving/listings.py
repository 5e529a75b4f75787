"""Listing cards, pagination, listing search, and night history for tracked listings."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, floor, lower, row_number

from rental_lake.clock import QUARTER_DAYS
from rental_lake.functions.dates import in_forward_window
from rental_lake.functions.geo import geohash
from rental_lake.geo.key_ranges import Box
from rental_lake.ingest.pages import extract_listing_pages, parse_pages
from rental_lake.ingest.records import newest_records
from rental_lake.lake import Lake
from rental_lake.metrics.hosts import host_portfolios
from rental_lake.operators.ranking import add_row_numbers
from rental_lake.serving.paging import SortKey, page, to_sort_columns
from rental_lake.serving.search_index import priced_listings_around
from rental_lake.serving.url_search import UrlSearch

PAGE_SIZE = 100
MAX_PAGE_SIZE = 1_000

_NEWEST_FIRST = (SortKey("last_seen", descending=True), SortKey("room_id"))


@dataclass(frozen=True)
class ListingSearch:
    """Search filters. A bound of 0, a blank property type or an empty amenity list is ignored.

    Filters parsed from ``url`` are applied in addition to the others.
    """

    box: Box | None = None
    property_type: str = ""
    price_min: float = 0
    price_max: float = 0
    min_bedrooms: int = 0
    min_beds: int = 0
    min_bathrooms: float = 0
    amenities: tuple[str, ...] = ()
    url: str = ""

    def conditions(self) -> list[Column]:
        minimums = {
            "price": self.price_min,
            "bedrooms": self.min_bedrooms,
            "beds": self.min_beds,
            "bathrooms": self.min_bathrooms,
        }
        predicates = [
            col(column) >= bound for column, bound in minimums.items() if bound
        ]
        predicates += [
            lower("amenities_json").contains(amenity.lower())
            for amenity in self.amenities
        ]
        if self.price_max:
            predicates.append(col("price") <= self.price_max)
        if self.property_type.strip():
            predicates.append(col("property_type") == self.property_type)
        if self.box:
            predicates.append(col("latitude").between(self.box.sw_lat, self.box.ne_lat))
            predicates.append(
                col("longitude").between(self.box.sw_lng, self.box.ne_lng)
            )
        return predicates


def listing_cards(lake: Lake) -> DataFrame:
    """Return every listing's attributes, geohash and latest search price."""
    return _build_listing_cards(lake["listings"], lake)


def listing_card(lake: Lake, room_id: int) -> DataFrame:
    """Return the card for one listing."""
    return listing_cards(lake.around_room(room_id)).where(col("room_id") == room_id)


def listing_record(lake: Lake, room_id: int) -> DataFrame:
    """Return a room's latest listing page as a nested record."""
    fetches = lake["raw_fetches"].where(col("room_id") == room_id)
    return newest_records(extract_listing_pages(parse_pages(fetches)))


def host_portfolio(lake: Lake, host_id: str) -> DataFrame:
    """Return a host's rooms, with the portfolio's size and coverage."""
    return host_portfolios(lake).where(col("host_id") == host_id)


def host_listings(lake: Lake, host_id: str) -> DataFrame:
    """Return the cards for all of a host's listings."""
    return listing_cards(lake).where(col("host_id") == host_id)


def paginate_market_listings(lake: Lake, page_size: int = PAGE_SIZE) -> DataFrame:
    """Assign a row offset and page number to every market's listings, newest first."""
    listings = lake.in_markets(listing_cards(lake)).select(
        "market_id", "room_id", "title", "bedrooms", "last_seen", "last_search_price"
    )
    offset = col("position") - 1
    return add_row_numbers(
        listings, ["market_id"], to_sort_columns(_NEWEST_FIRST), "position"
    ).select(
        "market_id",
        "room_id",
        offset.alias("row_offset"),
        (floor(offset / page_size) + 1).cast("int").alias("page_number"),
        *listings.columns[2:],
    )


def market_listings(
    lake: Lake, market_id: str, limit: int = PAGE_SIZE, offset: int = 0, after: str = ""
) -> DataFrame:
    """Return a page of a market's listing cards, newest first, by offset or ``after`` cursor."""
    market_rooms = lake["listing_markets"].where(col("market_id") == market_id)
    listings = lake["listings"].join(market_rooms, "room_id", "left_semi")
    page_listings = page(listings, _NEWEST_FIRST, limit, MAX_PAGE_SIZE, offset, after)
    # Rank snapshots only for the listings on this page.
    cards = _build_listing_cards(page_listings, lake.for_rooms(page_listings))
    sorted_cards = cards.orderBy(*to_sort_columns(_NEWEST_FIRST)).limit(limit)
    return sorted_cards.select(*cards.drop("cursor").columns, "cursor")


def search_listings(lake: Lake, search: ListingSearch | str) -> DataFrame:
    """Return the listings, active or not, that match the given filters or search URL."""
    if isinstance(search, str):
        search = ListingSearch(url=search)
    if search.url:
        url_search = UrlSearch(lake["listings"].sparkSession, search.url)
        candidates = url_search.matches(
            priced_listings_around(lake, search.box or url_search.box)
        )
    else:
        candidates = priced_listings_around(lake, search.box)
    return reduce(DataFrame.where, search.conditions(), candidates).select(
        "room_id",
        "title",
        "latitude",
        "longitude",
        "bedrooms",
        "beds",
        "bathrooms",
        "price",
    )


def comp_set_metrics(lake: Lake) -> DataFrame:
    """Return every competitor set member with its listing attributes, null for unknown listings."""
    membership_cols = ("comp_set_id", "room_id", "comp_set_name", "market_id")
    attribute_cols = ("title", "bedrooms", "rating_value", "review_count", "last_seen")
    members = lake["comp_set_members"].join(lake["listings"], "room_id", "left")
    return members.select(*membership_cols, *attribute_cols)


def forward_calendars(lake: Lake, days: int = QUARTER_DAYS) -> DataFrame:
    """Return every room's availability and price for the next ``days`` nights."""
    return lake.calendars.where(in_forward_window("night", lake.as_of, days))


def listing_calendar(lake: Lake, room_id: int) -> DataFrame:
    """Return a room's full current calendar, ordered by night."""
    return (
        lake.around_room(room_id)
        .calendars.where(col("room_id") == room_id)
        .orderBy("night")
    )


def listing_nights(lake: Lake, room_id: int) -> DataFrame:
    """Return a room's night history joined with its current calendar, ordered by night."""
    nights = _join_nights_with_calendar(lake.around_room(room_id))
    return nights.where(col("room_id") == room_id).orderBy("night")


def tracked_listing_nights(lake: Lake) -> DataFrame:
    """Return ``listing_nights`` for every room in a competitor set."""
    return _join_nights_with_calendar(lake.for_rooms(lake["comp_set_members"]))


def _build_listing_cards(listings: DataFrame, lake: Lake) -> DataFrame:
    leading_cols = ["room_id", "title", "name", "latitude", "longitude"]
    other_cols = listings.drop(*leading_cols, "amenities_json").columns
    cards = listings.select(*leading_cols, geohash().alias("geohash"), *other_cols)
    return cards.join(_get_latest_search_prices(lake), "room_id", "left")


def _get_latest_search_prices(lake: Lake) -> DataFrame:
    return lake.newest_snapshots.select(
        "room_id",
        col("search_price").alias("last_search_price"),
        col("currency").alias("last_search_currency"),
        col("as_of").alias("last_search_as_of"),
    )


def _join_nights_with_calendar(lake: Lake) -> DataFrame:
    return lake.night_history.join(lake.calendars, ["room_id", "night"], "left").select(
        "room_id",
        "night",
        row_number()
        .over(Window.partitionBy("room_id").orderBy("night"))
        .alias("night_number"),
        "status",
        "became_unavailable_on",
        "observation_count",
        col("scraped_at").isNotNull().alias("in_calendar"),
        "available",
        "price",
        "currency",
    )
