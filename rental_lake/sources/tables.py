"""Schema, key and partitioning of every table.

Files do not enforce key constraints. Each writer keeps its table's key unique through one of the
operators in ``rental_lake.operators.merge``; raw feeds may repeat a key, but only in exact
duplicate rows.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql.types import StructType

from rental_lake.operators.latest import LastWriterWins
from rental_lake.operators.versions import VERSION_SCHEMA


@dataclass(frozen=True)
class Partitioning:
    """A table's partition column and the SQL expression that derives it.

    ``regroup`` shuffles rows by partition before writing. The shuffle is not worth its cost when a
    write touches only a few partitions, or when the writer has already repartitioned the data.
    """

    column: str
    expression: str
    regroup: bool = True


BY_DAY = Partitioning("as_of", "as_of")
BY_RUN_DAY = Partitioning("run_day", "cast(as_of as date)")
BY_ROOM = Partitioning("room_bucket", "pmod(xxhash64(room_id), {room_buckets})")
# Blocks of 64 consecutive nights, as in ``rental_lake.occupancy.bitmaps``.
BY_BLOCK = Partitioning("block", "block", regroup=False)
BY_NIGHT = Partitioning("block", "shiftright(unix_date(night), 6)", regroup=False)


@dataclass(frozen=True)
class Table:
    """A table's schema, key and storage layout.

    A table with a ``group`` is versioned as in ``rental_lake.operators.versions``; a group never
    spans partitions. ``provenance`` declares columns that are used by merges and hidden from
    readers. ``is_bucketed`` enables Spark bucketing on the first key column.
    """

    ddl: str
    key: tuple[str, ...]
    partitioning: Partitioning | None = None
    group: tuple[str, ...] = ()
    provenance: str = ""
    is_bucketed: bool = False

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @cached_property
    def stored_types(self) -> dict[str, str]:
        """The data type of each column, including provenance columns."""
        provenance_fields = (
            StructType.fromDDL(self.provenance) if self.provenance else []
        )
        return {
            field.name: field.dataType.simpleString()
            for field in [*self.schema, *provenance_fields]
        }

    @property
    def file_ddl(self) -> str:
        return ", ".join(
            filter(None, [self.ddl, self.provenance, self.group and VERSION_SCHEMA])
        )


def _define_merge_table(
    ddl: str,
    key: tuple[str, ...],
    partitioning: Partitioning | None,
    provenance: str = "",
) -> Table:
    """Define a table with row-level versioning, for data that grows with the number of rooms."""
    return Table(ddl, key, partitioning, key, provenance)


_TIMELINE_KEY = ("room_id", "block")

_LISTING_SCHEMA = """room_id bigint, title string, name string, latitude double, longitude double,
    property_type string, bedrooms int, beds int, bathrooms double, person_capacity int,
    host_id string, rating_value double, review_count int, is_superhost boolean,
    photo_count int, amenity_count int, amenities_json string, first_seen timestamp_ntz,
    last_seen timestamp_ntz, details_scraped_at timestamp_ntz, calendar_scraped_at timestamp_ntz"""

_SNAPSHOT_SCHEMA = """as_of timestamp_ntz, market_id string, room_id bigint, search_price double,
    currency string, price_qualifier string, rating_value double, review_count int,
    latitude double, longitude double, title string, badges string"""

_PROPERTY_RECORD_SCHEMA = """record_id bigint, feed string, market_id string, listing_ext_id string,
    bedrooms int, amount double, currency string, url string, source string, as_of date"""

_FETCH_SCHEMA = """fetch_id bigint, kind string, crawl_id string, market_id string,
    crawl_started_at timestamp_ntz, fetched_at timestamp_ntz, room_id bigint, url string,
    page_cursor string,
    request struct<check_in: date, check_out: date, adults: int, currency: string>,
    http_status int, body string"""

_FLIP_SCHEMA = """room_id bigint, night date, detected_on date, event_type string,
    prev_available boolean, curr_available boolean"""

# Listing columns sourced from search results, from detail pages, and from detail page text.
SEARCH_RESULT_COLUMNS = (
    "title",
    "name",
    "latitude",
    "longitude",
    "rating_value",
    "review_count",
)
DETAIL_PAGE_COLUMNS = (
    "host_id",
    "person_capacity",
    "property_type",
    "rating_value",
    "review_count",
    "is_superhost",
    "photo_count",
    "amenity_count",
)
SIZE_COLUMNS = ("bedrooms", "beds", "bathrooms")

# A value's event time. Detail pages always sort after searches; market and fetch IDs break ties.
EVENT_TIME_TYPE = (
    "struct<is_page: boolean, at: timestamp_ntz, market_id: string, fetch_id: bigint>"
)

LISTING_MERGE_RULES = LastWriterWins(
    latest=tuple(dict.fromkeys(SEARCH_RESULT_COLUMNS + DETAIL_PAGE_COLUMNS)),
    erasing=("amenities_json",),
    earliest=("first_seen",),
    greatest=("last_seen", "details_scraped_at", "calendar_scraped_at"),
)
DETAIL_MERGE_RULES = LastWriterWins(
    latest=DETAIL_PAGE_COLUMNS + SIZE_COLUMNS,
    erasing=("amenities_json", "raw_json"),
    greatest=("scraped_at",),
)
HOST_MERGE_RULES = LastWriterWins(
    latest=("name", "is_superhost"), greatest=("scraped_at",)
)

CONFIG_TABLES = {
    "markets": Table(
        """market_id string, name string, state string, regulation string,
        regulation_notes string, ne_lat double, ne_lng double, sw_lat double, sw_lng double,
        zoom int, active boolean""",
        ("market_id",),
    ),
    "demand_events": Table(
        """event_id string, name string, start_date date, end_date date, demand string,
        markets array<string>""",
        ("event_id",),
    ),
}

RAW_FEEDS = {
    "raw_fetches": Table(_FETCH_SCHEMA, ("fetch_id",)),
    "calendar_scrapes": Table(
        """room_id bigint, night date, available boolean, price double, currency string,
        scraped_at timestamp_ntz, market_id string, received_at timestamp_ntz""",
        ("room_id", "night", "scraped_at"),
    ),
    "property_feeds": Table(_PROPERTY_RECORD_SCHEMA, ("record_id",)),
    "sync_run_log": Table(
        """run_id string, logged_at timestamp_ntz, status string, market_id string, stage string,
        rows_written bigint, error string""",
        ("run_id", "status"),
    ),
}

DIMENSIONS = {
    "listings": _define_merge_table(
        _LISTING_SCHEMA,
        ("room_id",),
        BY_ROOM,
        LISTING_MERGE_RULES.times_ddl(EVENT_TIME_TYPE),
    ),
    "listing_markets": Table(
        "room_id bigint, market_id string", ("room_id", "market_id"), is_bucketed=True
    ),
    "listing_details": _define_merge_table(
        """room_id bigint, scraped_at timestamp_ntz, host_id string, bedrooms int, beds int,
        bathrooms double, person_capacity int, property_type string, rating_value double,
        review_count int, is_superhost boolean, photo_count int, amenity_count int,
        amenities_json string, raw_json string""",
        ("room_id",),
        BY_ROOM,
        DETAIL_MERGE_RULES.times_ddl(EVENT_TIME_TYPE),
    ),
    "hosts": _define_merge_table(
        """host_id string, name string, is_superhost boolean, scraped_at timestamp_ntz,
        listing_count bigint""",
        ("host_id",),
        None,
        HOST_MERGE_RULES.times_ddl(EVENT_TIME_TYPE),
    ),
    # The search index: priced listings in Z-order, and the key range of each slice.
    "listings_by_place": Table(
        f"{_LISTING_SCHEMA}, price double, place bigint, slice int",
        ("place", "room_id"),
        Partitioning("slice", "slice", regroup=False),
    ),
    "place_slices": Table(
        "slice int, first_place bigint, last_place bigint, source_versions array<bigint>",
        ("slice",),
    ),
    "comp_set_members": Table(
        """comp_set_id string, room_id bigint, comp_set_name string, market_id string,
        created_at timestamp_ntz""",
        ("comp_set_id", "room_id"),
    ),
    "market_events": Table(
        """event_id string, market_id string, name string, start_date date, end_date date,
        demand string""",
        ("event_id", "market_id"),
    ),
    "operating_costs": Table(
        """market_id string, platform_fee_pct double, cleaning_mo double, utilities_mo double,
        maintenance_pct double""",
        ("market_id",),
    ),
}

OBSERVED_FACTS = {
    "search_snapshots": Table(
        _SNAPSHOT_SCHEMA, ("as_of", "market_id", "room_id"), BY_RUN_DAY
    ),
    "newest_snapshots": _define_merge_table(_SNAPSHOT_SCHEMA, ("room_id",), BY_ROOM),
    "price_quotes": _define_merge_table(
        """room_id bigint, check_in date, check_out date, adults int, currency string,
        total double, nightly double, scraped_at timestamp_ntz""",
        ("room_id", "check_in", "check_out", "adults"),
        BY_ROOM,
        "fetch_id bigint",
    ),
    "review_guests": _define_merge_table(
        """room_id bigint, review_id string, guest_country string, guest_city string,
        created_at timestamp_ntz, scraped_at timestamp_ntz""",
        ("room_id", "review_id"),
        BY_ROOM,
        "fetch_id bigint",
    ),
    # The latest rating of each fetched review, and the aggregates per room.
    "review_ratings": _define_merge_table(
        "room_id bigint, review_id string, rating double, scraped_at timestamp_ntz",
        ("room_id", "review_id"),
        BY_ROOM,
        "fetch_id bigint",
    ),
    "reviews_meta": _define_merge_table(
        "room_id bigint, review_count int, rating_value double, scraped_at timestamp_ntz",
        ("room_id",),
        BY_ROOM,
    ),
    "property_prices": Table(
        _PROPERTY_RECORD_SCHEMA, ("market_id", "bedrooms", "as_of")
    ),
    "property_rents": Table(
        _PROPERTY_RECORD_SCHEMA, ("market_id", "bedrooms", "as_of")
    ),
    "property_sales": Table(
        _PROPERTY_RECORD_SCHEMA, ("market_id", "listing_ext_id", "as_of")
    ),
}

CALENDAR_FACTS = {
    # The latest scrape per room. ``fetch_id`` is null for scrapes from the calendar feed.
    "calendars": Table(
        """room_id bigint, night date, available boolean, price double, currency string,
        scraped_at timestamp_ntz, fetch_id bigint""",
        ("room_id", "night"),
        BY_ROOM,
        group=("room_id",),
    ),
    # The latest scrape per room and day, and the same data packed into bitmaps without prices.
    "calendar_observations": Table(
        """room_id bigint, night date, as_of date, available boolean, price double,
        scraped_at timestamp_ntz, fetch_id bigint""",
        ("room_id", "night", "as_of"),
        Partitioning("as_of", "as_of", regroup=False),
        group=("room_id", "as_of"),
    ),
    "daily_bitmaps": Table(
        """room_id bigint, block int, as_of date, scraped_at timestamp_ntz, fetch_id bigint,
        seen bigint, open bigint""",
        ("as_of", "room_id", "block"),
        BY_BLOCK,
        group=(*_TIMELINE_KEY, "as_of"),
    ),
    # The blocks covered by at least one scrape on each day.
    "observed_blocks": Table("as_of date, block int", ("as_of", "block")),
    # The nights that were unavailable in any of a day's scrapes; a day may have several rows.
    "daily_closings": Table(
        "room_id bigint, block int, as_of date, closed bigint",
        ("as_of", "room_id", "block", "closed"),
        BY_BLOCK,
    ),
    # Availability flips derived from the daily observations, and those detected in any scrape.
    "occupancy_flips": Table(
        _FLIP_SCHEMA, ("room_id", "night", "detected_on"), BY_NIGHT, _TIMELINE_KEY
    ),
    "flip_ledger": Table(
        _FLIP_SCHEMA, ("room_id", "night", "detected_on"), BY_NIGHT, _TIMELINE_KEY
    ),
    "night_history": Table(
        """room_id bigint, night date, status string, became_unavailable_on date,
        last_available boolean, observation_count int, first_open_on date, last_seen_on date""",
        ("room_id", "night"),
        BY_NIGHT,
        _TIMELINE_KEY,
    ),
    # Ageing cutoff: no stored night before this date still has a future-night status.
    "night_ageing": Table("aged_on date", ("aged_on",)),
    # Load metrics for the daily history job.
    "calendar_block_counts": Table(
        "block int, as_of date, observations bigint, flips bigint, new_nights bigint",
        ("block", "as_of"),
        BY_BLOCK,
    ),
    "calendar_load_counts": Table(
        "as_of date, observations bigint, flips bigint, history_rows bigint", ("as_of",)
    ),
}

MARKET_FACTS = {
    "market_kpi_daily": Table(
        """as_of date, market_id string, active_listings_ttm bigint, active_listings_live bigint,
        adr double, adr_p25 double, adr_p50 double, adr_p75 double, occupancy_est double,
        revpar double, revenue_mo double, revenue_year double, supply_mom double,
        revenue_mom double, professional_host_pct double, top_guest_origin string,
        intl_guest_pct double, window_days int, is_partial boolean""",
        ("as_of", "market_id"),
        BY_DAY,
    ),
    "market_kpi_backfill": Table(
        """as_of date, market_id string, active_listings_live bigint, new_listings_7d bigint,
        new_listings_30d bigint, adr double, occupancy_est double, revenue_mo double""",
        ("as_of", "market_id"),
        BY_DAY,
    ),
    "kpi_by_bedrooms": Table(
        """as_of date, market_id string, bedrooms int, listing_count bigint, adr double,
        occupancy_est double, revpar double, revenue_mo double, revenue_year double""",
        ("as_of", "market_id", "bedrooms"),
        BY_DAY,
    ),
    "kpi_by_property_type": Table(
        """as_of date, market_id string, property_type string, listing_count bigint, adr double,
        occupancy_est double, revpar double, revenue_mo double""",
        ("as_of", "market_id", "property_type"),
        BY_DAY,
    ),
    "segment_facts": Table(
        """market_id string, dimension string, segment string, as_of date, listing_count bigint,
        adr double""",
        ("as_of", "market_id", "dimension", "segment"),
        BY_DAY,
    ),
    "market_seasonality": Table(
        """market_id string, year_month string, occupancy_est double, adr double,
        listing_nights bigint, as_of date""",
        ("market_id", "year_month"),
    ),
    "market_forward": Table(
        """as_of date, market_id string, horizon_days int, listing_nights bigint,
        blocked_pct double, available_pct double""",
        ("as_of", "market_id", "horizon_days"),
        BY_DAY,
    ),
    "market_scores": Table(
        """as_of date, market_id string, score double, occ_component double,
        adr_component double, revenue_component double, regulation_penalty double""",
        ("as_of", "market_id"),
        BY_DAY,
    ),
    "listing_velocity": Table(
        """as_of date, market_id string, new_listings_7d bigint, new_listings_30d bigint,
        active_live bigint""",
        ("as_of", "market_id"),
        BY_DAY,
    ),
    "amenity_premiums": Table(
        """as_of date, market_id string, amenity string, listings_with bigint, adr_with double,
        adr_without double, adr_lift double""",
        ("as_of", "market_id", "amenity"),
        BY_DAY,
    ),
    "forward_demand": Table(
        "market_id string, night date, rooms bigint, blocked_rooms bigint, blocked_pct double",
        ("market_id", "night"),
    ),
    "search_price_periods": Table(
        """market_id string, period_start timestamp_ntz, snapshots bigint, rooms bigint,
        priced bigint, mean_price double, min_price double, max_price double""",
        ("market_id", "period_start"),
        Partitioning("month", "trunc(cast(period_start as date), 'month')"),
    ),
}

CONTROL_TABLES = {
    "usable_fetches": Table(
        f"{_FETCH_SCHEMA}, deliveries bigint",
        ("fetch_id",),
        Partitioning("kind", "kind", regroup=False),
    ),
    "quarantined_fetches": Table(
        f"{_FETCH_SCHEMA}, deliveries bigint, verdict string", ("fetch_id",)
    ),
    "quarantined_property_records": Table(
        f"{_PROPERTY_RECORD_SCHEMA}, reason string", ("record_id",)
    ),
    "skipped_responses": Table(
        """fetch_id bigint, reason string, kind string, market_id string, scope string,
        skipped bigint""",
        ("fetch_id", "reason"),
    ),
    "sync_runs": Table(
        """run_id string, started_at timestamp_ntz, finished_at timestamp_ntz, market_id string,
        stage string, status string, rows_written bigint, error string, duration_seconds double,
        recency_rank bigint""",
        ("run_id",),
    ),
    # The feed files that each job has loaded, per market; a null ``market_id`` means all markets.
    # ``modified`` is in milliseconds.
    "loaded_files": Table(
        "job string, path string, length bigint, modified bigint, market_id string",
        ("job", "path", "length", "modified", "market_id"),
    ),
    "enrichment_counts": Table(
        """market_id string, targets bigint, unserved bigint, details bigint,
        calendar_nights bigint, quotes bigint, rows_written bigint""",
        ("market_id",),
    ),
    # The search result card retained after deduplication for each loaded snapshot key.
    "sightings": _define_merge_table(
        """as_of timestamp_ntz, market_id string, room_id bigint, fetch_id bigint, title string,
        name string, latitude double, longitude double, rating_value double, review_count int""",
        ("as_of", "market_id", "room_id"),
        BY_RUN_DAY,
    ),
    # Detail page and calendar attributes of rooms that have not appeared in search results yet.
    "unlisted_rooms": DIMENSIONS["listings"],
    # The last version of ``search_snapshots`` merged into ``newest_snapshots``.
    "snapshot_progress": Table("known_version bigint", ("known_version",)),
    # The version of ``daily_bitmaps`` that each calendar stream has in its state.
    "stream_progress": Table("stream string, known_version bigint", ("stream",)),
    # State tables for the other streams.
    "streamed_prices": Table(
        "as_of timestamp_ntz, market_id string, room_id bigint, search_price double",
        ("as_of", "market_id", "room_id"),
        Partitioning("week", "trunc(cast(as_of as date), 'week')"),
    ),
    "streamed_calendars": Table(
        """room_id bigint, market_id string, block int, as_of date, scraped_at timestamp_ntz,
        fetch_id bigint, seen bigint, open bigint""",
        ("room_id", "market_id", "block"),
        BY_ROOM,
        group=("room_id",),
    ),
}

TABLES = CONFIG_TABLES | RAW_FEEDS | DIMENSIONS | OBSERVED_FACTS
TABLES |= CALENDAR_FACTS | MARKET_FACTS | CONTROL_TABLES
