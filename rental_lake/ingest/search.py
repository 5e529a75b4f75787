"""Parse list-view and map-view search responses into result cards, prices and snapshot rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    desc,
    explode,
    lit,
    nullifzero,
    posexplode,
    posexplode_outer,
    rank,
    regexp_count,
    row_number,
    size,
    transform,
    when,
)

from rental_lake.functions import display
from rental_lake.functions.arrays import (
    flatten_non_null,
    last_element,
    coalesce_to_empty_array,
)
from rental_lake.functions.documents import ascii_json_array
from rental_lake.functions.text import decode_room_id, null_if_empty, parse_unsigned_int
from rental_lake.ingest.responses import (
    ROOT_PATHS,
    has_json_response,
    is_usable,
    parse_responses,
)
from rental_lake.operators.graphs import traverse_chains
from rental_lake.operators.ranking import first_per_key
from rental_lake.sources.scratch import materialize

DEFAULT_CURRENCY = "INR"

# Sentinel room id for results whose id cannot be parsed.
MISSING_ROOM_ID = 0

_FIRST_PAGE_CURSOR = ""
_STAY_TYPE = "StaySearchResult"

_PRICE_LINE_FIELDS = """
    primaryLine: struct<
        price: string, originalPrice: string, discountedPrice: string, qualifier: string>,
    secondaryLine: struct<price: string>"""

_PRICE_TYPE = f"struct<{_PRICE_LINE_FIELDS}>"

EXPLAINED_PRICE_TYPE = f"""struct<{_PRICE_LINE_FIELDS},
    explanationData: struct<priceDetails: array<struct<
        items: array<struct<__typename: string, description: string, priceString: string>>>>>>"""

_RESULTS_TYPE = """array<struct<
    __typename: string,
    title: string,
    avgRatingLocalized: string,
    demandStayListing: struct<
        id: string,
        description: struct<name: struct<localizedStringWithTranslationPreference: string>>,
        location: struct<coordinate: struct<latitude: double, longitude: double>>>,
    {badges}: array<struct<loggingContext: struct<badgeType: string>>>,
    contextualPictures: array<struct<picture: string>>,
    structuredDisplayPrice: {price}>>"""

# Fees to extract from a price breakdown: (amount column, currency column, item type, description).
_FEE_SPECS = (
    ("cleaning_fee", "cleaning_currency", "DefaultExplanationLineItem", "Cleaning fee"),
    ("service_fee", "service_currency", "DefaultExplanationLineItem", "Service fee"),
    (
        "long_stay_discount",
        "discount_currency",
        "DiscountedExplanationLineItem",
        "Long stay discount",
    ),
)

_CARD_KEY = ("fetch_id", "result_index")


def parse_search(fetches: DataFrame, explained: bool = False) -> DataFrame:
    """Parse list-view responses. Price breakdowns are optional, as they are half the payload."""
    price_schema = EXPLAINED_PRICE_TYPE if explained else _PRICE_TYPE
    results_schema = _RESULTS_TYPE.format(badges="badges", price=price_schema)
    fields = {
        "results": (f"{ROOT_PATHS['search']}.searchResults", results_schema),
        "next_cursor": (
            f"{ROOT_PATHS['search']}.paginationInfo.nextPageCursor",
            "string",
        ),
    }
    return parse_responses(fetches, "search", fields)


def parse_map(fetches: DataFrame) -> DataFrame:
    """Parse map-view responses."""
    results_schema = _RESULTS_TYPE.format(badges="formattedBadges", price=_PRICE_TYPE)
    fields = {
        "results": (f"{ROOT_PATHS['map']}.mapSearchResults", results_schema),
        "viewport": (
            f"{ROOT_PATHS['map']}.staysInViewport",
            "array<struct<listingId: string>>",
        ),
    }
    return parse_responses(fetches, "map", fields)


def get_explanation_items(display_price: Column) -> Column:
    """Return all line items in a display price's breakdown, in order."""
    return flatten_non_null(display_price["explanationData"]["priceDetails"]["items"])


def extract_result_cards(responses: DataFrame) -> DataFrame:
    """Return one row per stay on a search page, with id, rating, location, badges and prices."""
    results = responses.select(
        "*", posexplode_outer("results").alias("result_index", "result")
    )
    return _build_cards(
        results, decode_room_id(col("result.demandStayListing.id")), "result.badges"
    )


def extract_map_cards(responses: DataFrame) -> DataFrame:
    """Like ``extract_result_cards`` for the map view, where room ids are in a parallel array."""
    pairs = arrays_zip(
        "results", coalesce_to_empty_array(col("viewport")).alias("viewport")
    )
    results = responses.select(
        "*", posexplode_outer(pairs).alias("result_index", "pair")
    )
    room_id = coalesce(
        parse_unsigned_int(col("pair.viewport.listingId"), "bigint"),
        lit(MISSING_ROOM_ID),
    )
    return _build_cards(
        results.withColumn("result", col("pair.results")),
        room_id,
        "result.formattedBadges",
    )


def explode_price_breakdown(cards: DataFrame) -> DataFrame:
    """Explode cards parsed with ``explained=True`` into one row per price line item."""
    items = posexplode(get_explanation_items(col("display_price")))
    line_items = cards.select(*_CARD_KEY, "room_id", items.alias("item_index", "item"))
    return line_items.select(
        *_CARD_KEY,
        "item_index",
        "room_id",
        null_if_empty("item.__typename").alias("item_type"),
        null_if_empty("item.description").alias("description"),
        display.price_amount(col("item.priceString")).alias("amount"),
        display.price_currency(col("item.priceString")).alias("currency"),
    )


def extract_fees(cards: DataFrame) -> DataFrame:
    """Extract any cleaning fee, service fee and long-stay discount from ``explained`` cards."""

    def find_last_item(item_type: str, description: str) -> Column:
        def matches(item: Column) -> Column:
            return (item["__typename"] == item_type) & (
                item["description"] == description
            )

        return last_element(
            F.filter(get_explanation_items(col("display_price")), matches)
        )

    fee_items = {
        amount_col: find_last_item(item_type, text)
        for amount_col, _, item_type, text in _FEE_SPECS
    }
    columns = []
    for amount_col, currency_col, *_ in _FEE_SPECS:
        has_fee = col(amount_col).isNotNull()
        price_text = col(amount_col)["priceString"]
        columns.append(
            when(has_fee, display.price_amount(price_text)).alias(amount_col)
        )
        columns.append(
            when(has_fee, display.price_currency(price_text)).alias(currency_col)
        )
    return cards.withColumns(fee_items).select(*_CARD_KEY, "room_id", *columns)


def limit_to_first_pages(fetches: DataFrame, max_cards: int) -> DataFrame:
    """Keep only first-page fetches when ``max_cards`` is set. A limit of 0 keeps all fetches."""
    return (
        fetches.where(col("page_cursor") == _FIRST_PAGE_CURSOR)
        if max_cards
        else fetches
    )


def limit_cards_per_crawl(responses: DataFrame, max_cards: int) -> DataFrame:
    """Keep the first ``max_cards`` cards of each crawl's earliest non-empty fetch; 0 keeps all."""
    cards = extract_result_cards(responses)
    if not max_cards:
        return cards
    fetch_rank = rank().over(Window.partitionBy("crawl_id").orderBy("fetch_id"))
    position = row_number().over(Window.partitionBy("crawl_id").orderBy("result_index"))
    return (
        cards.withColumn("_attempt", fetch_rank)
        .where(col("_attempt") == 1)
        .withColumn("_position", position)
        .where(col("_position") <= max_cards)
        .drop("_attempt", "_position")
    )


def deduplicate_rooms_per_crawl(cards: DataFrame) -> DataFrame:
    """Deduplicate rooms within each crawl, keeping the position and price of the first card."""
    cards_with_id = cards.where(col("room_id") != MISSING_ROOM_ID)
    return first_per_key(cards_with_id, ["crawl_id", "room_id"], _CARD_KEY).select(
        "crawl_id",
        "room_id",
        "market_id",
        "as_of",
        "result_index",
        col("unit_amount").alias("search_price"),
    )


def get_skipped_results(responses: DataFrame, cards: DataFrame) -> DataFrame:
    """Return the results that produce no card or have no room id, with the skip reason."""
    results = responses.where(is_usable()).select(
        "fetch_id", explode("results").alias("result")
    )
    is_other_type = ~col("result.__typename").eqNullSafe(_STAY_TYPE)
    reason = when(is_other_type, "not_a_stay").when(
        ~_is_stay(col("result")), "bad_total"
    )
    cards_missing_id = cards.where(col("room_id") == MISSING_ROOM_ID).select(
        "fetch_id", lit("no_room_id")
    )
    return (
        results.select("fetch_id", reason.alias("reason"))
        .dropna()
        .union(cards_missing_id)
    )


def sightings(cards: DataFrame) -> DataFrame:
    """Return one snapshot row per search run, market and room, using the room's first card."""
    snapshots = cards.where(col("room_id") != MISSING_ROOM_ID).select(
        "as_of",
        "market_id",
        "room_id",
        col("unit_amount").alias("search_price"),
        coalesce(null_if_empty("unit_currency"), lit(DEFAULT_CURRENCY)).alias(
            "currency"
        ),
        col("qualifier").alias("price_qualifier"),
        nullifzero("rating_value").alias("rating_value"),
        "review_count",
        "latitude",
        "longitude",
        coalesce("title", "name").alias("title"),
        "name",
        ascii_json_array(col("badges")).alias("badges"),
        *_CARD_KEY,
    )
    return first_per_key(snapshots, ["as_of", "market_id", "room_id"], _CARD_KEY)


def resolve_page_chains(responses: DataFrame) -> DataFrame:
    """Number each crawl's pages by following their cursors, and record why pagination stopped.

    ``stop_reason`` is 'no_results', 'end' (no next cursor), 'loop' (the next cursor points to a
    visited page) or 'broken' (it points to a missing page). The last two mean rooms were missed.
    """
    card_count = size(F.filter(coalesce_to_empty_array(col("results")), _is_stay))
    attempts = responses.where(
        has_json_response() & col("page_cursor").isNotNull()
    ).select(
        "crawl_id",
        "page_cursor",
        "fetch_id",
        "fetched_at",
        "next_cursor",
        card_count.alias("cards"),
    )
    latest_first = [desc("fetched_at"), desc("fetch_id")]
    pages = materialize(
        first_per_key(attempts, ["crawl_id", "page_cursor"], latest_first).withColumn(
            "next_cursor", when(col("cards") > 0, null_if_empty("next_cursor"))
        )
    )
    visited_pages = traverse_chains(
        pages, "crawl_id", "page_cursor", "next_cursor", _FIRST_PAGE_CURSOR
    )
    successors = visited_pages.selectExpr(
        "crawl_id", "page_cursor AS next_cursor", "depth AS next_depth"
    )
    stop_reason = (
        when(col("cards") == 0, "no_results")
        .when(col("next_cursor").isNull(), "end")
        .when(col("next_depth") <= col("depth"), "loop")
        .when(col("next_depth").isNull(), "broken")
    )
    return visited_pages.join(successors, ["crawl_id", "next_cursor"], "left").select(
        "crawl_id",
        (col("depth") + 1).cast("int").alias("page_number"),
        "fetch_id",
        "cards",
        stop_reason.alias("stop_reason"),
    )


def _is_stay(result: Column) -> Column:
    """Match stays, excluding banners and stays whose total price has too many words to parse."""
    total_text = coalesce(
        result["structuredDisplayPrice"]["secondaryLine"]["price"], lit("")
    )
    is_parseable = regexp_count(total_text, lit(" ")) < 3
    return (result["__typename"] == _STAY_TYPE) & is_parseable


def _fill_null_strings(array_col: str) -> Column:
    return transform(
        coalesce_to_empty_array(col(array_col)), lambda value: coalesce(value, lit(""))
    )


def _parse_price_columns(price_col: str) -> list[Column]:
    def get_primary_field(field: str) -> Column:
        return null_if_empty(f"{price_col}.primaryLine.{field}")

    unit = coalesce(get_primary_field("originalPrice"), get_primary_field("price"))
    discounted = get_primary_field("discountedPrice")
    total = display.without_last_word(col(f"{price_col}.secondaryLine.price"))
    return [
        when(unit.isNotNull(), display.price_amount(unit)).alias("unit_amount"),
        when(unit.isNotNull(), display.price_currency(unit)).alias("unit_currency"),
        when(discounted.isNotNull(), display.price_amount(discounted)).alias(
            "discounted_amount"
        ),
        get_primary_field("qualifier").alias("qualifier"),
        display.price_amount(total).alias("total_amount"),
        display.price_currency(total).alias("total_currency"),
        col(price_col).alias("display_price"),
    ]


def _build_cards(results: DataFrame, room_id: Column, badges_col: str) -> DataFrame:
    listing_col = "result.demandStayListing"
    rating = col("result.avgRatingLocalized")
    name_col = (
        f"{listing_col}.description.name.localizedStringWithTranslationPreference"
    )
    return results.where(is_usable() & _is_stay(col("result"))).select(
        *_CARD_KEY,
        "crawl_id",
        "market_id",
        col("crawl_started_at").alias("as_of"),
        room_id.alias("room_id"),
        null_if_empty("result.title").alias("title"),
        null_if_empty(name_col).alias("name"),
        display.rating_value(rating).alias("rating_value"),
        display.review_count(rating).alias("review_count"),
        f"{listing_col}.location.coordinate.*",
        _fill_null_strings(f"{badges_col}.loggingContext.badgeType").alias("badges"),
        _fill_null_strings("result.contextualPictures.picture").alias("images"),
        *_parse_price_columns("result.structuredDisplayPrice"),
    )
