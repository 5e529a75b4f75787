"""Parse search filters from request URLs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    concat,
    datediff,
    get,
    inline,
    instr,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from rental_lake.functions.arrays import prevent_inlining
from rental_lake.functions.dates import iso_date
from rental_lake.functions.numbers import null_if_not_positive
from rental_lake.functions.text import (
    camel_case,
    decode_url_part,
    regexp_extract_or_null,
)

# Filter names that the search service expects in snake_case.
SNAKE_CASE_FILTERS = (
    "room_types",
    "selected_filter_order",
    "flexible_cancellation",
    "price_min",
    "price_max",
    "min_bedrooms",
    "min_beds",
    "min_bathrooms",
)

# Filter values that apply when a URL does not set them.
DEFAULT_FILTERS = {
    "cdnCacheSafe": "false",
    "channel": "EXPLORE",
    "datePickerType": "calendar",
    "itemsPerGrid": "50",
    "priceFilterInputType": "0",
    "screenSize": "large",
    "searchByMap": "true",
    "version": "1.8.3",
}

# Filters that define the map's bounding box, and numeric limits on price or size.
BOUNDING_BOX_FILTERS = {
    "sw_lat": "swLat",
    "sw_lng": "swLng",
    "ne_lat": "neLat",
    "ne_lng": "neLng",
}
NUMERIC_FILTERS = (
    "price_min",
    "price_max",
    "min_bedrooms",
    "min_beds",
    "min_bathrooms",
    "adults",
)


def extract_url_filters(fetches: DataFrame) -> DataFrame:
    """Return one row per search or map request and filter, with its values in URL order.

    Defaults and the number of nights between check-in and check-out are added when the URL does
    not set them. Query parameters are grouped within each row to avoid shuffling them.
    """
    requests = fetches.where(col("kind").isin("search", "map")).select(
        "fetch_id", "url"
    )
    nights = datediff(
        *(iso_date(get(_get_filter_values(lit(n)), 0)) for n in ("checkout", "checkin"))
    )
    defaults = array(
        _build_filter(lit("priceFilterNumNights"), nights.cast("string")),
        *(
            _build_filter(lit(name), lit(value))
            for name, value in DEFAULT_FILTERS.items()
        ),
    )
    missing_defaults = F.filter(
        defaults,
        lambda pair: pair["value"].isNotNull()
        & ~array_contains("pairs.name", pair["name"]),
    )
    grouped_filters = transform(
        array_distinct("pairs.name"),
        lambda name: struct(
            name.alias("filter_name"), _get_filter_values(name).alias("filter_values")
        ),
    )
    return (
        requests.distinct()
        .select("fetch_id", _parse_query_params().alias("pairs"))
        .withColumn("pairs", concat("pairs", missing_defaults))
        .select("fetch_id", inline(grouped_filters))
    )


def with_search_bounds(requests: DataFrame) -> DataFrame:
    """Replace ``url`` with columns for its bounding box, numeric filters and ``room_types``.

    Each bound uses its filter's first value and is null (unbounded) unless that value is a plain
    decimal number. Values of ``NUMERIC_FILTERS`` must also be positive.
    """

    def parse_bound(name: str) -> Column:
        text = get(_get_filter_values(lit(name)), 0)
        return regexp_extract_or_null(text, r"\A-?[0-9]+(?:\.[0-9]+)?\z").cast("double")

    room_types = sort_array(array_distinct(_get_filter_values(lit("room_types"))))
    return (
        requests.withColumn("pairs", prevent_inlining(_parse_query_params()))
        .withColumns(
            {column: parse_bound(name) for column, name in BOUNDING_BOX_FILTERS.items()}
        )
        .withColumns({name: parse_bound(name) for name in NUMERIC_FILTERS})
        .withColumns({name: null_if_not_positive(name) for name in NUMERIC_FILTERS})
        .withColumn("room_types", when(size(room_types) > 0, room_types))
        .drop("url", "pairs")
    )


def _parse_query_params() -> Column:
    query = regexp_extract("url", r"\A[^?#]*\?([^#]*)", 1)
    pairs_with_value = F.filter(
        split(query, "&"), lambda pair: pair.rlike(r"(?s)\A[^=]*=.")
    )
    return transform(pairs_with_value, _parse_query_param)


def _build_filter(name: Column, value: Column) -> Column:
    return struct(name.alias("name"), value.alias("value"))


def _get_filter_values(name: Column) -> Column:
    return F.filter("pairs", lambda pair: pair["name"] == name)["value"]


def _parse_query_param(pair: Column) -> Column:
    key = regexp_replace(decode_url_part(substring_index(pair, "=", 1)), r"\[\]\z", "")
    name = (
        when(key == "zoom", "zoomLevel")
        .when(key.isin(*SNAKE_CASE_FILTERS), key)
        .otherwise(camel_case(key))
    )
    return _build_filter(name, decode_url_part(substr(pair, instr(pair, "=") + 1)))
