"""Parse the JSON state embedded in listing pages into details, amenities and entries."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    desc,
    flatten,
    get,
    inline,
    lit,
    posexplode,
    posexplode_outer,
    size,
    struct,
    transform,
    trim,
    when,
)

from rental_lake.functions.arrays import (
    flatten_non_null,
    prevent_inlining,
    last_element,
    coalesce_to_empty_array,
)
from rental_lake.functions.text import (
    regexp_extract_or_null,
    null_if_empty,
    parse_unsigned_int,
)
from rental_lake.ingest.responses import (
    PAGE_STATE_PATH,
    ROOT_PATHS,
    is_usable,
    parse_responses_with_duplicates,
    parse_responses,
)
from rental_lake.operators.ranking import first_per_key

# Rating column name -> JSON field name.
_RATING_FIELDS = {
    "guest_satisfaction": "guestSatisfactionOverall",
    "accuracy_rating": "accuracyRating",
    "checkin_rating": "checkinRating",
    "cleanliness_rating": "cleanlinessRating",
    "communication_rating": "communicationRating",
    "location_rating": "locationRating",
    "value_rating": "valueRating",
}

# Room sizes in overview labels: patterns for the unit after a number, and phrases with fixed values.
_ROOM_SIZE_PATTERNS = {
    "guests": "guests?",
    "bedrooms": "bedrooms?",
    "beds": "beds?",
    "bathrooms": "baths?|bathrooms?",
}
_ROOM_SIZE_SPECIAL_CASES = {
    "bedrooms": ("studio", 0.0),
    "bathrooms": ("half-bath", 0.5),
}

_HTML_TYPE = "struct<htmlText: string>"

_FACTS_TYPE = f"""struct<
    listingLat: double, listingLng: double, roomType: string, isSuperhost: boolean,
    homeTier: int, personCapacity: int, visibleReviewCount: string,
    {", ".join(f"{field}: double" for field in _RATING_FIELDS.values())}>"""

_OVERVIEW_TYPE = """array<struct<sectionData: struct<
    __typename: string,
    title: string,
    overviewItems: array<struct<title: string>>,
    hostAvatar: struct<loggingEventData: struct<
        eventData: struct<pdpContext: struct<hostId: string>>>>>>>"""

_SECTIONS_TYPE = f"""array<struct<section: struct<
    __typename: string,
    title: string,
    subtitle: string,
    isGuestFavorite: boolean,
    hostAvatar: struct<userID: string>,
    hostProfileDescription: {_HTML_TYPE},
    additionalHosts: array<struct<id: string, name: string>>,
    mediaItems: array<struct<accessibilityLabel: string, baseUrl: string>>,
    houseRulesSections: array<struct<
        title: string, items: array<struct<title: string, icon: string, html: {_HTML_TYPE}>>>>,
    seeAllLocationDetails: array<struct<title: string, content: {_HTML_TYPE}>>,
    highlights: array<struct<title: string, subtitle: string, icon: string>>,
    htmlDescription: {_HTML_TYPE}>>>"""

_AMENITIES_TYPE = """array<struct<title: string, amenities: array<struct<
    title: string, subtitle: struct<text: string>, icon: string, available: boolean>>>>"""

_ROOT = ROOT_PATHS["details"]
_JSON_FIELDS = {
    "product_id": (f"{PAGE_STATE_PATH}.variables.id", "string"),
    "impression_id": (
        f"{PAGE_STATE_PATH}.variables.pdpSectionsRequest.p3ImpressionId",
        "string",
    ),
    "facts": (f"{_ROOT}.metadata.loggingContext.eventDataLogging", _FACTS_TYPE),
    "overview": (
        f"{_ROOT}.sbuiData.sectionConfiguration.root.sections",
        _OVERVIEW_TYPE,
    ),
    "sections": (f"{_ROOT}.sections", _SECTIONS_TYPE),
    "amenity_groups": (
        f"{PAGE_STATE_PATH}.data.node.pdpPresentation.amenities.seeAllAmenitiesGroups",
        _AMENITIES_TYPE,
    ),
}

DETAIL_COLUMNS = (
    "fetch_id",
    "room_id",
    "fetched_at",
    "latitude",
    "longitude",
    "room_type",
    "is_superhost",
    "home_tier",
    "person_capacity",
    "review_count",
    *_RATING_FIELDS,
    "host_id",
    "host_name",
    "title",
    "description",
    "is_guest_favorite",
    "photo_count",
    "amenity_count",
)

ENTRY_KINDS = (
    "co_host",
    "image",
    "highlight",
    "location",
    "overview",
    "house_rule",
    "additional_rules",
)

RECENCY_COLUMNS = ("fetched_at", "fetch_id")


def parse_pages(fetches: DataFrame) -> DataFrame:
    return parse_responses(fetches, "details", _JSON_FIELDS)


def extract_page_states(responses: DataFrame) -> DataFrame:
    """Return the embedded JSON state, language and ids of every page with HTTP status 200."""
    return responses.where(col("http_status") == 200).select(
        "fetch_id",
        "room_id",
        col("json_text").alias("state_text"),
        "is_valid",
        "language",
        *(
            when(col("is_valid"), col(c)).alias(c)
            for c in ("product_id", "impression_id")
        ),
    )


def extract_listing_pages(responses: DataFrame) -> DataFrame:
    """Return one row per usable listing page.

    In addition to ``DETAIL_COLUMNS``, each row has the host profile, the grouped ``amenities``,
    and an ``entries`` struct with an array of labels and details for each of ``ENTRY_KINDS``.
    """
    count_columns = {
        "photo_count": size("entries.image"),
        "amenity_count": size(flatten("amenities.values")),
    }
    return (
        responses.where(is_usable() & col("facts").isNotNull())
        .withColumn("page", prevent_inlining(struct("sections", "overview")))
        .select(
            "fetch_id",
            "room_id",
            "market_id",
            "fetched_at",
            "language",
            *_build_page_columns(),
        )
        .withColumns(count_columns)
    )


def extract_page_details(fetches: DataFrame) -> DataFrame:
    """Return deduplicated ``DETAIL_COLUMNS`` for usable pages without shuffling nested sections."""
    pages = extract_listing_pages(
        parse_responses_with_duplicates(fetches, "details", _JSON_FIELDS)
    )
    return pages.select(*DETAIL_COLUMNS).distinct()


def pages_without_facts(responses: DataFrame) -> DataFrame:
    """Return the usable responses that ``extract_listing_pages`` skips, with the skip reason."""
    missing_facts = responses.where(is_usable() & col("facts").isNull())
    return missing_facts.select("fetch_id", lit("no_details").alias("reason"))


def explode_page_amenities(pages: DataFrame) -> DataFrame:
    """Explode each page into one row per amenity, including unavailable amenities."""
    groups = posexplode_outer("amenities").alias("group_index", "group")
    return (
        pages.select("fetch_id", "room_id", groups)
        .select("*", posexplode("group.values").alias("amenity_index", "amenity"))
        .select(
            "fetch_id",
            "group_index",
            "amenity_index",
            "room_id",
            col("group.title").alias("group_title"),
            "amenity.*",
        )
    )


def explode_page_entries(pages: DataFrame) -> DataFrame:
    """Explode each page into one row per entry, indexed per kind in document order."""
    entries_by_kind = array(
        *(
            struct(lit(kind).alias("entry_kind"), col("entries")[kind].alias("listed"))
            for kind in ENTRY_KINDS
        )
    )
    return (
        pages.select("fetch_id", "room_id", inline(entries_by_kind))
        .select("*", posexplode("listed").alias("entry_index", "entry"))
        .select("fetch_id", "entry_kind", "entry_index", "room_id", "entry.*")
    )


def parse_room_sizes() -> list[Column]:
    """Parse guest, bedroom, bed and bathroom counts, each from its first matching overview label."""

    def parse_first_match(size_name: str) -> Column:
        def parse_label(label: Column) -> Column:
            pattern = rf"(?is)\A([0-9]+(?:\.[0-9]+)?)\+? (?:.* )?(?:{_ROOM_SIZE_PATTERNS[size_name]})\z"
            number = regexp_extract_or_null(trim(label), pattern, 1).try_cast("double")
            if size_name not in _ROOM_SIZE_SPECIAL_CASES:
                return number
            phrase, value = _ROOM_SIZE_SPECIAL_CASES[size_name]
            return when(label.rlike(rf"(?i)\A{phrase}\z"), value).otherwise(number)

        return get(array_compact(transform("entries.overview.label", parse_label)), 0)

    return [
        parse_first_match(size_name).alias(size_name)
        for size_name in _ROOM_SIZE_PATTERNS
    ]


def get_latest_room_counts(pages: DataFrame) -> DataFrame:
    """Return the guest, bedroom, bed and bathroom counts from each room's latest page."""
    room_counts = pages.select("room_id", *RECENCY_COLUMNS, *parse_room_sizes())
    return first_per_key(
        room_counts, ["room_id"], [desc(c) for c in RECENCY_COLUMNS]
    ).drop("fetched_at")


@cache
def _build_page_columns() -> tuple[Column, ...]:
    """Build the page column expressions. Cached because this takes thousands of JVM calls."""
    sections = col("page.sections.section")
    overview = col("page.overview.sectionData")
    description = get_last_section(sections, "PdpDescriptionSection")[
        "htmlDescription"
    ]["htmlText"]
    is_favorite = last_element(array_compact(sections["isGuestFavorite"]))
    return (
        col("page"),
        col("facts.listingLat").alias("latitude"),
        col("facts.listingLng").alias("longitude"),
        null_if_empty("facts.roomType").alias("room_type"),
        col("facts.isSuperhost").alias("is_superhost"),
        col("facts.homeTier").alias("home_tier"),
        col("facts.personCapacity").alias("person_capacity"),
        parse_unsigned_int(col("facts.visibleReviewCount"), "int").alias(
            "review_count"
        ),
        *(
            col(f"facts.{field}").alias(column)
            for column, field in _RATING_FIELDS.items()
        ),
        *_extract_host_columns(sections, overview),
        null_if_empty(get_last_section(sections, "PdpTitleSection")["title"]).alias(
            "title"
        ),
        null_if_empty(description).alias("description"),
        coalesce(is_favorite, lit(False)).alias("is_guest_favorite"),
        _extract_amenity_groups(sections, col("amenity_groups")).alias("amenities"),
        _build_entries(sections, overview).alias("entries"),
    )


def _filter_sections_by_type(sections: Column, type_name: str) -> Column:
    return F.filter(sections, lambda section: section["__typename"] == type_name)


def get_last_section(sections: Column, type_name: str) -> Column:
    return last_element(_filter_sections_by_type(sections, type_name))


def get_section_items(sections: Column, type_name: str, field: str) -> Column:
    """Flatten an array field across all sections of the given type."""
    return flatten_non_null(_filter_sections_by_type(sections, type_name)[field])


def is_additional_rule(rule: Column) -> Column:
    return rule["title"].eqNullSafe("Additional rules")


def _extract_host_columns(sections: Column, overview: Column) -> list[Column]:
    """Extract the host from the profile section, using the overview only if there is no profile."""
    profile = get_last_section(sections, "HostProfileSection")
    summary = get_last_section(overview, "PdpHostOverviewDefaultSection")
    summary_host_id = summary["hostAvatar"]["loggingEventData"]["eventData"][
        "pdpContext"
    ]["hostId"]
    host_id = when(profile.isNull(), summary_host_id).otherwise(
        profile["hostAvatar"]["userID"]
    )
    host_name = when(profile.isNull(), summary["title"]).otherwise(profile["title"])
    return [
        null_if_empty(host_id).alias("host_id"),
        null_if_empty(host_name).alias("host_name"),
        null_if_empty(profile["subtitle"]).alias("host_since"),
        null_if_empty(profile["hostProfileDescription"]["htmlText"]).alias(
            "host_description"
        ),
    ]


def _extract_amenity_groups(sections: Column, groups: Column) -> Column:
    """Return the amenity groups, or an empty array if the page has no amenities section."""

    def parse_amenity(amenity: Column) -> Column:
        return struct(
            null_if_empty(amenity["title"]).alias("title"),
            null_if_empty(amenity["subtitle"]["text"]).alias("subtitle"),
            null_if_empty(amenity["icon"]).alias("icon"),
            amenity["available"].alias("available"),
        )

    def parse_group(group: Column) -> Column:
        amenities = transform(
            coalesce_to_empty_array(group["amenities"]), parse_amenity
        )
        return struct(
            null_if_empty(group["title"]).alias("title"), amenities.alias("values")
        )

    has_amenities_section = array_contains(sections["__typename"], "AmenitiesSection")
    return transform(
        coalesce_to_empty_array(when(has_amenities_section, groups)), parse_group
    )


def _build_entry(label: Column, detail: Column) -> Column:
    return struct(
        null_if_empty(label).alias("label"), null_if_empty(detail).alias("detail")
    )


def _build_entries(sections: Column, overview: Column) -> Column:
    def build_rule_entries(additional: bool) -> Column:
        def build_group_entries(group: Column) -> Column:
            rules = F.filter(
                group["items"], lambda rule: is_additional_rule(rule) == additional
            )
            details = rules["html"]["htmlText"] if additional else rules["title"]
            return transform(
                details, lambda detail: _build_entry(group["title"], detail)
            )

        groups = get_section_items(sections, "PoliciesSection", "houseRulesSections")
        return flatten_non_null(transform(groups, build_group_entries))

    entries_by_kind = {
        "co_host": transform(
            get_section_items(sections, "HostProfileSection", "additionalHosts"),
            lambda host: _build_entry(host["name"], host["id"]),
        ),
        "image": transform(
            get_section_items(sections, "PhotoTourModalSection", "mediaItems"),
            lambda image: _build_entry(image["accessibilityLabel"], image["baseUrl"]),
        ),
        "highlight": transform(
            get_section_items(sections, "PdpHighlightsSection", "highlights"),
            lambda highlight: _build_entry(highlight["title"], highlight["subtitle"]),
        ),
        "location": transform(
            get_section_items(sections, "LocationSection", "seeAllLocationDetails"),
            lambda note: _build_entry(note["title"], note["content"]["htmlText"]),
        ),
        "overview": transform(
            get_section_items(overview, "PdpOverviewV2Section", "overviewItems"),
            lambda item: _build_entry(item["title"], lit("")),
        ),
        "house_rule": build_rule_entries(additional=False),
        "additional_rules": build_rule_entries(additional=True),
    }
    return struct(*(entries_by_kind[kind].alias(kind) for kind in ENTRY_KINDS))
