"""The step that all raw responses share: parse the body once, check it, drop repeats."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, first, when

from rental_lake.functions.arrays import prevent_inlining
from rental_lake.functions.documents import (
    extract_first_html_match,
    has_json_field,
    is_valid_json,
    get_json_field,
    parse_json_with_sentinel,
    extract_script_text,
)
from rental_lake.functions.text import normalize_space
from rental_lake.session import apply_defaults

# Where the content lies in each kind of response. A listing page is HTML; its JSON state is the
# text of one script element.
STATE_ELEMENT_ID = "data-deferred-state-0"
PAGE_STATE_PATH = "niobeClientData[0][1]"
ROOT_PATHS = {
    "search": "data.presentation.staysSearch.results",
    "map": "data.presentation.staysSearch.mapResults",
    "details": f"{PAGE_STATE_PATH}.data.presentation.stayProductDetailPage.sections",
    "calendar": "data.merlin.pdpAvailabilityCalendar",
    "price": "data.presentation.stayProductDetailPage.sections",
    "reviews": "data.presentation.stayProductDetailPage.reviews",
}

_KINDS_WITHOUT_ROOM = ("search", "map")

# The reasons for leaving out one element of a response, and not the whole of it.
_ITEM_SKIP_REASONS = (
    "not_a_stay",
    "bad_total",
    "no_room_id",
    "bad_night",
    "no_review_id",
)

# Column name -> (path in the document, declared type).
JsonFields = Mapping[str, tuple[str, str]]


def deduplicate_fetches(fetches: DataFrame) -> DataFrame:
    """Each fetch once, with the number of times it was delivered."""
    copied = [
        first(column).alias(column)
        for column in fetches.columns
        if column != "fetch_id"
    ]
    return fetches.groupBy("fetch_id").agg(*copied, count("*").alias("deliveries"))


def validate_fetches(fetches: DataFrame) -> DataFrame:
    """Each fetch of any kind once, with its ``verdict``: 'ok', or the first thing wrong with it."""
    return deduplicate_fetches(_parse_and_validate(fetches, ROOT_PATHS, {})).drop(
        "json_text", "is_valid"
    )


def parse_responses(fetches: DataFrame, kind: str, members: JsonFields) -> DataFrame:
    """Each fetch of one kind once, with its ``verdict`` and a typed column for each member."""
    # Repeats go last, so that a body is shuffled only if the caller goes on to use it.
    return deduplicate_fetches(parse_responses_with_duplicates(fetches, kind, members))


def parse_responses_with_duplicates(
    fetches: DataFrame, kind: str, members: JsonFields
) -> DataFrame:
    """Like ``parse_responses`` with the repeats left in, for a caller that shrinks rows first."""
    return _parse_and_validate(
        fetches.where(col("kind") == kind), {kind: ROOT_PATHS[kind]}, members
    )


def is_usable() -> Column:
    return col("verdict") == "ok"


def has_json_response() -> Column:
    """The request succeeded and gave valid JSON, though perhaps only an error message."""
    return col("verdict").isin("ok", "no_root")


def skipped_responses(responses: DataFrame, *skipped_items: DataFrame) -> DataFrame:
    """What a load left out: per fetch and reason, the number of responses or items.

    Unusable responses are listed by their verdict. Each of ``skipped_items`` adds rows of
    ``fetch_id`` and ``reason`` for what was left out of usable ones.
    """
    reasons = responses.where(~is_usable()).select(
        "fetch_id", col("verdict").alias("reason")
    )
    for items in skipped_items:
        reasons = reasons.unionByName(items.select("fetch_id", "reason"))
    counts = reasons.groupBy("fetch_id", "reason").agg(count("*").alias("skipped"))
    scope = when(col("reason").isin(*_ITEM_SKIP_REASONS), "item").otherwise("response")
    described = counts.join(
        responses.select("fetch_id", "kind", "market_id"), "fetch_id"
    )
    return described.withColumn("scope", scope)


def _parse_and_validate(
    fetches: DataFrame, roots: Mapping[str, str], members: JsonFields
) -> DataFrame:
    apply_defaults(fetches.sparkSession)
    kind = col("kind")
    body = col("body")
    document = col("_document")
    json_text = body
    if "details" in roots:
        state = normalize_space(extract_script_text(body, STATE_ELEMENT_ID))
        json_text = when(kind == "details", state).otherwise(body)
    has_root = coalesce(
        *(
            when(kind == name, has_json_field(document, root))
            for name, root in roots.items()
        )
    )
    verdict = (
        when(~kind.isin(*roots), "unknown_kind")
        .when(~col("http_status").eqNullSafe(200), "http_error")
        .when(col("room_id").isNull() & ~kind.isin(*_KINDS_WITHOUT_ROOM), "no_room")
        .when(body.isNull() | (body == ""), "empty_body")
        .when(col("json_text").isNull(), "no_state")
        .when(~is_valid_json(document), "bad_json")
        .when(~has_root, "no_root")
        .otherwise("ok")
    )
    typed = {
        name: get_json_field(document, *member) for name, member in members.items()
    }
    if members and "details" in roots:
        typed["language"] = extract_first_html_match(body, '"language":"([^"]*)"')
    return (
        fetches.withColumn("json_text", json_text)
        .withColumn(
            "_document", prevent_inlining(parse_json_with_sentinel(col("json_text")))
        )
        .withColumns({"is_valid": is_valid_json(document), "verdict": verdict, **typed})
        .drop("_document")
    )
