"""Detect availability flips (open to closed) and derive the status of each night.

``daily`` holds bitmaps deduplicated to one scrape per room and day. Processing is partitioned by
room and block. Each group has one row per day, or one per day and price, so its size is bounded by
the calendar regardless of how often a room is scraped.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    bit_or,
    bitwise_not,
    col,
    collect_list,
    element_at,
    inline,
    lag,
    least,
    lit,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from rental_lake.functions.arrays import last_element
from rental_lake.occupancy.bitmaps import closed, unpack_bitmaps
from rental_lake.occupancy.nights import Night, RoomJoin, aggregate_per_night

OCCUPIED = "occupied_inferred"
VACANT = "vacant"
ALWAYS_BLOCKED = "always_blocked"
OPEN_FUTURE = "open_future"
BLOCKED_FUTURE = "blocked_future"

NIGHT_FACT_COLUMNS = (
    "status",
    "became_unavailable_on",
    "last_available",
    "observation_count",
)

_TIMELINE_KEY = ("room_id", "block")


def is_booked() -> Column:
    """Return whether the night ever flipped to unavailable, even if it later reopened."""
    return col("became_unavailable_on").isNotNull()


def was_offered() -> Column:
    """Return whether the night was ever observed open. Other nights carry no demand signal."""
    return is_booked() | col("last_available")


def night_status(today: date) -> Column:
    """Derive a night's status from its aggregated facts. ``today`` counts as a future night."""
    is_past = col("night") < lit(today)
    is_open = col("last_available")
    return (
        when(is_booked(), OCCUPIED)
        .when(is_past, when(is_open, VACANT).otherwise(ALWAYS_BLOCKED))
        .otherwise(when(is_open, OPEN_FUTURE).otherwise(BLOCKED_FUTURE))
    )


def night_history(
    daily: DataFrame, today: date, join: RoomJoin | None = None
) -> DataFrame:
    """Return ``NIGHT_FACT_COLUMNS`` and first-open and last-seen dates per observed room and night.

    Passing ``join`` is equivalent to joining the result, but shuffles only packed rows.
    """

    def build_facts(night: Night) -> list[Column]:
        return [
            *_first_event_dates(night),
            night.is_in(night.last("open")).alias("last_available"),
            size(night.days).alias("observation_count"),
            night.last_day().alias("last_seen_on"),
        ]

    # Repartition by room so the timeline aggregation and the join share one shuffle.
    days = daily.repartition("room_id") if join else daily
    nights = aggregate_per_night(
        _with_closed_after_open(days), build_facts, ["_taken"], join=join
    )
    base_columns = (
        "room_id",
        "night",
        *NIGHT_FACT_COLUMNS,
        "first_open_on",
        "last_seen_on",
    )
    joined_columns = nights.drop("block", *base_columns).columns
    return nights.withColumn("status", night_status(today)).select(
        *base_columns, *joined_columns
    )


def offered_nights(daily: DataFrame) -> DataFrame:
    """Return nights that were ever open, with ``first_open_on`` and ``became_unavailable_on``.

    This is sufficient to compute occupancy. It reads at most two observations per night, whereas
    ``night_history`` reads all of them.
    """
    first_events = first_seen_bitmap("open").bitwiseOR(first_seen_bitmap("_taken"))
    days = (
        _with_closed_after_open(daily)
        .withColumn("_news", first_events)
        .where(col("_news") != 0)
    )
    return aggregate_per_night(days, _first_event_dates, ["_taken"], "_news").drop(
        "block"
    )


def first_seen_bitmap(bitmap: str) -> Column:
    """Return the bits of a daily bitmap that were not set on any earlier day."""
    return col(bitmap).bitwiseAND(bitwise_not(_union_prior_bitmaps(bitmap)))


def with_recorded_flips(
    history: DataFrame, recorded_flips: DataFrame, today: date
) -> DataFrame:
    """Apply recorded flips to the history, including those the observations no longer show."""
    first_flips = recorded_flips.groupBy("room_id", "night").agg(
        F.min("detected_on").alias("_recorded_on")
    )
    return (
        history.join(first_flips, ["room_id", "night"], "left")
        .withColumn(
            "became_unavailable_on", least("became_unavailable_on", "_recorded_on")
        )
        .withColumn("status", night_status(today))
        .drop("_recorded_on")
    )


def flips(daily: DataFrame) -> DataFrame:
    """Return one event per open-to-closed transition between a night's consecutive observations."""
    return _derive_flip_events(
        _with_previously_open(daily).withColumn("_closed", closed())
    )


def explode_flip_events(days: DataFrame) -> DataFrame:
    """Explode each day's ``flipped`` bitmap into one event per night."""
    return unpack_bitmaps(days.where(col("flipped") != 0), "flipped").select(
        "room_id",
        "night",
        col("as_of").alias("detected_on"),
        lit("became_unavailable").alias("event_type"),
        lit(True).alias("prev_available"),
        lit(False).alias("curr_available"),
    )


def closed_nights(scrapes: DataFrame) -> DataFrame:
    """Return the union of the ``closed`` bitmaps of packed ``scrapes`` per room, block and day."""
    days = scrapes.groupBy(*_TIMELINE_KEY, "as_of").agg(
        bit_or(closed()).alias("closed")
    )
    return days.where(col("closed") != 0)


def detect_flips_in_any_scrape(daily: DataFrame, closings: DataFrame) -> DataFrame:
    """Like ``flips``, but for all ``closed_nights``, not just those in each day's latest scrape."""
    day_key = [*_TIMELINE_KEY, "as_of"]
    closings = closings.groupBy(*day_key).agg(bit_or("closed").alias("_closed"))
    # Full join: a superseded scrape may cover a block that the day's latest scrape does not.
    days = daily.join(closings, day_key, "full").fillna(0, ["seen", "open", "_closed"])
    return _derive_flip_events(_with_previously_open(days, "_closed"))


def detect_calendar_changes(priced_daily: DataFrame) -> DataFrame:
    """Return observations that differ from the previous one: 'closed', 'reopened' or 'repriced'."""
    night_window = Window.partitionBy(*_TIMELINE_KEY, "night").orderBy("as_of")
    lag_columns = {
        f"prev_{c}": lag(c).over(night_window) for c in ("as_of", "available", "price")
    }
    was_open = col("prev_available")
    is_open = col("available")
    change_type = (
        when(was_open & ~is_open, "closed")
        .when(~was_open & is_open, "reopened")
        .when(col("price") != col("prev_price"), "repriced")
    )
    return (
        unpack_bitmaps(priced_daily.repartition(*_TIMELINE_KEY))
        .withColumns(lag_columns)
        .withColumn("change_type", change_type)
        .where(col("change_type").isNotNull())
        .select(
            "room_id",
            "night",
            "as_of",
            "prev_as_of",
            "change_type",
            "prev_price",
            "price",
        )
    )


def compute_night_outcomes(priced_daily: DataFrame) -> DataFrame:
    """Return ``offered_nights`` with each night's last open date and price before any booking."""

    def build_facts(night: Night) -> list[Column]:
        return [
            *_first_event_dates(night),
            last_element(night.held_by("open").days).alias("_last"),
        ]

    seen_until_booked = col("seen").bitwiseAND(
        bitwise_not(_union_prior_bitmaps("_taken"))
    )
    days = _with_closed_after_open(priced_daily).withColumn(
        "_relevant", seen_until_booked
    )
    return (
        aggregate_per_night(
            days.where(col("_relevant") != 0),
            build_facts,
            ["_taken", "price"],
            "_relevant",
        )
        .where(col("first_open_on").isNotNull())
        .withColumns(
            {"last_open_on": col("_last.as_of"), "last_price": col("_last.price")}
        )
        .drop("block", "_last")
    )


def get_last_priced_nights(priced_daily: DataFrame) -> DataFrame:
    """Return ``offered_nights`` with the price of each night's latest observation, open or not."""

    def build_facts(night: Night) -> list[Column]:
        return [*_first_event_dates(night), night.last("price").alias("last_price")]

    return (
        aggregate_per_night(
            _with_closed_after_open(priced_daily), build_facts, ["_taken", "price"]
        )
        .where(col("first_open_on").isNotNull())
        .drop("block")
    )


def _union_prior_bitmaps(bitmap: str) -> Column:
    """Union the bitmaps of preceding rows. Ties are safe because same-day rows share no nights."""
    timeline_window = Window.partitionBy(*_TIMELINE_KEY).orderBy("as_of")
    return zeroifnull(
        bit_or(bitmap).over(timeline_window.rowsBetween(Window.unboundedPreceding, -1))
    )


def _with_closed_after_open(daily: DataFrame) -> DataFrame:
    """Add ``_taken``: closed nights that were previously open. The first such day is the flip."""
    return daily.withColumn("_taken", closed().bitwiseAND(_union_prior_bitmaps("open")))


def _first_event_dates(night: Night) -> list[Column]:
    return [
        night.first_day_in("open").alias("first_open_on"),
        night.first_day_in("_taken").alias("became_unavailable_on"),
    ]


def _with_previously_open(daily: DataFrame, *extra_columns: str) -> DataFrame:
    """Add ``_open_before``: the nights whose latest observation on an earlier day was open."""

    def append_open_state(states: Column, day: Column) -> Column:
        carried_forward = element_at(states, -1).bitwiseAND(bitwise_not(day["seen"]))
        return array_append(states, carried_forward.bitwiseOR(day["open"]))

    sorted_days = sort_array(
        collect_list(struct("as_of", "seen", "open", *extra_columns))
    )
    initial_states = array(lit(0)).cast("array<bigint>")
    return (
        daily.groupBy(*_TIMELINE_KEY)
        .agg(sorted_days.alias("_days"))
        .withColumn(
            "_open_before", aggregate("_days", initial_states, append_open_state)
        )
        .select(*_TIMELINE_KEY, inline(arrays_zip("_days", "_open_before")))
        .where(col("_days").isNotNull())
        .select(*_TIMELINE_KEY, "_days.*", "_open_before")
    )


def _derive_flip_events(days: DataFrame) -> DataFrame:
    flipped = col("_closed").bitwiseAND(col("_open_before"))
    return explode_flip_events(days.withColumn("flipped", flipped))
