"""Track each room's daily observations in Spark's state store.

A timeline is the daily observation history of one room for one block of nights; see
``occupancy.bitmaps``. A room's timelines are stored together because a scrape replaces that day's
observations in every block. State takes 48 bytes per day and block. There is no watermark, since
arbitrarily late data is accepted.

Nights are packed into bitmaps before the shuffle. Transferring a key's state to Python costs far
more than updating one room, so rooms are hashed into groups that share a state key. A micro-batch
loads state only for the groups it touches and updates its rooms in each group in one pass. Use
more groups for smaller batches.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    expr,
    lit,
    nullif,
    pmod,
    timestamp_add,
    when,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rental_lake.occupancy.bitmaps import BLOCK_NIGHTS, has_night, unpack_bitmaps
from rental_lake.sources.warehouse import DEFAULT_ROOM_BUCKETS

# Pickle this module's functions by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GROUPS_PER_ROOM_BUCKET = 512
DEFAULT_GROUPS = GROUPS_PER_ROOM_BUCKET * DEFAULT_ROOM_BUCKETS

# Inside tasks, all values are int64: days since the Unix epoch, microseconds, and IDs.
_FEED_FETCH_ID = -(2**63)
# Spark converts every column once per key, so a room's segments are encoded as one binary column.
_SEGMENT_FIELDS = ("day", "time", "fetch", "block", "seen", "open")
_PACKED_SEGMENTS_SCHEMA = "room_id bigint, pieces binary, currency string"
_STATE_SCHEMA = "rooms array<bigint>, pieces array<binary>"
_CHANGE_COLUMNS = pd.Index(
    ["room_id", *_SEGMENT_FIELDS, "is_changed", "flipped", "was_flipped"]
)
_CALENDAR_SCHEMA = (
    "has_price boolean, price double, currency string, is_calendar boolean"
)
_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"

# Column indices of a segment array. Only incoming segments have the last three columns.
_ROOM, _DAY, _TIME, _FETCH, _BLOCK, _SEEN, _OPEN, _HAS_PRICE, _PRICE, _CURRENCY = range(
    10
)
_TIMELINE_DAY_KEY = [_ROOM, _BLOCK, _DAY]
_PRICE_KEY = [_ROOM, _CURRENCY, _TIME, _BLOCK, _HAS_PRICE, _PRICE]
# Sentinel in ``_HAS_PRICE`` for a bitmap without price data, which produces no calendar rows.
_NO_CURRENCY = -1

# A daily observation: its scrape (time, fetch) and one block's observed and open night bitmaps.
_OBSERVATION_FIELDS = [_TIME, _FETCH, _SEEN, _OPEN]
_EMPTY_OBSERVATION = (0, _FEED_FETCH_ID, 0, 0)


def stream_changed_timelines(
    scrapes: DataFrame,
    bitmaps: DataFrame | None = None,
    groups: int = DEFAULT_GROUPS,
    with_calendars: bool = False,
) -> DataFrame:
    """Stream every timeline changed by a micro-batch, in full, as daily bitmaps.

    ``scrapes`` is a stream of per-night rows; ``bitmaps`` is an optional stream of packed rows.
    Each day has its current ``flipped`` nights and, in ``was_flipped``, those from before the
    batch. ``is_changed`` marks a new or updated observation; a retracted one has an empty ``seen``
    bitmap. Duplicate rows produce no output. ``groups`` must not change for the lifetime of a
    checkpoint.

    ``with_calendars`` adds rows flagged ``is_calendar``: each room's latest scrape in the batch,
    even if it is a duplicate, packed by ``price`` and ``currency``. These are not stored in state.
    """
    required = ["room_id", "scraped_at", "night", "available"]
    nights = scrapes.select(
        *required, *(["price", "currency"] if with_calendars else [])
    )
    segments = nights.dropna(subset=required).mapInArrow(
        _pack_scrape_batches, _PACKED_SEGMENTS_SCHEMA
    )
    if bitmaps is not None:
        fetch_id = coalesce("fetch_id", lit(_FEED_FETCH_ID))
        bitmap_df = bitmaps.select(
            "room_id", "as_of", "scraped_at", fetch_id, "block", "seen", "open"
        )
        segments = segments.union(
            bitmap_df.mapInArrow(_pack_bitmap_batches, _PACKED_SEGMENTS_SCHEMA)
        )
    ddl = ", ".join(f"{name} bigint" for name in _CHANGE_COLUMNS)
    calendar_columns = []
    if with_calendars:
        # Restore NaN prices, which become null when converted from pandas.
        price = when(col("has_price"), coalesce("price", lit(np.nan))).alias("price")
        ddl = f"{ddl}, {_CALENDAR_SCHEMA}"
        calendar_columns = [price, "currency", "is_calendar"]
    group_key = pmod(xxhash64("room_id"), lit(groups)).cast("int")
    changes = (
        segments.withColumn("group", group_key)
        .groupBy("group")
        .applyInPandasWithState(
            partial(_update_group_state, with_calendars),
            ddl,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    return changes.select(
        "room_id",
        col("block").cast("int"),
        date_from_unix_date("day").alias("as_of"),
        timestamp_add("MICROSECOND", "time", expr(_EPOCH)).alias("scraped_at"),
        nullif("fetch", lit(_FEED_FETCH_ID)).alias("fetch_id"),
        "seen",
        "open",
        col("is_changed").cast("boolean"),
        "flipped",
        "was_flipped",
        *calendar_columns,
    )


def stream_flip_changes(scrapes: DataFrame, groups: int = DEFAULT_GROUPS) -> DataFrame:
    """Stream the flips 'added' or 'withdrawn' by each micro-batch, for use with a custom sink."""
    flip_diff = col("flipped").bitwiseXOR(col("was_flipped"))
    timelines = stream_changed_timelines(scrapes, groups=groups)
    changed_days = timelines.withColumn("differing", flip_diff).where(flip_diff != 0)
    change_type = when(has_night("flipped"), "added").otherwise("withdrawn")
    return unpack_bitmaps(changed_days, "differing").select(
        "room_id",
        "night",
        col("as_of").alias("detected_on"),
        change_type.alias("change"),
    )


def _pack_scrape_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each Arrow batch separately, as Spark disallows aggregation before the stateful step."""
    for batch in filter(len, batches):
        room_ids, timestamps, nights, is_open = _numbers(batch.columns[:4])
        blocks, offsets = np.divmod(nights, BLOCK_NIGHTS)
        days = timestamps // 86_400_000_000
        bitmaps = (1 << offsets, is_open << offsets)
        segments = _build_unpriced_segments(
            room_ids, days, timestamps, _FEED_FETCH_ID, blocks, *bitmaps
        )
        currencies = [None]
        if "price" in batch.schema.names:
            currency_codes = batch["currency"].dictionary_encode("encode")
            price_bits = np.array(batch["price"].cast("double").fill_null(0)).view(
                np.int64
            )
            segments.T[_HAS_PRICE:] = _numbers(
                [batch["price"].is_valid(), price_bits, currency_codes.indices]
            )
            currencies = currency_codes.dictionary.to_pylist()
        yield _serialize_by_room(
            _merge_segments_by_key(segments, _PRICE_KEY), currencies
        )


def _pack_bitmap_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        yield _serialize_by_room(
            _build_unpriced_segments(*_numbers(batch.columns)), [None]
        )


def _numbers(columns: Iterable[pa.Array | np.ndarray]) -> list[np.ndarray]:
    return [np.array(column).astype(np.int64, copy=False) for column in columns]


def _build_unpriced_segments(*columns: np.ndarray | int) -> np.ndarray:
    return np.stack(np.broadcast_arrays(*columns, _NO_CURRENCY, 0, 0)).T


def _serialize_by_room(
    segments: np.ndarray, currencies: Sequence[str | None]
) -> pa.RecordBatch:
    starts = np.flatnonzero(_is_group_start(segments, [_ROOM, _CURRENCY]))
    return pa.record_batch(
        {
            "room_id": segments[starts, _ROOM],
            "pieces": _encode_segments(segments[:, _DAY:_CURRENCY], starts),
            "currency": pa.array(currencies, pa.string()).take(
                segments[starts, _CURRENCY]
            ),
        }
    )


def _encode_segments(segments: np.ndarray, starts: np.ndarray) -> list[bytes]:
    buffer = segments.astype("<i8").tobytes()
    byte_offsets = np.append(starts, len(segments)) * 8 * segments.shape[1]
    return [buffer[start:end] for start, end in pairwise(byte_offsets.tolist())]


def _decode_segments(
    buffers: list[bytes], width: int, room_ids: list[int], *extra_columns: list[int]
) -> np.ndarray:
    """Decode buffers into segments, prepending the room ID and appending ``extra_columns``."""
    row_counts = [len(buffer) // (8 * width) for buffer in buffers]
    room_ids, *extra_columns = (
        np.repeat(np.array(values, np.int64), row_counts)
        for values in (room_ids, *extra_columns)
    )
    return np.column_stack(
        [
            room_ids,
            np.frombuffer(b"".join(buffers), "<i8").reshape(-1, width),
            *extra_columns,
        ]
    )


def _update_group_state(
    with_calendars: bool,
    _group: tuple[int],
    batches: Iterable[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    incoming, calendars = (
        np.empty((0, width), np.int64) for width in (_HAS_PRICE, _CURRENCY + 1)
    )
    currencies: dict[str | None, int] = {}
    for batch in batches:
        currency_names = batch["currency"].to_numpy(object, na_value=None)
        currency_codes = [
            currencies.setdefault(name, len(currencies)) for name in currency_names
        ]
        buffers, room_ids = batch["pieces"].tolist(), batch["room_id"].tolist()
        segments = _decode_segments(buffers, _CURRENCY - _DAY, room_ids, currency_codes)
        # Drop superseded scrapes incrementally so frequently scraped rooms use no extra memory.
        incoming = _get_latest_daily_segments(
            np.vstack([incoming, segments[:, :_HAS_PRICE]])
        )
        if len(priced := segments[segments[:, _HAS_PRICE] != _NO_CURRENCY]):
            calendars = _merge_segments_by_key(
                _newest(np.vstack([calendars, priced]), [_ROOM]), _PRICE_KEY
            )

    state_by_room = dict(zip(*state.get, strict=True)) if state.exists else {}
    room_ids = np.unique(incoming[:, _ROOM]).tolist()
    before = _decode_segments(
        [state_by_room.get(room_id, b"") for room_id in room_ids],
        len(_SEGMENT_FIELDS),
        room_ids,
    )
    after = _get_latest_daily_segments(np.vstack([before, incoming]))
    changes = _diff_timelines(before, after)
    if len(changes):
        starts = np.flatnonzero(_is_group_start(after, [_ROOM]))
        state_by_room.update(
            zip(room_ids, _encode_segments(after[:, _DAY:], starts), strict=True)
        )
        state.update((list(state_by_room), list(state_by_room.values())))
    if len(changes) or len(calendars):
        if with_calendars:
            yield _combine_changes_and_calendars(changes, calendars, list(currencies))
        else:
            yield pd.DataFrame(changes, columns=_CHANGE_COLUMNS)


def _combine_changes_and_calendars(
    changes: np.ndarray, calendars: np.ndarray, currencies: list[str | None]
) -> pd.DataFrame:
    rows = np.vstack([changes, calendars])
    is_calendar = np.arange(len(rows)) >= len(changes)
    has_price, price_bits, currency_codes = (
        column * is_calendar for column in rows.T[_HAS_PRICE:]
    )
    rows[is_calendar, _HAS_PRICE:] = 0
    calendar_columns = {
        "has_price": has_price == 1,
        "price": np.where(has_price == 1, price_bits.view(np.float64), None),
        "currency": np.where(
            is_calendar, np.array(currencies, object)[currency_codes], None
        ),
        "is_calendar": is_calendar,
    }
    return pd.DataFrame(
        dict(zip(_CHANGE_COLUMNS, rows.T, strict=True)) | calendar_columns
    )


def _argsort_by_key(segments: np.ndarray, key: list[int]) -> np.ndarray:
    return np.lexsort(segments.T[key[::-1]])


def _is_group_start(segments: np.ndarray, key: list[int]) -> np.ndarray:
    """Return a mask of the segments whose ``key`` differs from the previous segment's."""
    keys = segments.T[key]
    return np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))


def _merge_segments_by_key(segments: np.ndarray, key: list[int]) -> np.ndarray:
    """Return one segment per ``key``, sorted by key, combining bitmaps with bitwise OR."""
    order = _argsort_by_key(segments, key)
    starts = np.flatnonzero(_is_group_start(segments[order], key))
    merged = segments[order[starts]]
    for column in (_SEEN, _OPEN):
        merged[:, column] = np.bitwise_or.reduceat(segments[order, column], starts)
    return merged


def _newest(segments: np.ndarray, key: list[int]) -> np.ndarray:
    """Return all segments from the latest scrape for each ``key``."""
    segments = segments[_argsort_by_key(segments, [*key, _TIME, _FETCH])[::-1]]
    scrapes = segments[:, [_TIME, _FETCH]]
    is_first = _is_group_start(segments, key)
    return segments[(scrapes == scrapes[is_first][is_first.cumsum() - 1]).all(axis=1)]


def _get_latest_daily_segments(segments: np.ndarray) -> np.ndarray:
    """Return one merged segment per room, block and day, from that day's latest scrape."""
    return _merge_segments_by_key(_newest(segments, [_ROOM, _DAY]), _TIMELINE_DAY_KEY)


def _diff_timelines(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Return all days of changed timelines, including retracted days, as ``_CHANGE_COLUMNS``."""
    combined = np.vstack([before, after])
    order = _argsort_by_key(combined, _TIMELINE_DAY_KEY)
    combined = combined[order]
    is_new = order >= len(before)
    is_first = _is_group_start(combined, _TIMELINE_DAY_KEY)
    day_indices = is_first.cumsum() - 1
    old = combined[is_first]
    new = combined[is_first]
    for days, mask in ((old, ~is_new), (new, is_new)):
        days[:, _OBSERVATION_FIELDS] = _EMPTY_OBSERVATION
        days[day_indices[mask]] = combined[mask]

    is_changed = (old != new).any(axis=1)
    is_start = _is_group_start(new, [_ROOM, _BLOCK])
    timeline_changed = np.logical_or.reduceat(is_changed, np.flatnonzero(is_start))
    days = np.column_stack(
        [new, is_changed, _detect_flips(new, is_start), _detect_flips(old, is_start)]
    )
    return days[timeline_changed[is_start.cumsum() - 1]]


def _detect_flips(days: np.ndarray, is_start: np.ndarray) -> np.ndarray:
    """Return each day's bitmap of nights observed closed whose previous observation was open.

    Availability is forward-filled with a prefix scan that doubles the lookback on each pass. All
    nights count as resolved on a timeline's first day, so the fill never crosses timelines.
    """
    resolved = np.where(is_start, -1, days[:, _SEEN])
    last_open = days[:, _OPEN].copy()
    lookback = 1
    while (resolved != -1).any():
        last_open[lookback:] |= last_open[:-lookback] & ~resolved[lookback:]
        resolved[lookback:] = resolved[lookback:] | resolved[:-lookback]
        lookback *= 2
    previously_open = np.where(is_start, 0, np.roll(last_open, 1))
    return days[:, _SEEN] & ~days[:, _OPEN] & previously_open
