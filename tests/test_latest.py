"""Tests for the last-writer-wins merge, using a sequential event replay as the reference."""

import random

from pyspark.sql.functions import col

from rental_lake.operators.latest import LastWriterWins
from tests.support import make_df, collect_tuples

MERGE_RULES = LastWriterWins(
    latest=["a", "b"], erasing=["c"], earliest=["d"], greatest=["e"]
)
VALUES_SCHEMA = "a int, b int, c int, d int, e int"
EVENTS = f"id int, time int, {VALUES_SCHEMA}"
STORED = f"id int, {VALUES_SCHEMA}, {MERGE_RULES.times_ddl('int')}"


def condense_events(spark, events):
    return MERGE_RULES.condense(make_df(spark, EVENTS, events), ["id"], col("time"))


def replay_events(initial_rows, events):
    state = {key: list(values) for key, *values in initial_rows}
    for key, _, a, b, c, d, e in sorted(events, key=lambda event: event[1]):
        old = state.get(key, [None] * 5)
        earliest = old[3] if key in state else d
        greatest = max((n for n in (old[4], e) if n is not None), default=None)
        state[key] = [
            old[0] if a is None else a,
            old[1] if b is None else b,
            c,
            earliest,
            greatest,
        ]
    return sorted((key, *values) for key, values in state.items())


def test_upsert_is_independent_of_event_order_batching_and_duplicates(
    spark, many_tasks
):
    rng = random.Random(1)

    def generate_values():
        return [rng.choice([None, rng.randrange(99)]) for _ in range(5)]

    initial_rows = [(key, *generate_values()) for key in range(0, 300, 2)]
    events = [
        (max(rng.randrange(-100, 250), 0), time, *generate_values())
        for time in range(1200)
    ]
    rng.shuffle(events)
    target_df = make_df(spark, STORED, [(*row, None) for row in initial_rows])
    single_batch_df = MERGE_RULES.upsert(
        target_df, condense_events(spark, events), ["id"]
    )
    for batch in (events[700:], [], events[:500], events[300:900] * 2):
        target_df = MERGE_RULES.upsert(target_df, condense_events(spark, batch), ["id"])
    assert collect_tuples(target_df.drop("times")) == replay_events(
        initial_rows, events
    )
    assert collect_tuples(target_df) == collect_tuples(single_batch_df)


def test_update_ignores_unmatched_keys_and_preserves_omitted_columns(spark):
    target_df = make_df(spark, STORED, [(1, 0, 0, 0, 0, 0, None)])
    events_df = make_df(spark, "id int, time int, a int", [(1, 5, 7), (2, 5, 7)])
    updated_df = MERGE_RULES.update(
        target_df, MERGE_RULES.condense(events_df, ["id"], col("time")), ["id"]
    )
    assert collect_tuples(updated_df.drop("times")) == [(1, 7, 0, 0, 0, 0)]
    assert collect_tuples(updated_df, "times.a", "times.c") == [(5, None)]


def test_older_events_apply_after_values_are_retracted(spark):
    events = [(1, 9, 90, None, None, None, None), (1, 4, None, 40, None, None, None)]
    events += [(2, 9, 90, 90, None, None, None)]
    target_df = MERGE_RULES.upsert(
        make_df(spark, STORED, []), condense_events(spark, events), ["id"]
    )
    original_df = make_df(spark, "id int, a int, b int", [(1, -1, -1)])
    target_df = MERGE_RULES.withdraw(
        target_df, original_df, ["id"], lambda time: time == 9
    )
    assert collect_tuples(target_df, "id", "a", "b") == [(1, -1, 40), (2, 90, 90)]
    older_events_df = condense_events(spark, [(1, 2, 20, 20, None, None, None)])
    assert collect_tuples(
        MERGE_RULES.upsert(target_df, older_events_df, ["id"]), "a", "b"
    ) == [(20, 40), (90, 90)]
