"""Check the generic operators against brute-force results on skewed and edge-case input."""

import math
import random
from collections import Counter
from datetime import timedelta
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from rental_lake.operators import graphs, merge
from rental_lake.operators.nearest import find_nearest_neighbours
from rental_lake.operators.ranking import add_row_numbers, top_n_per_key
from rental_lake.operators.timeline import asof_join, build_validity_periods
from tests.support import at, day, make_df, sort_rows, collect_tuples


@pytest.mark.parametrize(
    ("operator", "options", "expected"),
    [
        (
            merge.insert_missing,
            {},
            [(1, "a", 5), (2, None, 5), (3, "c", 5), (4, "z", 1)],
        ),
        (
            merge.upsert_replace,
            {},
            [(1, None, 9), (2, "y", 1), (3, "c", 5), (4, "z", 1)],
        ),
        (
            merge.upsert_coalesce,
            {},
            [(1, "a", 9), (2, "y", 1), (3, "c", 5), (4, "z", 1)],
        ),
        (
            merge.upsert_coalesce,
            {"overwrite": ["text"], "greatest": ["n"]},
            [(1, None, 9), (2, "y", 5), (3, "c", 5), (4, "z", 1)],
        ),
        (
            merge.upsert_coalesce,
            {"keep_stored": ["text"]},
            [(1, "a", 9), (2, None, 1), (3, "c", 5), (4, "z", 1)],
        ),
        (merge.update_matched, {}, [(1, "a", 9), (2, "y", 1), (3, "c", 5)]),
        (
            merge.upsert_newest,
            {"version": "n"},
            [(1, None, 9), (2, None, 5), (3, "c", 5), (4, "z", 1)],
        ),
        (
            merge.upsert_newest,
            {"version": "n", "keep_stored": ["text"]},
            [(1, "a", 9), (2, None, 5), (3, "c", 5), (4, "z", 1)],
        ),
    ],
)
def test_merge_operators_are_correct_and_idempotent(spark, operator, options, expected):
    ddl = "id int, text string, n int"
    stored_df = make_df(spark, ddl, [(1, "a", 5), (2, None, 5), (3, "c", 5)])
    incoming_df = make_df(spark, ddl, [(1, None, 9), (2, "y", 1), (4, "z", 1)])
    merged_df = operator(stored_df, incoming_df, ["id"], **options)
    assert collect_tuples(merged_df) == expected
    assert (
        collect_tuples(operator(merged_df, incoming_df, ["id"], **options)) == expected
    )


def test_upsert_treats_null_version_as_oldest_and_prefers_incoming_on_ties(spark):
    ddl = "id int, side string, n int"
    stored_df = make_df(
        spark, ddl, [(1, "old", None), (2, "old", 1), (3, "old", 1), (4, "old", None)]
    )
    incoming_df = make_df(
        spark, ddl, [(1, "new", 1), (2, "new", None), (3, "new", 1), (4, "new", None)]
    )
    merged_df = merge.upsert_newest(stored_df, incoming_df, ["id"], "n")
    assert collect_tuples(merged_df, "id", "side") == [
        (1, "new"),
        (2, "old"),
        (3, "new"),
        (4, "new"),
    ]


def test_replace_groups_overwrites_or_deletes_entire_groups(spark):
    stored_df = make_df(spark, "id int, n int", [(1, 1), (1, 2), (2, 1), (3, 1)])
    incoming_df = make_df(spark, "id int, n int", [(1, 7)])
    assert collect_tuples(merge.replace_groups(stored_df, incoming_df, ["id"])) == [
        (1, 7),
        (2, 1),
        (3, 1),
    ]
    keys_df = make_df(spark, "id int", [(1,), (2,)])
    assert collect_tuples(
        merge.replace_groups(stored_df, incoming_df, ["id"], keys_df)
    ) == [(1, 7), (3, 1)]


@pytest.mark.usefixtures("many_tasks")
def test_rows_are_numbered_across_partitions(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice("aaaaabc"), rng.choice([None, 1, 1, 2]), i) for i in range(2_000)
    ]
    key_counts, expected = Counter(), []
    for key, score, i in sorted(rows, key=lambda row: (-(row[1] or 0), row[2])):
        key_counts[key] += 1
        expected.append((key, score, i, key_counts[key]))
    df = make_df(spark, "key string, score int, id int", rows)
    order = [desc("score"), "id"]
    assert collect_tuples(add_row_numbers(df, ["key"], order, "n")) == sort_rows(
        expected
    )
    for limit in (0, 3, 1_200):
        top_rows = [row for row in expected if row[3] <= limit]
        assert collect_tuples(
            top_n_per_key(df, ["key"], order, limit, "n")
        ) == sort_rows(top_rows)
    assert collect_tuples(add_row_numbers(df, [], ["id"], "n"), "id", "n") == [
        (i, i + 1) for i in range(2_000)
    ]


def test_asof_join_matches_latest_row_within_lookback_window(spark):
    rng = random.Random(5)

    def random_timestamp():
        return at(rng.randint(-60, 0), rng.choice([0, 6]))

    left = [(i, rng.randrange(4), random_timestamp()) for i in range(200)]
    right = {
        (rng.randrange(3), random_timestamp(), rng.choice("ab")) for _ in range(40)
    }
    right |= {(key, time, "c") for key, time, _ in right}
    expected = []
    for i, key, time in left:
        candidates = [(time - t, tag) for k, t, tag in right if k == key and t <= time]
        age, tag = min(candidates, default=(timedelta.max, None))
        expected.append(
            (i, time - age, tag) if age <= timedelta(days=7) else (i, None, None)
        )
    joined_df = asof_join(
        make_df(spark, "id int, key int, asked timestamp_ntz", left),
        make_df(spark, "key int, shown timestamp_ntz, tag string", right),
        on="key",
        left_key=["id"],
        left_time="asked",
        right_time="shown",
        tie_break="tag",
        within_days=7,
    )
    assert collect_tuples(joined_df, "id", "match.shown", "match.tag") == expected


def test_validity_periods_span_time_buckets(spark):
    rng = random.Random(6)
    rows, expected = [], []
    for key, change_probability in enumerate([0.0, 0.02, 0.2, 0.9]):
        value, timeline = None, []
        for offset in sorted(rng.sample(range(-900, 0), 300 if key % 2 else 60)):
            value = (
                rng.choice([None, 1.0, 2.0])
                if rng.random() < change_probability
                else value
            )
            timeline.append((key, at(offset), value))
        runs = [list(run) for _, run in groupby(timeline, key=lambda row: row[2])]
        for i, run in enumerate(runs):
            valid_to = runs[i + 1][0][1] if i + 1 < len(runs) else None
            expected.append(
                (*run[0], valid_to, len(run), runs[i - 1][0][2] if i else None)
            )
        rows += timeline
    points_df = make_df(spark, "key int, time timestamp_ntz, value double", rows)
    periods_df = build_validity_periods(points_df, ["key"], "time", ["value"])
    previous_value = col("previous_state.value").alias("before")
    columns = ("key", "valid_from", "state.value", "valid_to", "rows", previous_value)
    assert collect_tuples(periods_df, *columns) == expected


@pytest.mark.usefixtures("many_tasks")
def test_connected_components_of_chains_stars_and_isolated_nodes(spark, monkeypatch):
    monkeypatch.setattr(graphs, "_EDGES_PER_CHUNK", 20)
    rng = random.Random(7)
    ids = [f"{rng.choice('aZé😀')}{n}" for n in rng.sample(range(10_000), 500)]
    chain = ids[:250]
    star = ids[250:490]
    isolated = ids[490:]
    edges = (
        list(zip(chain, chain[1:], strict=False))
        + [(max(star), node) for node in star] * 2
    )
    nodes_df = make_df(spark, "id string", [(i,) for i in ids])
    components_df = graphs.connected_components(
        nodes_df, "id", make_df(spark, "a string, b string", edges)
    )
    expected = {i: min(group) for group in (chain, star) for i in group} | {
        i: i for i in isolated
    }
    assert collect_tuples(components_df) == sorted(expected.items())


def test_connected_components_without_edges(spark):
    nodes_df = make_df(spark, "id bigint", [(1,), (2,)])
    edges_df = make_df(spark, "a bigint, b bigint", [])
    assert collect_tuples(graphs.connected_components(nodes_df, "id", edges_df)) == [
        (1, 1),
        (2, 2),
    ]


def test_chains_are_traversed_to_any_depth(spark):
    def make_chain(name, length, tail_next):
        nodes = ["start", *map(str, range(1, length))]
        return [
            (name, *link) for link in zip(nodes, [*nodes[1:], tail_next], strict=True)
        ]

    chains = [
        make_chain("long", 70, None),
        make_chain("loop", 16, "5"),
        make_chain("broken", 3, "gone"),
        make_chain("self", 1, "start"),
    ]
    unreachable = [
        ("long", "side", "3"),
        ("headless", "1", "2"),
        ("headless", "2", "1"),
    ]
    nodes_df = make_df(
        spark, "chain string, id string, next string", sum(chains, unreachable)
    )
    traversed_df = graphs.traverse_chains(nodes_df, "chain", "id", "next", "start")
    expected = [(*row, depth) for chain in chains for depth, row in enumerate(chain)]
    assert collect_tuples(traversed_df) == sort_rows(expected)


def haversine_metres(a, b):
    (lat_a, lng_a), (lat_b, lng_b) = np.radians(a), np.radians(b)
    lat_term = math.sin((lat_b - lat_a) / 2)
    lng_term = math.sin((lng_b - lng_a) / 2)
    half_chord = math.sqrt(
        lat_term**2 + math.cos(lat_a) * math.cos(lat_b) * lng_term**2
    )
    return math.floor(2 * 6_371_000 * math.asin(min(half_chord, 1)) + 0.5)


@pytest.mark.usefixtures("many_tasks")
def test_nearest_neighbours_match_brute_force_across_densities_and_locations(spark):
    rng = random.Random(8)

    def generate_cluster(latitude, longitude, spread, count):
        for _ in range(count):
            wrapped_longitude = (
                longitude + rng.uniform(-spread, spread) + 180
            ) % 360 - 180
            yield min(latitude + rng.uniform(-spread, spread), 90.0), wrapped_longitude

    locations = [
        *generate_cluster(15, 74, 0, 60),
        *generate_cluster(15, 74, 3e-6, 80),
        *generate_cluster(15, 74, 2e-5, 80),
        *generate_cluster(15, 74, 1e-3, 80),
        *generate_cluster(15, 74, 0.08, 120),
        *generate_cluster(-20, 180, 0.01, 40),
        *((89.995 + rng.random() / 200, rng.uniform(-180, 180)) for _ in range(30)),
        (0.0, 0.0),
    ]
    rng.shuffle(locations)
    points = [
        (i, int(rng.random() < 0.2), *location) for i, location in enumerate(locations)
    ]
    expected = []
    for i, size, *origin in points:
        candidates = [
            (haversine_metres(origin, p), j)
            for j, s, *p in points
            if s == size and j != i
        ]
        nearest = [pair for pair in sorted(candidates)[:5] if pair[0] <= 2_000]
        expected += [
            (i, j, rank, metres) for rank, (metres, j) in enumerate(nearest, 1)
        ]
    points_df = make_df(
        spark, "id bigint, size int, latitude double, longitude double", points
    )
    assert collect_tuples(
        find_nearest_neighbours(points_df, "id", "size", 5, 2_000)
    ) == sorted(expected)
