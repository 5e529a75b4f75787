import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rental_lake.llm import jaccard, queries
from rental_lake.llm.batches import Ragged
from rental_lake.llm.divide_skip import InvertedIndex
from rental_lake.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from rental_lake.llm.parity_sketches import ParitySketches, compute_parity_sketch
from rental_lake.llm.shingles import compute_shingle_sets
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    find_connected_components,
    generate_text,
    read_sample_table,
    add_conflicting_columns,
)
from tests.support import get_data_dir, make_df, collect_tuples

RESULT_COLUMNS = "doc_id", "n_shingles", "component_id"
TEXT_FRAGMENTS = [
    " ",
    " ",
    "\t",
    "\r\n",
    "\u00a0",
    "\0",
    "a",
    "A",
    "É",
    "é",
    "eightchr",
    "b",
]


def expected_shingles(text, width=5):
    words = tuple((text or "").encode().lower().split())
    return {
        words[i : i + width] for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_dedup(texts, width=5, threshold_percent=80):
    shingle_sets = [expected_shingles(text, width) for text in texts]
    postings = defaultdict(list)
    for doc_id, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            postings[shingle].append(doc_id)
    overlaps = Counter(
        pair for doc_ids in postings.values() for pair in combinations(doc_ids, 2)
    )
    union_sizes = {
        (a, b): len(shingle_sets[a]) + len(shingle_sets[b]) - n
        for (a, b), n in overlaps.items()
    }
    links = [
        pair
        for pair, n in overlaps.items()
        if 100 * n >= threshold_percent * union_sizes[pair]
    ]
    component_ids = find_connected_components(range(len(shingle_sets)), links)
    return [
        (doc_id, len(shingles), component_ids[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]


@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_hashing_preserves_shingle_overlaps(texts):
    hashed = [
        set(row) for row in compute_shingle_sets(pa.array(texts, pa.string()), 2).rows()
    ]
    unhashed = [expected_shingles(text, 2) for text in texts]
    overlaps = [len(a & b) for a in hashed for b in hashed]
    assert overlaps == [len(a & b) for a in unhashed for b in unhashed]


@pytest.mark.parametrize("tokens", [5, 60, 900])
def test_divide_skip_returns_exactly_the_sets_meeting_min_overlap(tokens):
    rng = np.random.default_rng(tokens)
    membership = rng.random((80, tokens)) < rng.random((80, 1)) * 2 * rng.random(tokens)
    index = InvertedIndex(Ragged.from_rows([np.flatnonzero(row) for row in membership]))
    for query in membership:
        overlaps = (membership & query).sum(axis=1)
        base_threshold = np.quantile(overlaps, rng.random()).astype(int)
        min_overlaps = (base_threshold + rng.integers(0, 3, len(membership))) * (
            rng.random(len(membership)) < 0.8
        )
        expected = np.flatnonzero(
            (min_overlaps > 0) & (overlaps >= min_overlaps)
        ).tolist()
        assert list(index.search(np.flatnonzero(query), min_overlaps)) == expected


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (2, 65)])
def test_groups_match_brute_force(spark, many_tasks, width, percent):
    rng = random.Random(width)
    passage = generate_text(rng, 70)
    original = generate_text(rng, 120)
    max_edits = 4 if width == 5 else 22
    texts = [
        apply_random_edits(rng, original, rng.randint(2, max_edits)) for _ in range(150)
    ]
    texts += [f"{passage} {generate_text(rng, rng.randrange(25))}" for _ in range(60)]
    for _ in range(12):
        revision = generate_text(rng, rng.randint(60, 150))
        for _ in range(12):
            texts += [
                revision := apply_random_edits(rng, revision, rng.randint(0, max_edits))
            ]
    rng.shuffle(texts)
    config = SimilarityConfig(width, percent / 100, block_bytes=20_000, tile_texts=16)
    expected = brute_force_dedup(texts, width, percent)
    assert (
        collect_tuples(
            group_near_duplicates(documents(spark, texts), config), *RESULT_COLUMNS
        )
        == expected
    )
    assert 30 < len({component for *_, component in expected}) < 300


def generate_templated_texts(count, words=232, slots=16, choices=4):
    rng = random.Random(slots)
    template = generate_text(rng, words).split()
    for _ in range(count):
        for slot in range(slots):
            template[5 + slot * (words // slots)] = (
                f"slot{slot}choice{rng.randrange(choices)}"
            )
        yield " ".join(template)


def test_mixed_width_sketches_never_overestimate_symmetric_difference():
    rng = np.random.default_rng(2)
    universe = rng.integers(0, 2**64, 700, np.uint64)
    membership = rng.random((120, 700)) < 0.97
    membership &= np.arange(700) < rng.integers(1, 700, (120, 1))
    rows = [compute_parity_sketch(universe[row]) for row in membership]
    sketches = ParitySketches(Ragged.from_rows(rows), np.arange(1, 120))
    lower_bounds = np.array([sketches.least_differences(row) for row in rows])
    differences = (membership[:, None] != membership[1:]).sum(axis=2)
    assert len({len(row) for row in rows}) > 3 and (lower_bounds <= differences).all()
    assert (
        lower_bounds[differences < 40].sum() > 0.8 * differences[differences < 40].sum()
    )


def test_sketches_prune_nearly_all_pairs_of_templated_texts():
    shingle_sets = compute_shingle_sets(pa.array(generate_templated_texts(1000)), 5)
    rows = [compute_parity_sketch(row) for row in shingle_sets.rows()]
    sketches = ParitySketches(Ragged.from_rows(rows), np.arange(1000))
    candidate_count = sum(
        (9 * sketches.least_differences(row) <= 2 * 228).sum() - 1 for row in rows
    )
    assert candidate_count < 0.002 * 1000**2


def test_probe_count_shrinks_each_round_on_templated_texts_without_losing_links(
    spark, monkeypatch
):
    probe_counts = []
    original_screened = jaccard._screened

    def screened_spy(members, *args):
        probe_counts.append(members.where("seeks").select("node").distinct().count())
        return original_screened(members, *args)

    monkeypatch.setattr(jaccard, "_screened", screened_spy)
    texts = list(generate_templated_texts(500, words=100, slots=8))
    config = SimilarityConfig(tile_texts=8, screen_tiles=2)
    expected = brute_force_dedup(texts)
    assert (
        collect_tuples(
            group_near_duplicates(documents(spark, texts), config), *RESULT_COLUMNS
        )
        == expected
    )
    assert 20 < len({component for *_, component in expected}) < 400
    assert len(probe_counts) == 3 and probe_counts == sorted(
        set(probe_counts), reverse=True
    )


@pytest.fixture(scope="module")
def odd_docs(spark):
    rng = random.Random(3)
    long_text = generate_text(rng, 300_000)
    rows = [
        (1, None),
        (2, None),
        (3, " \n"),
        (4, " \n"),
        (5, "Two words"),
        (6, "two\tWORDS"),
    ]
    rows += [
        (None, "two words"),
        (None, "no id"),
        (7, "twice"),
        (7, "twice"),
        (7, "same id"),
    ]
    rows += [(8, "a b c d e f g h"), (9, "a b c d e f g h i"), (10, "a b c d e f g")]
    rows += [
        (11, long_text),
        (12, apply_random_edits(rng, long_text, 50)),
        (13, long_text[: len(long_text) // 2]),
    ]
    return add_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", rows), "digest", "found", "node"
    )


def test_handles_edge_case_rows(odd_docs):
    result = group_near_duplicates(add_conflicting_columns(odd_docs, "component_id"))
    assert result.columns == [*odd_docs.columns, "component_id", "n_shingles"]
    actual = collect_tuples(result.where("digest = 'theirs'"), *RESULT_COLUMNS)
    assert actual[:-3] == [
        (None, 1, None),
        (None, 1, 5),
        *((doc_id, 0, doc_id) for doc_id in (1, 2, 3, 4)),
        (5, 1, 5),
        (6, 1, 5),
        *[(7, 1, 7)] * 3,
        (8, 4, 8),
        (9, 5, 8),
        (10, 3, 10),
    ]
    assert [component for *_, component in actual[-3:]] == [11, 11, 13]


def test_keeps_one_row_per_group(odd_docs):
    deduplicated = drop_near_duplicates(odd_docs)
    assert deduplicated.schema == odd_docs.schema
    assert collect_tuples(deduplicated, "doc_id") == list(
        zip([None, 1, 2, 3, 4, 5, 7, 7, 8, 10, 11, 13])
    )


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).count() == 0


def test_sample_data_matches_brute_force(spark):
    texts = [
        doc["text"]
        for doc in sorted(read_sample_table("documents"), key=lambda d: d["doc_id"])
    ]
    assert collect_tuples(
        queries.near_duplicate_groups(spark, get_data_dir("sf0.01"))
    ) == brute_force_dedup(texts)
