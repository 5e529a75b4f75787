import random

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from rental_lake.llm import queries
from rental_lake.llm.decontamination import (
    BenchmarkIndex,
    find_benchmark_items,
    substring_edit_distance,
    tokenize_words,
)
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    get_executed_plan,
    generate_text,
    read_sample_table,
    add_conflicting_columns,
)
from tests.support import get_data_dir, make_df, collect_tuples

ITEMS_SCHEMA = "item_id bigint, text string"
SYMBOLS = st.integers(0, 3)


def reference_edit_distance(pattern, text):
    """Compute substring edit distance by filling the dynamic programming table row by row."""
    text, columns = np.array(text, object), np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for symbol in pattern:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (text != symbol))
        )
        row = np.minimum.accumulate(row - columns) + columns
    return row.min()


@given(st.lists(SYMBOLS, min_size=1, max_size=90), st.lists(SYMBOLS, max_size=120))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


def test_index_search_matches_brute_force():
    rng = random.Random(1)
    items = [" ".join(rng.choices("abcdef", k=rng.randint(5, 80))) for _ in range(20)]
    variants = [
        apply_random_edits(rng, item, rng.randint(0, len(item) // 6))
        for item in items * 5
    ]
    texts = [
        f"{generate_text(rng, rng.randrange(3))} {variant} {generate_text(rng, rng.randrange(3))}"
        for variant in variants
    ]
    index = BenchmarkIndex(enumerate(items), 0.2)
    results = index.search(index.encoder()(pa.array(texts)))
    for text, matches in zip(texts, results, strict=True):
        patterns = enumerate(map(str.split, items))
        candidates = [
            (i, reference_edit_distance(words, text.split()), len(words))
            for i, words in patterns
        ]
        assert sorted(matches) == [
            match for match in candidates if 5 * match[1] <= match[2]
        ]
    assert 40 < sum(map(bool, results)) < 95


def test_shared_prefix_does_not_cause_false_positives():
    rng = random.Random(3)
    prefix = "which of the following statements is true"
    items = [f"{prefix} {generate_text(rng, 23)}" for _ in range(300)]
    filler = " ".join(f"{prefix} {generate_text(rng, 60)}" for _ in range(20))
    texts = [
        filler,
        f"{filler} {apply_random_edits(rng, items[7], 3)} {filler} {items[7]}",
    ]
    index = BenchmarkIndex(enumerate(items), 0.2)
    assert index.search(index.encoder()(pa.array(texts))) == [[], [(7, 0, 30)]]


def test_handles_edge_cases_regardless_of_block_size(spark, many_tasks):
    question = "Which river runs through the old town of the made-up island?"
    items = [
        (1, question),
        (1, question),
        (2, question),
        (None, question),
        (3, None),
        (4, "?!"),
    ]
    items += [(5, "Yes, sir"), (6, "这是一个编造的测试问题")]
    reworded = "WHICH stream runs\nthrough the old town, of the made up island"
    rows = [
        (1, None),
        (2, ""),
        (3, "yes sir"),
        (4, "yes sir it is"),
        (None, "他说这是一个编造的测验问题吗"),
    ]
    rows += [
        (5, f"{generate_text(random.Random(2), 300_000)} {reworded}"),
        *[(6, question * 500)] * 2,
    ]
    rows += [(7, question[:30]), (8, question[30:])]
    docs = make_df(spark, "doc_id bigint, text string", rows).coalesce(2)
    docs = add_conflicting_columns(
        docs, "benchmark_items", "contaminated", "item_id", "key", "seen"
    )
    for block_bytes in (10_000, 400):
        result = find_benchmark_items(
            docs, make_df(spark, ITEMS_SCHEMA, items), block_bytes=block_bytes
        )
        columns = (
            "doc_id",
            "contaminated",
            "benchmark_items.item_id",
            "benchmark_items.distance",
        )
        assert collect_tuples(result, *columns) == [
            (None, True, [6], [1]),
            (1, False, [], []),
            (2, False, [], []),
            (3, True, [5], [0]),
            (4, True, [5], [0]),
            (5, True, [None, 1, 2], [1, 1, 1]),
            *[(6, True, [None, 1, 2], [0, 0, 0])] * 2,
            (7, False, [], []),
            (8, False, [], []),
        ]


def test_items_below_min_words_are_reported_but_not_flagged(spark):
    items = make_df(spark, ITEMS_SCHEMA, [(1, "Who painted the moon?"), (2, "Yes")])
    docs = documents(
        spark, ["They asked who painted the moon today", "Oh yes", "who painted it"]
    )
    columns = "doc_id", "benchmark_items.item_words", "contaminated"
    for min_words, is_flagged in ((1, True), (3, False)):
        result = find_benchmark_items(docs, items, min_words=min_words)
        assert collect_tuples(result, *columns) == [
            (0, [4], True),
            (1, [1], is_flagged),
            (2, [], False),
        ]


def test_handles_empty_benchmark_or_documents(spark):
    result = find_benchmark_items(
        documents(spark, ["a b"]), make_df(spark, ITEMS_SCHEMA, [])
    )
    assert collect_tuples(result, "contaminated") == [(False,)]
    assert (
        find_benchmark_items(
            documents(spark, []), make_df(spark, ITEMS_SCHEMA, [(1, "a")])
        ).count()
        == 0
    )


def test_searches_sample_documents_without_shuffle(spark):
    items = [
        f" {' '.join(tokenize_words(item['text']))} "
        for item in read_sample_table("benchmark")
    ]
    texts = {
        doc["doc_id"]: f" {' '.join(tokenize_words(doc['text']))} "
        for doc in read_sample_table("documents")
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    result = queries.benchmark_overlaps(spark, get_data_dir("sf0.01"))
    assert collect_tuples(result, "doc_id", "contaminated") == sorted(expected)
    assert any(contaminated for _, contaminated in expected)
    assert "Exchange" not in get_executed_plan(result)
