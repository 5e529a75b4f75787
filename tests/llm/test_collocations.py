import random
import re
from collections import Counter, defaultdict

import pytest

from rental_lake.llm import collocations, queries
from rental_lake.llm.collocations import (
    cohesion_score,
    find_frequent_phrases,
    mine_collocations,
)
from tests.llm.corpus import read_sample_table, add_conflicting_columns
from tests.support import get_data_dir, make_df, collect_tuples

DOCS_SCHEMA = "lang string, text string"


def expected_collocations(
    rows, min_count=100, max_words=5, covered_percent=100, limit=2000
):
    """Compute collocations by brute force: count all n-grams and compare all candidate pairs."""
    counts_by_lang = defaultdict(Counter)
    for lang, text in rows:
        for clause in re.split(
            r"[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", clause)
            for size in range(1, max_words + 1):
                ngrams = zip(*(words[i:] for i in range(size)))
                counts_by_lang["und" if lang is None else lang].update(ngrams)
    result = []
    for lang, counts in counts_by_lang.items():
        total_words = sum(count for words, count in counts.items() if len(words) == 1)
        candidates = {
            " ".join(ngram): (ngram, freq)
            for ngram, freq in counts.items()
            if len(ngram) > 1 and freq >= min_count
        }
        scored = []
        for phrase, (words, freq) in candidates.items():
            enclosing_freqs = [
                other_freq
                for other, (_, other_freq) in candidates.items()
                if f" {phrase} " in f" {other} "
            ]
            if (
                sum(
                    100 * other_freq >= covered_percent * freq
                    for other_freq in enclosing_freqs
                )
                == 1
            ):
                split_freqs = [
                    (counts[words[:k]], counts[words[k:]]) for k in range(1, len(words))
                ]
                left, right = min(
                    split_freqs,
                    key=lambda pair: 1000 * freq * total_words // (pair[0] * pair[1]),
                )
                scored.append(
                    (
                        phrase,
                        freq,
                        left,
                        right,
                        total_words,
                        1000 * freq * total_words // (left * right),
                    )
                )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        result += [(lang, rank, *row) for rank, row in enumerate(scored[:limit], 1)]
    return sorted(result)


@pytest.mark.parametrize(
    ("broadcast_bytes", "settings"),
    [
        (0, dict(min_count=4)),
        (10**6, dict(min_count=9, max_words=3, covered_percent=40, limit=25)),
    ],
)
def test_collocations_match_brute_force(
    spark, many_tasks, monkeypatch, broadcast_bytes, settings
):
    monkeypatch.setattr(collocations, "_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    fragments = [
        "a ",
        "A\t",
        "b  ",
        "É ",
        "é ",
        "😀 ",
        "￿ ",
        "new york city ",
        "x y ",
        "c",
    ] * 3
    fragments += [*".,;:!?\n\v\f\r", "one two three four five six "]
    languages = ["en", "und", None, ""]
    rows = [
        (rng.choice(languages), "".join(rng.choices(fragments, k=n % 60)))
        for n in range(300)
    ]
    result = mine_collocations(make_df(spark, DOCS_SCHEMA, rows), **settings)
    assert result.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert collect_tuples(result) == expected_collocations(rows, **settings)


def test_frequent_phrases_handle_edge_cases(spark):
    rows = [(None, None), ("en", ""), ("en", " .. "), *[(None, "Ha ha HA. ha")] * 2]
    rows += [("en", "so on " * 600_000 + "x" * 300_000), ("fr", "once")]
    docs = add_conflicting_columns(
        make_df(spark, DOCS_SCHEMA, rows), "words", "count", "run", "id", "n"
    )
    assert collect_tuples(find_frequent_phrases(docs, 2, 3)) == [
        ("en", ["on", "so", "on"], 599_999, 1_200_001),
        ("en", ["on", "so"], 599_999, 1_200_001),
        ("en", ["on"], 600_000, 1_200_001),
        ("en", ["so", "on", "so"], 599_999, 1_200_001),
        ("en", ["so", "on"], 600_000, 1_200_001),
        ("en", ["so"], 600_000, 1_200_001),
        ("und", ["ha", "ha", "ha"], 2, 8),
        ("und", ["ha", "ha"], 4, 8),
        ("und", ["ha"], 8, 8),
    ]


def test_scores_are_exact_beyond_64_bits(spark):
    rows = [
        (10**13 + 1, 10**15 - 1, 10**13 + 1, 10**15),
        (7**15, 10**16, 7**15 + 2, 11**13),
    ]
    counts = make_df(spark, "a bigint, n bigint, l bigint, r bigint", rows)
    expected = sorted(
        (1000 * freq * total_words // (left * right),)
        for freq, total_words, left, right in rows
    )
    assert collect_tuples(counts, cohesion_score("a", "n", "l", "r")) == expected


def test_empty_input_returns_no_rows(spark):
    assert mine_collocations(make_df(spark, DOCS_SCHEMA, [])).count() == 0


def test_sample_collocations_match_brute_force(spark):
    expected = expected_collocations(
        (doc["lang"], doc["text"]) for doc in read_sample_table("documents")
    )
    assert (
        expected
        and collect_tuples(queries.cohesive_phrases(spark, get_data_dir("sf0.01")))
        == expected
    )
