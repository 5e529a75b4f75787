"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import get_data_dir, make_df

SYLLABLES = {
    "north": "ska fjor dal vik hol men gar sund berg nes lund str".split(),
    "south": "la mi to sa ra no ve chi zio que lli ba".split(),
    "east": "ко ва ни ст ро ль да ме пр же ту за".split(),
}


def generate_text(rng: random.Random, num_words: int, language: str = "north") -> str:
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply ``num_edits`` random word substitutions, insertions or deletions to the text."""
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        new_word = f"x{rng.randrange(10**6)}"
        words[index : index + 1] = rng.choice(
            [[new_word], [new_word, words[index]], []]
        )
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, "doc_id bigint, text string", enumerate(texts))


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with those an operator uses."""
    return df.withColumns({name: lit("theirs") for name in names})


def read_sample_table(name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{get_data_dir(scale)}/{name}.parquet").to_pylist()


def find_connected_components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node_id: node_id for node_id in node_ids}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parent[max_root] = min_root
    return {node_id: find_root(node_id) for node_id in parent}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
