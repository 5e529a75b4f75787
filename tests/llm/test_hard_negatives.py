import math
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from rental_lake.llm import hard_negatives
from rental_lake.llm.hard_negatives import (
    MiningConfig,
    mine_hard_negatives,
    search_blocks,
)
from rental_lake.llm.runtime import open_file, ship_library
from rental_lake.llm.vector_blocks import (
    BlockReader,
    to_matrix,
    encode_hilbert_key,
    compute_hilbert_keys,
    compute_inner_products,
    write_blocks,
)
from tests.llm.corpus import add_conflicting_columns
from tests.support import make_df, collect_tuples

EMBEDDINGS_SCHEMA = "vec_id bigint, label int, embedding array<double>"


def expected_triples(rows, is_anchor):
    """Build reference triples by scoring every anchor against every row with exact Python integers."""
    rows = [
        (i, label, [math.floor(256 * x) for x in vector]) for i, label, vector in rows
    ]
    triples = []
    for anchor_id, anchor_label, anchor_vector in (
        row for row in rows if is_anchor(row[0])
    ):
        scored = [
            (sum(a * b for a, b in zip(anchor_vector, v)), i, label)
            for i, label, v in rows
        ]
        scored.sort(key=lambda row: (-row[0], row[1]))
        for pos_score, pos_id in [
            (s, i) for s, i, label in scored if label == anchor_label and i != anchor_id
        ][:5]:
            negatives = [(s, i) for s, i, label in scored if label != anchor_label]
            candidates = [
                (s, i)
                for s, i in negatives
                if 50 * pos_score <= 100 * s <= 95 * pos_score
            ]
            triples += [
                (anchor_id, pos_id, rank, i, pos_score, s)
                for rank, (s, i) in enumerate(candidates[:3], 1)
            ]
    return sorted(triples)


class CountingReader(BlockReader):
    reads = 0

    def read(self, block):
        self.reads += 1
        return super().read(block)


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 8), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = [key.tobytes() for key in compute_hilbert_keys(cells, bits)]
    path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert len(set(keys)) == len(cells)
    assert set(np.abs(np.diff(path, axis=0)).sum(axis=1)) == {1}


def test_inner_products_are_exact_beyond_double_precision():
    large = np.array([[2**30 + 1, 1]])
    assert compute_inner_products(large, large).tolist() == [[(2**30 + 1) ** 2 + 1]]


@pytest.mark.parametrize("step", [1 / 256, 0.5])
def test_mining_matches_brute_force(spark, many_tasks, monkeypatch, step):
    monkeypatch.setattr(hard_negatives, "_ANCHORS_PER_BATCH", 40)
    monkeypatch.setattr(hard_negatives, "_COMPONENTS_PER_FILE", 500)
    rng = np.random.default_rng(1)
    vectors = (rng.normal(0, 0.4, (600, 4)) / step).round() * step
    vectors[::3] = vectors[0]
    labels = np.where(rng.random(600) < 0.4, 0, rng.integers(1, 90, 600))
    rows = list(zip(range(-300, 300), labels.tolist(), vectors.tolist()))
    embeddings = make_df(spark, EMBEDDINGS_SCHEMA, rows)
    is_anchor = col("vec_id") % 5 == 0
    result = mine_hard_negatives(embeddings, is_anchor, MiningConfig(block_rows=16))
    assert collect_tuples(result) == expected_triples(
        rows, lambda vec_id: vec_id % 5 == 0
    )


def test_zone_maps_bound_all_scores_and_prune_most_blocks(spark):
    ship_library(spark)
    vectors = np.random.default_rng(2).integers(-200, 201, (4096, 3))
    rows = [(i, i % 7, vector) for i, vector in enumerate(vectors.tolist())]
    vectors_df = make_df(
        spark, "vec_id bigint, label bigint, vector array<bigint>", rows
    )
    keyed_df = vectors_df.withColumn("curve", encode_hilbert_key("vector", 200))
    files = write_blocks(keyed_df, ["curve"], block_rows=32, blocks_per_file=128)
    query = np.array([[150, -90, 30]])
    score_range = {"floors": [[15_000]], "ceilings": [[30_000]]}
    anchor = pa.table(
        {"vec_id": [-1], "label": [0], "vector": query.tolist(), **score_range}
    )
    with open_file(files.path(0)) as source:
        reader = CountingReader(source)
        result = search_blocks(anchor, reader, False, 3)
        assert reader.reads < 128 / 4
        for block, (low, high) in enumerate(np.vstack(reader.score_bounds(query)).T):
            scores = to_matrix(reader.read(block)["vector"]) @ query[0]
            assert low <= scores.min() and scores.max() <= high
    eligible_scores = [
        s for i, s in enumerate((vectors @ query[0]).tolist()) if i % 7 and s <= 30_000
    ]
    assert result["score"].to_pylist() == sorted(eligible_scores, reverse=True)[:3]


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (0, 1, [1.0, 0.0]),
        (1, 1, [1.0]),
        (2, 2, [0.5, 9.0]),
        (3, 1, []),
        (4, 2, [0.0, 1.0]),
    ]
    valid_rows += [
        (5, 1, [-1.0, 0.0]),
        (6, 2, [-0.75, 0.0]),
        (7, 2, [0.5] + [0.0] * 3_000),
    ]
    excluded_rows = [
        (None, 2, [0.7]),
        (8, None, [0.7]),
        (9, 2, None),
        (10, 2, [0.7, None]),
    ]
    excluded_rows += [
        (11, 2, [0.7, math.nan]),
        (12, 2, [0.7, -math.inf]),
        valid_rows[2],
        (4, 3, [0.9]),
    ]
    embeddings = make_df(spark, EMBEDDINGS_SCHEMA, valid_rows + excluded_rows)
    embeddings = add_conflicting_columns(
        embeddings, "vector", "curve", "is_anchor", "score", "rank", "block"
    )
    assert collect_tuples(
        mine_hard_negatives(embeddings, col("vec_id").isin(0, 8, 9))
    ) == [
        (0, 1, 1, 2, 65_536, 32_768),
        (0, 1, 2, 7, 65_536, 32_768),
        (0, 3, 1, 4, 0, 0),
    ]


def test_empty_input_returns_no_rows_and_oversized_values_raise(spark):
    assert (
        mine_hard_negatives(make_df(spark, EMBEDDINGS_SCHEMA, []), lit(True)).count()
        == 0
    )
    with pytest.raises(ValueError, match="too large"):
        mine_hard_negatives(
            make_df(spark, EMBEDDINGS_SCHEMA, [(0, 0, [1e30])]), lit(True)
        )
