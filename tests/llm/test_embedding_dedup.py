import numpy as np
import pytest

from rental_lake.llm import queries
from rental_lake.llm.cross_polytope import hadamard_transform_inplace, l2_normalize_rows
from rental_lake.llm.embedding_dedup import group_similar_embeddings
from rental_lake.llm.hash_tuning import HashTuning
from tests.llm.corpus import (
    find_connected_components,
    read_sample_table,
    add_conflicting_columns,
)
from tests.support import get_data_dir, make_df, collect_tuples

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"
RESULT_COLUMNS = "vec_id", "n_links", "component_id", "kept"


def brute_force_dedup(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    component_ids = find_connected_components(ids, ids[np.argwhere(adjacency)])
    return sorted(
        (i, n, component_ids[i], component_ids[i] == i)
        for i, n in zip(ids, adjacency.sum(axis=1))
    )


def generate_correlated_vectors(rng, count, mean_cosine, dimensions=64):
    """Generate unit vectors around a common direction, with pairwise cosine near `mean_cosine`."""
    noise = l2_normalize_rows(rng.standard_normal((count, dimensions)))
    return l2_normalize_rows(
        (mean_cosine / dimensions) ** 0.5 + (1 - mean_cosine) ** 0.5 * noise
    )


def generate_similar_vectors(rng, unit_vectors, cosine):
    noise = rng.standard_normal(unit_vectors.shape)
    noise = l2_normalize_rows(
        noise - unit_vectors * (unit_vectors * noise).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + (1 - cosine**2) ** 0.5 * noise


def count_comparisons(buckets):
    """Count comparisons between each vector and the other vectors in the buckets it probes."""
    keys = np.concatenate(
        [1009 * probes + np.arange(len(probes))[:, None] for probes in buckets]
    )
    indexed_keys = np.sort(keys[:, 0])
    return (
        np.searchsorted(indexed_keys, keys, "right")
        - np.searchsorted(indexed_keys, keys)
    ).sum() - len(indexed_keys)


def test_fast_transform_matches_hadamard_matrix():
    matrix, columns = np.array([[1.0]]), np.eye(8)
    for _ in range(3):
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    hadamard_transform_inplace(columns)
    assert (columns == matrix).all()


@pytest.mark.parametrize(
    ("dimensions", "vectors"), [(64, 5_000), (64, 10**9), (512, 10**6)]
)
def test_pairs_at_threshold_collide_and_unrelated_pairs_do_not(dimensions, vectors):
    tuning = HashTuning(dimensions, 0.93, 0.99, 4, seed=0)
    hash_params = tuning.fit(
        generate_correlated_vectors(np.random.default_rng(0), 256, 0, dimensions),
        vectors,
    )
    base, orthogonal = np.random.default_rng(5).exponential(size=(2, 300, dimensions))
    base[:, ::2] = orthogonal[:, 1::2] = 0
    base = l2_normalize_rows(base)
    orthogonal = l2_normalize_rows(orthogonal)
    similar = 0.93 * base + (1 - 0.93**2) ** 0.5 * orthogonal
    buckets = tuning.buckets(np.vstack([base, similar, orthogonal]), *hash_params)
    a, b, c = np.split(
        np.array([probes[: min(map(len, buckets))] for probes in buckets]), 3
    )
    assert ((a[..., :1] == b) | (b[..., :1] == a)).any(axis=(1, 2)).mean() > 0.96
    assert (a[..., :1] == c).any(axis=(1, 2)).mean() < 0.01


@pytest.mark.parametrize("lean_of_the_pairs", [0, 0.7, 0.99])
def test_recall_holds_for_in_and_out_of_distribution_pairs(lean_of_the_pairs):
    rng = np.random.default_rng(3)
    tuning = HashTuning(64, 0.93, 0.99, 4, seed=0)
    centre, depth = tuning.fit(generate_correlated_vectors(rng, 256, 0.7), 100_000)
    assert np.linalg.norm(centre) > 0.5
    base = generate_correlated_vectors(rng, 400, lean_of_the_pairs)
    buckets = (
        tuning.buckets(vectors, centre, depth)
        for vectors in (base, generate_similar_vectors(rng, base, 0.93))
    )
    collisions = [
        any(x[0] in y or y[0] in x for x, y in zip(a, b)) for a, b in zip(*buckets)
    ]
    assert np.mean(collisions) > 0.97


def test_comparisons_grow_subquadratically_for_correlated_vectors():
    tuning = HashTuning(64, 0.93, 0.999, 4, seed=0)
    unit_vectors = generate_correlated_vectors(np.random.default_rng(4), 20_000, 0.7)
    comparisons_5k, comparisons_20k = (
        count_comparisons(
            tuning.buckets(unit_vectors[:count], *tuning.fit(unit_vectors[:256], count))
        )
        for count in (5_000, 20_000)
    )
    assert (
        comparisons_20k < 3**2 * comparisons_5k
        and comparisons_20k < 0.2 * 20_000**2 / 2
    )


def test_matches_brute_force_for_labels_with_different_distributions(spark):
    rng = np.random.default_rng(6)
    groups = (
        generate_correlated_vectors(rng, 2500, 0.7),
        -generate_correlated_vectors(rng, 900, 0.8),
        generate_correlated_vectors(rng, 60, 0.97),
    )
    groups = [
        np.vstack([vectors, generate_similar_vectors(rng, vectors[:50], 0.931)])
        for vectors in groups
    ]
    labelled = [
        (vector, label)
        for label, vectors in enumerate(groups)
        for vector in vectors.tolist()
    ]
    rows = [(vec_id, *row) for vec_id, row in enumerate(labelled)]
    result = group_similar_embeddings(
        make_df(spark, VECTORS_SCHEMA, rows), recall=0.999999
    )
    assert collect_tuples(result, *RESULT_COLUMNS) == brute_force_dedup(rows)


def test_links_match_brute_force(spark, many_tasks):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((40, 48))
    dense_cluster = centres[0] + 0.2 * rng.standard_normal((90, 48))
    near_threshold = np.repeat(centres, 4, axis=0) + 0.27 * rng.standard_normal(
        (160, 48)
    )
    vectors = np.vstack(
        [
            dense_cluster,
            dense_cluster[:5],
            dense_cluster[:5],
            3 * dense_cluster[:2],
            near_threshold,
        ]
    )
    rows = [
        (1000 - i, vector.tolist(), int(i % 7 == 0)) for i, vector in enumerate(vectors)
    ]
    result = group_similar_embeddings(
        make_df(spark, VECTORS_SCHEMA, rows), recall=0.99999, tile_side=32
    )
    assert collect_tuples(result, *RESULT_COLUMNS) == brute_force_dedup(rows)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    rows += [(30, [1.0, 1.0], None), (31, [1.0, 1.0], None), (32, [1.0, 1.0, 0.0], 1)]
    rows += [(1, [1e300, 1e300], 1), (1, [1e300, 1e300], 1), (2, [1e-300, 1.1e-300], 1)]
    rows += [(None, [2.0, 2.0], 1), (3, [1.0] * 3000, 1), (4, [1.0] * 2999 + [0.0], 1)]
    conflicting_columns = "digest", "linked", "kept", "node", "vector"
    vectors = add_conflicting_columns(
        make_df(spark, VECTORS_SCHEMA, rows), *conflicting_columns
    )
    result = group_similar_embeddings(vectors)
    assert result.columns == [*vectors.columns, "n_links", "component_id"]
    assert collect_tuples(result.where("digest = 'theirs'"), *RESULT_COLUMNS) == [
        (None, 3, 1, False),
        *[(1, 3, 1, True)] * 2,
        (2, 3, 1, False),
        (3, 1, 3, True),
        (4, 1, 3, False),
        *((i, 0, i, True) for i in [*range(10, 22), 30, 31, 32]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert group_similar_embeddings(make_df(spark, VECTORS_SCHEMA, [])).count() == 0


def test_sample_data_matches_brute_force(spark):
    expected = brute_force_dedup(
        tuple(row.values()) for row in read_sample_table("embeddings", "sf0.1")
    )
    assert (
        collect_tuples(queries.embedding_groups(spark, get_data_dir("sf0.1")))
        == expected
    )
