"""Group near-duplicate embeddings into connected components.

Cross-polytope LSH generates candidate pairs, which are verified by exact cosine similarity. Each
vector has one primary bucket per table and also probes the next most likely buckets. Only bucket
ids are shuffled at first; vectors are joined in only for buckets with collisions. A pair that
collides in several buckets is counted only in the first, so tasks can return link counts and
spanning links instead of every pair.

Each label has its own tables, tuned to its size and vector distribution (see ``hash_tuning``).
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    expr,
    first,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from rental_lake.llm.batches import Ragged
from rental_lake.llm.cross_polytope import l2_normalize_rows
from rental_lake.llm.hash_tuning import HashTuning
from rental_lake.llm.linking import assign_tiles, map_tiles, assign_component_ids
from rental_lake.llm.runtime import (
    ship_library,
    unique_column_name,
    materialize_result,
    with_struct_fields,
)
from rental_lake.sources.scratch import materialize

_MIN_DIMENSIONS = 64


def group_similar_embeddings(
    vectors: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.999,
    probes: int = 4,
    tile_side: int = 512,
    seed: int = 0,
    sample_per_label: int = 256,
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to ``vectors`` (vec_id, embedding, label).

    Two rows are linked if they have the same label and dimension and their cosine similarity, in
    double precision, is at least ``threshold``. A pair exactly at the threshold is found with
    probability ``recall``, more similar pairs with higher probability, and exact duplicates always.
    ``component_id`` is the smallest id in the connected component, and the row with that id is
    ``kept``. Each label's tables are tuned on about ``sample_per_label`` of its vectors. All
    vectors are then hashed, and recall does not depend on the sample.

    Rows are never linked if the label is null or the vector is null, empty, zero or has non-finite
    values. Duplicate rows are linked to each other and get identical results. A row with a null id
    is kept only if all ids in its component are null. Empty input returns no rows.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and 1 <= probes <= _MIN_DIMENSIONS):
        raise ValueError(
            "The threshold, the recall or the number of probes is out of range."
        )
    ship_library(vectors.sparkSession)
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_valid = (
        col("label").isNotNull()
        & forall(vector, lambda x: F.abs(x) < float("inf"))
        & exists(vector, lambda x: x != 0)
    )
    digest = when(is_valid, array(*(xxhash64(lit(i), "label", vector) for i in (0, 1))))
    valid_vectors = vectors.where(is_valid).select(
        "vec_id",
        digest.alias("digest"),
        xxhash64("label", size(vector)).alias("scope"),
        vector.alias("vector"),
    )

    def build_components() -> DataFrame:
        unique_vectors = materialize(
            valid_vectors.groupBy("digest", "scope")
            .agg(
                count("*").alias("copies"),
                F.min("vec_id").alias("first_id"),
                first("vector").alias("vector"),
            )
            .withColumn("node", monotonically_increasing_id())
        )
        tunings = {
            dimensions: HashTuning(dimensions, threshold, recall, probes, seed)
            for dimensions in _collect_padded_dimensions(unique_vectors)
        }
        scope_params = materialize(
            _fit_scopes(unique_vectors, tunings, sample_per_label)
        )
        hashed = materialize(
            unique_vectors.join(scope_params, "scope").select(
                "node", "scope", _compute_lsh_buckets(tunings).alias("buckets")
            )
        )
        links = materialize(
            _find_verified_links(unique_vectors, hashed, threshold, probes, tile_side)
        )
        components = assign_component_ids(
            unique_vectors.select("node", "digest", "first_id", "copies"),
            links.select("node", "root"),
        )
        link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
        n_links = (col("copies") - 1 + zeroifnull("links")).alias("n_links")
        return components.join(link_counts, "node", "left").select(
            "digest", struct(n_links, "component_id").alias("linked")
        )

    join_key = unique_column_name(vectors, "digest")
    link_col = unique_column_name(vectors, "linked")
    links_by_digest = materialize_result(vectors.sparkSession, build_components).toDF(
        join_key, link_col
    )
    component_id = coalesce(col(link_col)["component_id"], "vec_id")
    result = struct(
        zeroifnull(col(link_col)["n_links"]).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )
    joined = vectors.withColumn(join_key, digest).join(
        links_by_digest, join_key, "left"
    )
    return with_struct_fields(joined, result).drop(join_key, link_col)


def _padded_length(length: int) -> int:
    return 1 << (max(length, _MIN_DIMENSIONS) - 1).bit_length()


def _collect_padded_dimensions(unique_vectors: DataFrame) -> set[int]:
    """Collect the small set of distinct vector dimensions after padding to a power of two."""
    bit_lengths = unique_vectors.select(F.length(F.bin(size("vector") - 1))).distinct()
    return {_padded_length(1 << bits) for (bits,) in bit_lengths.collect()}


def _fit_scopes(
    unique_vectors: DataFrame, tunings: dict[int, HashTuning], sample_size: int
) -> DataFrame:
    """Fit the LSH ``centre`` and ``depth`` for each scope with more than one vector."""
    sample_hash = xxhash64("digest")
    scope_stats = unique_vectors.groupBy("scope").agg(
        count("*").alias("vectors"), F.min(sample_hash).alias("least")
    )
    sample = unique_vectors.join(
        materialize(scope_stats.where("vectors > 1")), "scope"
    ).where(
        (pmod(sample_hash, col("vectors")) < sample_size)
        | (sample_hash == col("least"))
    )

    def fit_scope(batch: pa.RecordBatch) -> Iterable[tuple[int, bytes, int]]:
        unit_vectors = l2_normalize_rows(_to_matrix(batch["vector"]))[
            np.argsort(batch["draw"].to_numpy())
        ]
        centre, depth = tunings[_padded_length(unit_vectors.shape[1])].fit(
            unit_vectors, batch["vectors"][0].as_py()
        )
        return [(batch["tile"][0].as_py(), centre.tobytes(), depth)]

    tiles = sample.select(
        col("scope").alias("tile"), sample_hash.alias("draw"), "vector", "vectors"
    )
    return map_tiles(tiles, fit_scope, "scope bigint, centre binary, depth int")


def _compute_lsh_buckets(tunings: dict[int, HashTuning]) -> Column:
    """Return a column with each vector's bucket ids, flattened in table order."""

    @arrow_udf("array<bigint>")
    def hash_vectors(
        vectors: pa.Array, centres: pa.Array, depths: pa.Array
    ) -> pa.Array:
        sizes = vectors.value_lengths().to_numpy()
        depths = depths.to_numpy()
        buckets_by_row = [None] * len(vectors)
        for length, depth in set(zip(sizes.tolist(), depths.tolist())):
            rows = np.flatnonzero((sizes == length) & (depths == depth))
            unit_vectors = l2_normalize_rows(_to_matrix(vectors.take(rows)))
            row_centres = Ragged.from_binary(
                centres.take(rows), np.float32
            ).values.reshape(unit_vectors.shape)
            for row, buckets in zip(
                rows,
                tunings[_padded_length(length)].buckets(
                    unit_vectors, row_centres, depth
                ),
            ):
                buckets_by_row[row] = buckets.ravel()
        return pa.array(buckets_by_row, pa.list_(pa.int64()))

    return hash_vectors("vector", "centre", "depth")


def _find_verified_links(
    unique_vectors: DataFrame,
    hashed: DataFrame,
    threshold: float,
    probes: int,
    tile_side: int,
) -> DataFrame:
    """Return the link count (``links``) and component ``root`` of each linked node, per tile."""
    probe_rows = hashed.select(
        "node", "scope", posexplode("buckets").alias("probe", "bucket")
    )
    table_idx = expr(f"probe div {probes}")
    tiles = assign_tiles(
        probe_rows.select(
            "node",
            table_idx.alias("table"),
            xxhash64("scope", table_idx, "bucket").alias("group"),
            (col("probe") % probes == 0).alias("seeks"),
            lit(1 / tile_side).alias("load"),
        )
    )
    bucket_prefix = F.slice("buckets", 1, ((col("table") + 1) * probes).cast("int"))
    tile_vectors = tiles.join(
        unique_vectors.select("node", "copies", "vector"), "node"
    ).join(hashed.select("node", "buckets"), "node")
    return map_tiles(
        tile_vectors.withColumn("buckets", bucket_prefix),
        lambda tile: _verify(tile, threshold, probes),
        "node bigint, links bigint, root bigint",
    )


def _verify(
    tile: pa.RecordBatch, threshold: float, probes: int
) -> Iterable[tuple[int, int, int]]:
    unit_vectors = l2_normalize_rows(_to_matrix(tile["vector"]))
    primary_rows, probe_rows = (
        np.flatnonzero(tile[flag]) for flag in ("is_seeker", "is_target")
    )
    a, b = np.nonzero(
        unit_vectors[primary_rows] @ unit_vectors[probe_rows].T >= threshold
    )
    a, b = primary_rows[a], probe_rows[b]
    if (a == b).all():
        return ()

    nodes = tile["node"].to_numpy()
    *prior_tables, current_table = (
        _to_matrix(tile["buckets"]).reshape(len(tile), -1, probes).swapaxes(0, 1)
    )
    for table in prior_tables:
        is_new = ~(_probes_hit_bucket(table, a, b) | _probes_hit_bucket(table, b, a))
        a, b = a[is_new], b[is_new]
    # If both probe each other's primary bucket, count the pair only in the lower node's bucket.
    should_count = (nodes[a] < nodes[b]) | ~_probes_hit_bucket(current_table, a, b)
    a, b = a[should_count], b[should_count]

    copies = tile["copies"].to_numpy()
    link_counts = np.bincount(a, copies[b], len(tile)) + np.bincount(
        b, copies[a], len(tile)
    )
    result = np.column_stack(
        [
            nodes,
            link_counts.astype(np.int64),
            nodes[_find_component_roots(len(tile), a, b)],
        ]
    )
    return map(tuple, result[link_counts > 0].tolist())


def _to_matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _probes_hit_bucket(
    table: np.ndarray, probe_rows: np.ndarray, primary_rows: np.ndarray
) -> np.ndarray:
    return (table[probe_rows] == table[primary_rows, :1]).any(axis=1)


def _find_component_roots(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's connected component, given edges (a[i], b[i])."""
    roots = np.arange(num_nodes)
    while (roots[a] != roots[b]).any():
        np.minimum.at(roots, a, roots[b])
        np.minimum.at(roots, b, roots[a])
        roots = roots[roots]
    return roots
