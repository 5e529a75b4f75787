"""Mine (anchor, positive, hard negative) triplets for training retrieval models.

A useful negative scores within a window below its positive. Above the window it is probably a
mislabelled positive, and below it is too easy to learn from. The search is exact. Each task takes
one batch of anchors and one ``vector_blocks`` file, and reads only the blocks whose score bounds
overlap a window. A window's lower bound tightens once it has enough matches.

No vector is broadcast, collected, or shuffled once per anchor. Zone maps prune most blocks when
vectors are clustered, but none when they are spread uniformly over many dimensions. In that case
the cost is that of a brute-force product of the anchors with all rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_repeat,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    floor,
    forall,
    lit,
    size,
    sort_array,
    struct,
    transform,
)

from rental_lake.llm.runtime import open_file, ship_library, materialize_result
from rental_lake.llm.vector_blocks import (
    BlockFiles,
    BlockReader,
    to_matrix,
    encode_hilbert_key,
    compute_inner_products,
    write_blocks,
)
from rental_lake.operators.ranking import first_per_key, top_n_per_key
from rental_lake.session import run_concurrently
from rental_lake.sources.scratch import materialize

_ANCHORS_PER_BATCH = 1024
_COMPONENTS_PER_FILE = 1 << 20
# All scores lie strictly between -_SCORE_LIMIT and _SCORE_LIMIT.
_SCORE_LIMIT = 1 << 62
_MISSING_SCORE = np.iinfo(np.int64).min
_MATCHES_SCHEMA = "anchor_id bigint, window bigint, vec_id bigint, score bigint"


@dataclass(frozen=True)
class MiningConfig:
    """Settings for the number of positives and negatives to mine and the negative score window.

    The window bounds are percentages of the positive's score. Each component x is quantized to
    floor(``scale`` * x), so scores are integers and ties are exact.
    """

    positives: int = 5
    negatives: int = 3
    min_percent: int = 50
    max_percent: int = 95
    scale: int = 256
    block_rows: int = 256

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives, self.scale, self.block_rows) < 1:
            raise ValueError(f"Counts and sizes must be positive: {self}")
        if not 0 <= self.min_percent <= self.max_percent <= 100:
            raise ValueError(f"The window must lie between 0 and 100 percent: {self}")


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return training triplets for the anchor rows of ``embeddings`` (vec_id, label, embedding).

    A row's score is its inner product with the anchor. Positives are the top-scoring other rows
    with the anchor's label. For each positive, negatives are the top-scoring rows with a different
    label inside its score window. ``rank`` starts at 1 and orders by descending score, with ties
    broken by the smaller id. A positive that scores below 0 has an empty window.

    Rows are dropped if the id, label, vector or any component is null or non-finite. Rows are
    deduplicated by id, keeping the first when ordered by label and vector. Shorter vectors,
    including empty ones, are zero-padded. Other columns are not read, and empty input returns no
    rows. Raises ``ValueError`` if vectors are so large that their scores might overflow 63 bits.
    """
    spark = embeddings.sparkSession
    ship_library(spark)

    def mine_triplets() -> DataFrame:
        rows, dimensions = _quantize_onto_curve(embeddings, is_anchor, config.scale)
        anchors = rows.where("is_anchor").drop("is_anchor")
        candidates = rows.drop("is_anchor")
        block_layout = config.block_rows, max(
            _COMPONENTS_PER_FILE // (dimensions * config.block_rows), 1
        )
        unbounded_window = {
            "floors": lit([-_SCORE_LIMIT]),
            "ceilings": lit([_SCORE_LIMIT]),
        }
        batches, blocks_by_label, blocks_by_curve = run_concurrently(
            spark,
            lambda: _batch_anchors(
                anchors.withColumns(unbounded_window), "label", "curve"
            ),
            lambda: write_blocks(candidates, ["label", "curve"], *block_layout),
            lambda: write_blocks(candidates, ["curve"], *block_layout),
        )
        positives = materialize(
            _find_top_matches(
                spark, batches, blocks_by_label, True, config.positives
            ).selectExpr(
                "anchor_id",
                "rank - 1 AS window",
                "vec_id AS positive_id",
                "score positive_score",
            )
        )
        batches = _batch_anchors(
            anchors.join(_compute_score_windows(positives, config), "vec_id"), "curve"
        )
        negatives = _find_top_matches(
            spark, batches, blocks_by_curve, False, config.negatives
        )
        return negatives.join(positives, ["anchor_id", "window"]).select(
            "anchor_id",
            "positive_id",
            "rank",
            col("vec_id").alias("negative_id"),
            "positive_score",
            col("score").alias("negative_score"),
        )

    return materialize_result(spark, mine_triplets)


def search_blocks(
    anchors: pa.Table, reader: BlockReader, same_label: bool, limit: int
) -> pa.RecordBatch:
    """Return one file's top ``limit`` rows per anchor and window (``floors`` to ``ceilings``)."""
    ids, labels = (anchors[name].to_numpy()[:, None] for name in ("vec_id", "label"))
    vectors, floors, ceilings = (
        to_matrix(anchors[c]) for c in ("vector", "floors", "ceilings")
    )
    lower, upper = reader.score_bounds(vectors)
    if same_label:
        label_mask = (reader.least_labels <= labels) & (
            labels <= reader.greatest_labels
        )
    else:
        label_mask = (reader.least_labels != labels) | (
            labels != reader.greatest_labels
        )

    top_scores = np.full((*floors.shape, limit), _MISSING_SCORE)
    top_ids = np.zeros_like(top_scores)
    for block in np.argsort(-upper.mean(axis=0)).tolist():
        min_scores = np.maximum(
            np.maximum(floors, top_scores[:, :, -1]), lower[:, [block]]
        )
        overlaps_window = min_scores <= np.minimum(ceilings, upper[:, [block]])
        active_anchors = np.flatnonzero(
            overlaps_window.any(axis=1) & label_mask[:, block]
        )
        if not len(active_anchors):
            continue
        rows = reader.read(block)
        row_ids = rows["vec_id"].to_numpy()
        row_labels = rows["label"].to_numpy()
        scores = compute_inner_products(
            vectors[active_anchors], to_matrix(rows["vector"])
        )
        is_eligible = ((labels[active_anchors] == row_labels) == same_label) & (
            ids[active_anchors] != row_ids
        )
        scores[~is_eligible] = _MISSING_SCORE
        for window in range(floors.shape[1]):
            idx = active_anchors, window
            masked_scores = np.where(
                scores <= ceilings[idx][:, None], scores, _MISSING_SCORE
            )
            top_scores[idx], top_ids[idx] = _merge_top_k(
                top_scores[idx], top_ids[idx], masked_scores, row_ids
            )

    match_idx = np.nonzero(top_scores >= floors[:, :, None])
    columns = [
        ids[match_idx[0], 0],
        match_idx[1],
        top_ids[match_idx],
        top_scores[match_idx],
    ]
    return pa.record_batch(columns, ["anchor_id", "window", "vec_id", "score"])


def _merge_top_k(
    top_scores: np.ndarray, top_ids: np.ndarray, scores: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge a block's ``scores`` into the running top k, modifying ``scores`` in place.

    ``ids`` must be ascending, so that taking the first maximum breaks ties by the smaller id.
    """
    rows = np.arange(len(scores))
    limit = top_scores.shape[1]
    for _ in range(limit):
        max_idx = scores.argmax(axis=1)
        top_scores = np.column_stack([top_scores, scores[rows, max_idx]])
        top_ids = np.column_stack([top_ids, ids[max_idx]])
        scores[rows, max_idx] = _MISSING_SCORE
    order = np.lexsort([top_ids, ~top_scores])[:, :limit]
    return np.take_along_axis(top_scores, order, 1), np.take_along_axis(
        top_ids, order, 1
    )


def _quantize_onto_curve(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> tuple[DataFrame, int]:
    """Deduplicate the valid rows, quantize and zero-pad their vectors, and add a Hilbert key.

    Returns the materialized rows and the padded vector dimension.
    """
    typed_rows = embeddings.select(
        col("vec_id").cast("bigint"),
        col("label").cast("bigint"),
        col("embedding").cast("array<double>").alias("vector"),
        coalesce(is_anchor, lit(False)).alias("is_anchor"),
    )
    valid_rows = typed_rows.dropna().where(
        forall("vector", lambda x: F.abs(x) < float("inf"))
    )
    max_abs = array_max(transform("vector", lambda x: F.abs(x)))
    dimensions, magnitude = valid_rows.agg(
        F.max(size("vector")), F.max(max_abs)
    ).first()
    dimensions = dimensions or 1
    quantized_bound = (magnitude or 0) * scale + 1
    if quantized_bound * quantized_bound * dimensions >= _SCORE_LIMIT:
        raise ValueError(
            f"Components of up to {magnitude} are too large for a scale of {scale}."
        )
    quantized = transform("vector", lambda x: floor(x * scale))
    padding = array_repeat(lit(0).cast("bigint"), dimensions - size("vector"))
    rows = (
        first_per_key(valid_rows, ["vec_id"], ["label", "vector", desc("is_anchor")])
        .withColumn("vector", concat(quantized, padding))
        .withColumn("curve", encode_hilbert_key("vector", int(quantized_bound)))
    )
    return materialize(rows), dimensions


def _batch_anchors(anchors: DataFrame, *order: str) -> BlockFiles:
    """Write anchors in sorted batches, since Hilbert curve neighbours read the same blocks."""
    return write_blocks(anchors, order, _ANCHORS_PER_BATCH, 1)


def _compute_score_windows(positives: DataFrame, config: MiningConfig) -> DataFrame:
    """Return the integer score bounds of each anchor's windows, padded with empty windows."""
    score = col("positive_score").cast("decimal(19, 0)")
    window = struct(
        "window",
        call_function("div", score * config.min_percent + 99, lit(100)).alias("floors"),
        call_function("div", score * config.max_percent, lit(100)).alias("ceilings"),
    )

    def pad_bounds(field: str, fill_value: int) -> Column:
        padding = array_repeat(lit(fill_value), config.positives - size("windows"))
        return concat(col("windows")[field], padding).alias(field)

    return (
        positives.where(score >= 0)
        .groupBy(col("anchor_id").alias("vec_id"))
        .agg(sort_array(collect_list(window)).alias("windows"))
        .select(
            "vec_id",
            pad_bounds("floors", _SCORE_LIMIT),
            pad_bounds("ceilings", -_SCORE_LIMIT),
        )
    )


def _find_top_matches(
    spark: SparkSession,
    batches: BlockFiles,
    candidates: BlockFiles,
    same_label: bool,
    limit: int,
) -> DataFrame:
    def search_partition(
        id_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for search_id in (
            i for id_batch in id_batches for i in id_batch["id"].to_pylist()
        ):
            batch_idx, file_idx = divmod(search_id, candidates.count)
            with open_file(batches.path(batch_idx)) as anchor_file, open_file(
                candidates.path(file_idx)
            ) as candidate_file:
                anchors = BlockReader(anchor_file).read(0)
                yield search_blocks(
                    anchors, BlockReader(candidate_file), same_label, limit
                )

    num_searches = batches.count * candidates.count
    num_partitions = max(
        min(num_searches, int(spark.conf.get("spark.sql.shuffle.partitions"))), 1
    )
    matches = spark.range(num_searches, numPartitions=num_partitions).mapInArrow(
        search_partition, _MATCHES_SCHEMA
    )
    return top_n_per_key(
        matches, ["anchor_id", "window"], [desc("score"), "vec_id"], limit, "rank"
    )
