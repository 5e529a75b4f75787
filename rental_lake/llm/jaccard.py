"""Group near-duplicate texts with an exact Jaccard similarity join on word shingles.

Every link between distinct texts is found by a T-occurrence search (``divide_skip``). The earlier
steps only decide which texts are indexed together, and introduce no false negatives:

1. Remove exact duplicates and compute the document frequency of every shingle.
2. Apply prefix filtering: with shingles ordered rarest first, two similar texts must share one in
   their prefixes. Each prefix shingle uses its most typical text as an anchor, and texts with the
   same anchor form a neighbourhood. Texts with too many unique shingles are pruned.
3. Search for each text in the neighbourhood of its best anchor. This connects a group of
   near-duplicates of any size in linear time.
4. Search for texts not yet connected to an anchor in its whole neighbourhood. Only their
   ``parity_sketches`` are shuffled at first; shingles are joined in for texts that pass the sketch
   filter. This saves work on templated texts, which are alike but rarely meet the threshold.
5. Search large neighbourhoods in waves of increasing size. Once a text is connected to the
   anchor, it is no longer used as a query in later waves.

Texts that are known to be connected are never compared. The result therefore identifies the groups
exactly, but does not count their links, which grow quadratically with group size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    col,
    concat_ws,
    conv,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from rental_lake.llm.batches import (
    Ragged,
    group_consecutive_batches,
    find_run_boundaries,
    count_unique_values,
)
from rental_lake.llm.divide_skip import InvertedIndex
from rental_lake.llm.linking import assign_tiles, map_tiles, assign_component_ids
from rental_lake.llm.parity_sketches import ParitySketches, compute_parity_sketch
from rental_lake.llm.runtime import (
    ship_library,
    unique_column_name,
    materialize_result,
    with_struct_fields,
)
from rental_lake.llm.shingles import compute_shingle_sets
from rental_lake.operators.graphs import connected_components
from rental_lake.operators.ranking import first_per_key
from rental_lake.sources.scratch import materialize

_COUNTS_SCHEMA = "bucket bigint, block bigint, keys binary, counts binary"
_PROFILES_SCHEMA = (
    "node bigint, size bigint, rarity bigint, shared binary, prefix array<bigint>, "
    "n_shared bigint, sketch binary"
)
_PROFILES_ARROW_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "size": pa.int64(),
        "rarity": pa.int64(),
        "shared": pa.binary(),
        "prefix": pa.list_(pa.int64()),
        "n_shared": pa.int64(),
        "sketch": pa.binary(),
    }
)
_SCREENED_SCHEMA = "tile bigint, part int, node bigint, component bigint, is_seeker boolean, is_target boolean"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the Jaccard similarity join.

    Two texts are linked if their sets of ``words``-word shingles have a Jaccard index of at least
    ``threshold``.

    The other settings only affect performance: texts are shingled in blocks of about
    ``block_bytes``, and each index holds about ``tile_texts`` texts or ``tile_shingles`` shingles.
    Sketches are compared in tiles that are ``screen_tiles`` times as large per side.
    """

    words: int = 5
    threshold: float = 0.8
    block_bytes: int = 4 << 20
    tile_texts: int = 256
    tile_shingles: int = 1 << 19
    screen_tiles: int = 16

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must lie in (0, 1]."
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id`` to ``docs`` (doc_id, text).

    ``component_id`` is the minimum id in the document's connected component, and is null only if
    all ids in the component are null. A text shorter than the shingle size counts as one shingle.
    Null or blank text has no shingles and matches nothing. Duplicate rows get identical results,
    and rows that share only their id are separate documents. Empty input returns no rows.
    """
    join_key = unique_column_name(docs, "digest")
    result_col = unique_column_name(docs, "found")
    groups = _compute_duplicate_groups(docs, similarity).select(
        "digest", struct("n_shingles", "component_id")
    )
    joined = docs.withColumn(join_key, _exact_duplicate_digest()).join(
        groups.toDF(join_key, result_col), join_key, "left"
    )
    return with_struct_fields(joined, col(result_col)).drop(join_key, result_col)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per ``group_near_duplicates`` group, with its columns unchanged.

    The row with the lowest id is kept, nulls last. Ties are broken by a hash of the text, and then
    by the other columns.
    """
    join_key = unique_column_name(docs, "digest")
    representatives = (
        _compute_duplicate_groups(docs, similarity)
        .where("leads")
        .select(col("digest").alias(join_key))
    )
    sort_order = [
        asc_nulls_last("doc_id"),
        struct("*").dropFields("text").cast("string"),
    ]
    distinct_docs = first_per_key(
        docs.withColumn(join_key, _exact_duplicate_digest()), [join_key], sort_order
    )
    return distinct_docs.join(representatives, join_key, "left_semi").drop(join_key)


def _exact_duplicate_digest() -> Column:
    """Return the key for exact deduplication.

    Null and blank texts are not duplicates of each other, so they are keyed by id.
    """
    text = col("text").cast("string")
    id_key = concat_ws("", lit("00"), F.hex(col("doc_id").cast("string")))
    return unhex(
        when(text.rlike(r"[^\x20\x09-\x0D]"), sha2(text, 256)).otherwise(id_key)
    )


def _compute_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    ship_library(docs.sparkSession)

    def build_groups() -> DataFrame:
        hashed_docs = docs.select(
            _exact_duplicate_digest().alias("digest"),
            "doc_id",
            col("text").cast("string"),
        )
        texts = materialize(
            first_per_key(
                hashed_docs, ["digest"], [asc_nulls_last("doc_id")]
            ).withColumns(
                {"node": monotonically_increasing_id(), "bytes": octet_length("text")}
            )
        )
        profiles = materialize(_build_profiles(texts, similarity))
        nodes = texts.select("node", "digest", col("doc_id").alias("first_id")).join(
            profiles.select("node", col("size").alias("n_shingles")), "node"
        )
        links = _find_links(profiles.where(col("rarity").isNotNull()), similarity)
        return assign_component_ids(nodes, links)

    return materialize_result(docs.sparkSession, build_groups)


def _build_profiles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each text's shingle count (``size``), plus search fields for match candidates."""
    n_texts, n_bytes = texts.agg(count("*"), zeroifnull(F.sum("bytes")) + 1).first()
    texts_per_block = max(1, min(n_texts, similarity.block_bytes * n_texts // n_bytes))
    n_buckets = -(-n_bytes // similarity.block_bytes)
    blocks = texts.select(
        "node", "text", expr(f"node div {texts_per_block}").alias("block")
    )
    shared_counts = materialize(_count_shared_keys(blocks, similarity.words, n_buckets))

    def profile_block(block: pa.Table, counts: pa.Table) -> pa.Table:
        shingle_sets = compute_shingle_sets(
            block["text"].combine_chunks(), similarity.words
        )
        low_bits = Ragged.from_binary(counts["keys"], np.uint32)
        keys = (
            np.repeat(counts["bucket"].to_numpy() << 32, low_bits.sizes)
            | low_bits.values
        )
        keys, first_indices = np.unique(keys, return_index=True)
        # Missing keys occur only in this text. They map to index -1, the appended count of 1.
        totals = np.append(
            Ragged.from_binary(counts["counts"], np.float32).values[first_indices], 1
        )
        key_indices = pd.Index(keys).get_indexer(
            _to_count_keys(shingle_sets.values, n_buckets)
        )
        frequencies = Ragged(totals[key_indices], shingle_sets.offsets).rows()
        ratio = similarity.ratio
        profiles = [
            _build_profile(*pair, ratio)
            for pair in zip(shingle_sets.rows(), frequencies)
        ]
        return pa.table([block["node"], *zip(*profiles)], schema=_PROFILES_ARROW_SCHEMA)

    return (
        blocks.groupBy("block")
        .cogroup(shared_counts.groupBy("block"))
        .applyInArrow(profile_block, _PROFILES_SCHEMA)
    )


def _to_count_keys(shingles: np.ndarray, n_buckets: int) -> np.ndarray:
    """Key each shingle by bucket and its low 32 bits, halving the bytes shuffled for counting.

    Colliding shingles are counted together. This can add candidates, but never drops one.
    """
    bucket = ((shingles >> 32) * np.uint64(n_buckets)) >> 32
    return ((bucket << 32) | (shingles & np.uint64(0xFFFFFFFF))).view(np.int64)


def _count_shared_keys(blocks: DataFrame, words: int, n_buckets: int) -> DataFrame:
    """Return each block's keys that occur more than once in the corpus, with their total counts.

    Counts are pre-aggregated, so even the most frequent shingle shuffles only one entry per block.
    """

    def count_block_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, block_batches in group_consecutive_batches(batches, "block"):
            shingle_sets = compute_shingle_sets(
                pa.concat_batches(list(block_batches))["text"], words
            )
            keys, counts = count_unique_values(
                _to_count_keys(shingle_sets.values, n_buckets)
            )
            bounds = find_run_boundaries(keys >> 32)
            yield pa.record_batch(
                {
                    "bucket": keys[bounds[:-1]] >> 32,
                    "block": np.full(len(bounds) - 1, block),
                    "keys": Ragged(keys.astype(np.uint32), bounds).to_binary(),
                    "counts": Ragged(counts.astype(np.float32), bounds).to_binary(),
                }
            )

    def sum_bucket_counts(partial_counts: pa.Table) -> pa.Table:
        keys = Ragged.from_binary(partial_counts["keys"], np.uint32)
        codes, _ = pd.factorize(keys.values)
        counts = Ragged.from_binary(partial_counts["counts"], np.float32).values
        totals = np.bincount(codes, counts).astype(np.float32)[codes]
        shared_keys = keys.where(totals > 1)
        return (
            partial_counts.select(["bucket", "block"])
            .append_column("keys", shared_keys.to_binary())
            .append_column(
                "counts", Ragged(totals[totals > 1], shared_keys.offsets).to_binary()
            )
            .filter(shared_keys.sizes > 0)
        )

    partial_counts = blocks.select("block", "text").mapInArrow(
        count_block_keys, _COUNTS_SCHEMA
    )
    return partial_counts.groupBy("bucket").applyInArrow(
        sum_bucket_counts, _COUNTS_SCHEMA
    )


def _build_profile(
    shingles: np.ndarray, frequencies: np.ndarray, ratio: tuple[int, int]
) -> tuple:
    """Return a shingle set's size, rarity, shared shingles, prefix, shared count and sketch.

    Any match must contain a prefix shingle. If no match is possible, only the size is populated.
    """
    numerator, denominator = ratio
    min_overlap = -(-numerator * len(shingles) // denominator)
    is_shared = frequencies > 1
    shared = shingles[is_shared]
    if len(shared) < max(min_overlap, 1):
        return len(shingles), None, None, None, None, None
    rarest_first = shared[np.argsort(frequencies[is_shared], kind="stable")]
    prefix = rarest_first[: len(shared) - min_overlap + 1]
    # The low bits only break ties, so that all shingles of a group select the same anchor.
    rarity = (int(np.mean(1 / frequencies) * 2**30) << 32) | (int(shingles.sum()) >> 32)
    sketch = compute_parity_sketch(shared).tobytes()
    return (
        len(shingles),
        rarity,
        shared.tobytes(),
        prefix.view(np.int64),
        len(shared),
        sketch,
    )


def _build_neighbourhoods(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return (anchor, anchor_rarity, node) rows such that any two similar texts share an anchor."""
    numerator, denominator = similarity.ratio
    # Positional filter: two texts can only overlap from their first common shingle onwards.
    # This gives an upper bound (``reach``) on the size of a matching text.
    remaining_expr = "(n_shared - place)"
    postings = candidates.select(
        "*", posexplode("prefix").alias("place", "shingle")
    ).selectExpr(
        "shingle",
        "node",
        "size",
        "rarity",
        f"{remaining_expr} * {numerator + denominator} div {numerator} - size reach",
    )
    shingle_stats = materialize(
        postings.groupBy("shingle")
        .agg(
            count("*").alias("texts"),
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
            min_by("node", "rarity").alias("anchor"),
            F.min("rarity").alias("anchor_rarity"),
        )
        .where("texts > 1 AND least_size <= most_reach")
    )
    return (
        postings.join(shingle_stats, "shingle")
        .where("reach >= least_size AND size <= most_reach")
        .select("anchor", "anchor_rarity", "node")
        .distinct()
    )


def _find_links(candidates: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return node pairs with the same connected components as the full similarity graph."""
    neighbours = materialize(_build_neighbourhoods(candidates, similarity))
    tile_fraction = greatest(
        col("size") / similarity.tile_shingles, lit(1 / similarity.tile_texts)
    )
    loads = candidates.select("node", least(tile_fraction, lit(1.0)).alias("load"))

    def search_tiles(tiles: DataFrame) -> DataFrame:
        tile_profiles = tiles.join(candidates.drop("prefix"), "node")
        ratio = similarity.ratio
        return map_tiles(
            tile_profiles, lambda tile: _search_tile(tile, ratio), "a bigint, b bigint"
        )

    best_anchors = neighbours.groupBy("node").agg(
        min_by("anchor", "anchor_rarity").alias("group")
    )
    with_anchors = best_anchors.select(
        "group", explode(array("node", "group")).alias("node")
    )
    members = (
        with_anchors.distinct()
        .join(loads, "node")
        .selectExpr("*", "node = group AS seeks")
    )
    # Replicate the anchor to every tile of its group. Within a tile, any pair may be compared.
    role_columns = {
        "is_seeker": lit(True),
        "is_target": lit(True),
        "component": col("node"),
    }
    initial_links = search_tiles(assign_tiles(members).withColumns(role_columns))
    components = materialize(connected_components(loads, "node", initial_links))

    members = materialize(
        _with_load_and_component(
            neighbours.selectExpr("anchor AS group", "node"), components
        )
    )
    waves = materialize(_assign_waves(members, similarity))
    links = search_tiles(_screened(waves, 0, candidates, similarity))
    large_group_members = waves.where("is_large").select("group", "node", "wave")
    for wave in range(1, waves.agg(zeroifnull(F.max("wave"))).first()[0] + 1):
        accumulated_links = components.select("node", "component").union(links)
        components = materialize(connected_components(loads, "node", accumulated_links))
        members = materialize(_with_load_and_component(large_group_members, components))
        links = search_tiles(_screened(members, wave, candidates, similarity))
    return components.select("node", "component").union(links)


def _with_load_and_component(members: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``load``, ``component`` and ``seeks`` (true if not yet connected to the anchor)."""
    anchors = components.selectExpr("node AS group", "component AS anchored")
    joined = members.join(components, "node").join(anchors, "group")
    return joined.withColumn("seeks", col("component") != col("anchored")).drop(
        "anchored"
    )


def _assign_waves(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Add the ``wave`` in which each member is a target. Each wave quadruples the total covered."""
    n_splits = ceil(F.sum("load") / similarity.screen_tiles).alias("sides")
    large_groups = materialize(
        members.where("seeks").groupBy("group").agg(n_splits).where("sides > 1")
    )
    split_id = pmod(xxhash64("group", "node"), col("sides"))
    wave = when(col("seeks") & (split_id > 0), length(conv(split_id, 10, 4))).otherwise(
        0
    )
    return members.join(large_groups, "group", "left").select(
        *members.columns, wave.alias("wave"), isnotnull("sides").alias("is_large")
    )


def _screened(
    members: DataFrame, wave: int, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build tiles that pair each query with all targets in ``wave`` that pass the sketch filter."""
    screening_columns = {
        "sought": col("wave") == wave,
        "is_apart": col("seeks"),
        "share": col("load"),
        "load": col("load") / similarity.screen_tiles,
    }
    sketches = candidates.select("node", "size", "n_shared", "sketch")
    sketch_tiles = assign_tiles(members.withColumns(screening_columns)).join(
        sketches, "node"
    )
    ratio = similarity.ratio
    tiles = map_tiles(
        sketch_tiles,
        lambda sketch_tile: _screen_tile(sketch_tile, ratio),
        _SCREENED_SCHEMA,
    )
    return tiles.withColumn("tile", xxhash64("tile", "part")).drop("part")


class _TileTargets:
    """Size and sketch filters for a tile's targets, whose row indices are stored in ``at``."""

    def __init__(self, tile: pa.RecordBatch, ratio: tuple[int, int]):
        self.at = np.flatnonzero(tile["is_target"])
        self._ratio = ratio
        self._sizes = tile["size"].to_numpy()
        self._n_shared = tile["n_shared"].to_numpy()
        sketches = Ragged.from_binary(tile["sketch"], np.uint64)
        self._sketch_of, self._sketches = sketches.rows(), ParitySketches(
            sketches, self.at
        )

    def needed(self, query: int, is_eligible: np.ndarray) -> np.ndarray:
        """Return the overlap required to match each target, or 0 if it is ineligible or pruned."""
        if not is_eligible.any():
            return np.zeros(len(is_eligible), np.int64)
        numerator, denominator = self._ratio
        min_overlaps = -(
            -numerator
            * (self._sizes[query] + self._sizes[self.at])
            // (numerator + denominator)
        )
        n_query = self._n_shared[query]
        n_target = self._n_shared[self.at]
        min_differences = self._sketches.least_differences(self._sketch_of[query])
        can_match = 2 * min_overlaps <= n_query + n_target - np.maximum(
            min_differences, np.abs(n_query - n_target)
        )
        return min_overlaps * (is_eligible & can_match)


def _screen_tile(
    sketch_tile: pa.RecordBatch, ratio: tuple[int, int]
) -> Iterator[tuple]:
    """Split a sketch tile into smaller search tiles, dropping texts with no candidate match."""
    sketch_tile = sketch_tile.take(
        np.lexsort((sketch_tile["node"].to_numpy(), sketch_tile["wave"].to_numpy()))
    )
    tile_id = sketch_tile["tile"][0].as_py()
    loads = sketch_tile["share"].to_numpy()
    nodes = sketch_tile["node"].to_pylist()
    components = sketch_tile["component"].to_pylist()
    subtiles = (
        (set(queries), set(chunk.tolist()))
        for queries, target_rows in _iter_candidate_batches(sketch_tile, ratio)
        for chunk in np.split(
            target_rows,
            find_run_boundaries(np.ceil(np.cumsum(loads[target_rows])))[1:-1],
        )
    )
    for subtile_id, (queries, targets) in enumerate(subtiles):
        for row in queries | targets:
            yield tile_id, subtile_id, nodes[row], components[
                row
            ], row in queries, row in targets


def _iter_candidate_batches(
    sketch_tile: pa.RecordBatch, ratio: tuple[int, int]
) -> Iterator[tuple[list[int], np.ndarray]]:
    """Yield batches of query rows sized for one search tile, with their candidate target rows."""
    targets = _TileTargets(sketch_tile, ratio)
    loads = sketch_tile["share"].to_numpy()
    components = sketch_tile["component"].to_numpy()
    target_components = components[targets.at]
    in_anchor_component = ~np.array(sketch_tile["is_apart"])[targets.at]
    queries = []
    is_candidate = np.zeros(len(targets.at), bool)
    for query in np.flatnonzero(sketch_tile["is_seeker"]).tolist():
        # If both texts are queries, only the later one in (wave, node) order runs the search.
        is_eligible = (target_components != components[query]) & (
            in_anchor_component | (targets.at < query)
        )
        if (can_match := targets.needed(query, is_eligible) > 0).any():
            queries.append(query)
            is_candidate |= can_match
            if loads[queries].sum() >= 1:
                yield queries, targets.at[is_candidate]
                queries = []
                is_candidate = np.zeros_like(is_candidate)
    if queries:
        yield queries, targets.at[is_candidate]


def _search_tile(
    tile: pa.RecordBatch, ratio: tuple[int, int]
) -> Iterator[tuple[int, int]]:
    """Yield matching (query, target) node pairs, skipping pairs that are already connected."""
    tile = tile.take(np.lexsort((tile["node"].to_numpy(), tile["rarity"].to_numpy())))
    nodes = tile["node"].to_pylist()
    targets = _TileTargets(tile, ratio)
    components = np.array(tile["component"])
    is_query = np.array(tile["is_seeker"])
    shared = Ragged.from_binary(tile["shared"], np.uint64).rows()
    index = None

    for query in np.flatnonzero(is_query):
        # If both texts are queries, only the earlier one runs the search.
        should_compare = (
            (targets.at > query) | ~is_query[targets.at] | (query not in targets.at)
        )
        is_disconnected = components[targets.at] != components[query]
        min_overlaps = targets.needed(query, is_disconnected & should_compare)
        if not min_overlaps.any():
            continue
        index = index or InvertedIndex(
            Ragged.from_rows([shared[row] for row in targets.at])
        )
        for match in index.search(shared[query], min_overlaps):
            yield nodes[query], nodes[targets.at[match]]
            components[components == components[targets.at[match]]] = components[query]
            min_overlaps[components[targets.at] == components[query]] = 0
