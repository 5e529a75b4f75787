"""Graph traversal to any depth, in a number of iterations that is logarithmic in the depth."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from rental_lake.sources.scratch import materialize

# Limit the number of edges a task contracts at a time to bound its memory use.
_EDGES_PER_CHUNK = 1_000_000


def connected_components(nodes: DataFrame, node: str, edges: DataFrame) -> DataFrame:
    """Add ``component`` to ``nodes``: the smallest id in the node's connected component.

    ``edges`` has two columns of non-null ids; direction, duplicates and self-loops are ignored.

    This is the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). Edges point from the larger id to the smaller and are rewired until every
    component is a star. The small-star step is extended to all edges in a partition, and edges are
    partitioned by their larger endpoint, so the hub of a giant component does not cause skew.
    """
    endpoints = edges.columns
    links = edges.select(
        greatest(*endpoints).alias("child"), least(*endpoints).alias("parent")
    )
    links = materialize(
        _contract_local_components(
            links.where(col("child") != col("parent")).distinct()
        )
    )
    while not _is_star_forest(links):
        links_by_child = (
            _large_star(links).repartition("child").sortWithinPartitions("child")
        )
        links = materialize(_contract_local_components(links_by_child))
    labelled = nodes.join(links.withColumnRenamed("child", node), node, "left")
    return labelled.select(*nodes.columns, coalesce("parent", node).alias("component"))


def _large_star(links: DataFrame) -> DataFrame:
    """Point each edge at the smallest neighbour of its parent."""
    min_neighbours = links.groupBy(col("child").alias("parent")).agg(
        F.min("parent").alias("_next")
    )
    rewired = links.join(min_neighbours, "parent", "left")
    return rewired.select("child", coalesce("_next", "parent").alias("parent"))


def _contract_local_components(links: DataFrame) -> DataFrame:
    """Replace the edges in each partition with star graphs that connect the same nodes."""
    chunk_size = _EDGES_PER_CHUNK

    def contract_to_stars(chunk: pd.DataFrame) -> pd.DataFrame:
        codes, ids = pd.factorize(
            pd.concat([chunk["child"], chunk["parent"]]), sort=True
        )
        src, dst = np.split(codes, 2)
        root = np.arange(len(ids))
        while (root[src] != root[dst]).any():
            np.minimum.at(
                root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
            )
            while (root[root] != root).any():
                root = root[root]
        is_child = root != np.arange(len(ids))
        return pd.DataFrame({"child": ids[is_child], "parent": ids[root[is_child]]})

    def contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer: list[pd.DataFrame] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= chunk_size:
                # The last child may have more edges in the next batch, so keep its edge buffered.
                edges = contract_to_stars(pd.concat(buffer))
                is_last_child = edges["child"] == batch["child"].iat[-1]
                yield edges[~is_last_child]
                buffer = [edges[is_last_child]]
        if buffer:
            yield contract_to_stars(pd.concat(buffer))

    return links.mapInPandas(contract_partition, links.schema)


def _is_star_forest(links: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    roles = links.selectExpr("stack(2, child, 1, parent, 0) AS (node, is_child)")
    nodes = roles.groupBy("node").agg(
        F.max("is_child").alias("is_child"), count("*").alias("n")
    )
    return nodes.where((col("is_child") == 1) & (col("n") > 1)).isEmpty()


def traverse_chains(
    nodes: DataFrame, chain: str, node: str, successor: str, start: str
) -> DataFrame:
    """Return the nodes reachable via ``successor`` from the node with id ``start`` in each chain.

    Adds ``depth``, which counts steps from 0. A node id must be unique within its chain. Traversal
    stops at a successor that is null, unknown or already visited.

    Uses pointer jumping: each iteration doubles every node's jump distance, and with it the depth
    traversed so far.
    """
    state = nodes.select(
        chain,
        node,
        col(successor).alias("_jump"),
        when(col(node) == start, lit(0).cast("bigint")).alias("depth"),
    )
    stride = 1
    while True:
        reached = (
            state.where(col("depth").isNotNull() & col("_jump").isNotNull())
            .groupBy(chain, col("_jump").alias(node))
            .agg((F.min("depth") + stride).alias("_reached_at"))
        )
        next_jumps = state.select(
            chain, col(node).alias("_jump"), col("_jump").alias("_next")
        )
        state = materialize(
            # Nodes without a jump target join to themselves to avoid skew on a null join key.
            state.withColumn("_jump", coalesce("_jump", node))
            .join(next_jumps, [chain, "_jump"], "left")
            .join(reached, [chain, node], "left")
            .select(
                chain,
                node,
                col("_next").alias("_jump"),
                coalesce("depth", "_reached_at").alias("depth"),
            )
        )
        stride *= 2
        if state.where(col("depth") == stride - 1).isEmpty():
            break
    depths = state.where(col("depth").isNotNull()).drop("_jump")
    return nodes.join(depths, [chain, node])
