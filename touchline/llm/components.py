"""Connected components over 64-bit node ids, by graph contraction within and across partitions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import mix64
from touchline.llm.frames import map_partitions
from touchline.workspace import materialize, materialize_with_metrics

EDGES_PER_TASK = 1_000_000


def _min_reachable_nodes(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node reachable from each node, using hooking and pointer jumping."""
    parents = np.arange(num_nodes)
    while edges.size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while (parents != parents[parents]).any():
            parents = parents[parents]
        edges = parents[edges]
        edges = edges[:, edges[0] != edges[1]]
    return parents


def _find_local_roots(edges: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    """Map each `node` to its `leader`, the lowest-hash node reachable within any one partition."""

    def contract(blocks):
        nodes = [
            np.stack([column.to_numpy() for column in block.flatten()])
            for block in blocks
        ]
        if nodes:
            nodes = np.concatenate(nodes, axis=1).ravel()
            hashes = mix64(mix64(nodes) + np.uint64(seed)).view(np.int64)
            hashes, first_idx, inverse = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            roots = _min_reachable_nodes(inverse.reshape(2, -1), len(hashes))
            yield nodes[first_idx], nodes[first_idx[roots]], hashes[roots]

    roots_df = map_partitions(
        edges.repartition(num_partitions), contract, "node long, leader long, hash long"
    )
    return materialize(
        roots_df.groupBy("node").agg(F.min_by("leader", "hash").alias("leader"))
    )


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Map `column` through the (node, label) table `labels`, leaving unmatched nodes unchanged."""
    joined_df = df.join(
        labels.toDF("_node", "_label"), F.col(column) == F.col("_node"), "left"
    )
    return joined_df.withColumn(column, F.coalesce("_label", column)).drop(
        "_node", "_label"
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each non-isolated `node` with a representative member of its `component`.

    Edges are partitioned evenly, so high-degree nodes do not become hot keys. Each iteration
    contracts the components within every partition, which shrinks any graph by at least a constant
    factor.
    """

    def drop_self_loops(edges_df: DataFrame) -> tuple[DataFrame, int]:
        filtered_df, metrics = materialize_with_metrics(
            edges_df.filter("source != target"), count=F.count("*")
        )
        return filtered_df, metrics["count"]

    remaining_edges, num_edges = drop_self_loops(edges.toDF("source", "target"))
    components = remaining_edges.toDF("node", "component")
    iteration = 0
    while num_edges:
        roots_df = _find_local_roots(
            remaining_edges, -(-num_edges // edges_per_task), iteration
        )
        merged_df = (
            relabel(components, "component", roots_df) if iteration else roots_df
        )
        components = merged_df.toDF("node", "component")
        iteration = iteration + 1
        remaining_edges, num_edges = drop_self_loops(
            relabel(relabel(remaining_edges, "source", roots_df), "target", roots_df)
        )
    return components
