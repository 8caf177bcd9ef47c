"""Connected components of a distributed edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.llm.staging import StagingArea


def connected_components(edge_list: DataFrame, staging: StagingArea) -> DataFrame:
    """Return each `node` and its `component` (the smallest reachable node) from a two-column integer edge list.

    The smallest node of each component is omitted. Each iteration contracts the edges of every batch into stars,
    then hooks both endpoints of every edge to the minimum parent of either. This halves path lengths, and the
    algorithm converges when only stars remain. To handle skew, high-degree nodes are only aggregated, or joined
    where adaptive query execution can split their partitions.
    """
    edges = edge_list.toDF("node", "parent")
    while True:
        edges = staging.store(
            edges.mapInArrow(_contract_to_stars, "node long, parent long"), "edges"
        )
        min_parents = staging.store(
            edges.groupBy("node").agg(F.min("parent").alias("component")), "parents"
        )
        hooked = (
            edges.join(min_parents, "node")
            .join(min_parents.toDF("parent", "grandparent"), "parent", "left")
            .select("node", "parent", F.least("component", "grandparent").alias("hook"))
        )
        if hooked.filter(F.col("hook") != F.col("parent")).isEmpty():
            return min_parents
        endpoints = hooked.select(
            F.explode(F.array("node", "parent")).alias("node"),
            F.col("hook").alias("parent"),
        )
        edges = endpoints.filter(F.col("node") != F.col("parent")).distinct()


def label_local_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node in [0, `num_nodes`) with the smallest node reachable through the given undirected edges."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[src] != parent[dst]
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
    return parent


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, indices = np.unique(
            np.concatenate([column.to_numpy() for column in batch.columns]),
            return_inverse=True,
        )
        roots = nodes[
            label_local_components(
                len(nodes), indices[: len(batch)], indices[len(batch) :]
            )
        ]
        yield pa.record_batch(
            {"node": nodes[nodes != roots], "parent": roots[nodes != roots]}
        )
