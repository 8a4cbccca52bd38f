"""Connected components of a distributed graph."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthcast.operators.skew import salted_lookup_join
from hearthcast.storage import materialize

EDGES_PER_TASK = 1_000_000


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum node id in each node's component, for a graph that fits in memory."""
    root = np.arange(n_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    return root


def _to_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    edges = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique(
        np.concatenate([edges["node"], edges["root"]]), return_inverse=True
    )
    root = nodes[find_component_roots(len(nodes), *np.split(endpoints, 2))]
    return pa.record_batch({"node": nodes, "root": root}).filter(nodes != root)


def _contract_edges(edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Contract each partition's edges, in bounded chunks, into stars with the same connectivity."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_task:
                yield _to_star_edges(buffer)
                buffer = []
        if buffer:
            yield _to_star_edges(buffer)

    n_tasks = max(math.ceil(edges.count() / edges_per_task), 1)
    return materialize(
        edges.coalesce(n_tasks).mapInArrow(
            contract_partition, "node bigint, root bigint"
        )
    )


def _are_disjoint_stars(edges: DataFrame) -> bool:
    """Check for convergence: no node has multiple roots, and no root points to another root."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "root")).alias("as_root", "id")
    )
    return (
        endpoints.groupBy("id")
        .agg(F.expr("min(as_root) = 0 AND count(*) > 1 AS joins"))
        .filter("joins")
        .isEmpty()
    )


def _merge_stars(edges: DataFrame) -> DataFrame:
    """Link each node's other roots to its minimum root, and repoint the node to that root's root (pointer jumping)."""
    min_roots = materialize(edges.groupBy("node").agg(F.min("root").alias("least")))
    root_edges = (
        salted_lookup_join(edges, min_roots, ["node"])
        .filter("root != least")
        .selectExpr("root AS node", "least AS root")
    )
    grandparents = salted_lookup_join(
        min_roots,
        min_roots.selectExpr("node AS least", "least AS further"),
        ["least"],
        "left",
    )
    return materialize(
        root_edges.union(
            grandparents.selectExpr("node", "coalesce(further, least) AS root")
        ).distinct()
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node id in its component. Roots have no row of their own.

    ``edges`` is a materialized table of two long columns. Each iteration is materialized in the shared directory.
    """
    stars = _contract_edges(edges.toDF("node", "root"), edges_per_task)
    while not _are_disjoint_stars(stars):
        stars = _contract_edges(_merge_stars(stars), edges_per_task)
    return stars
