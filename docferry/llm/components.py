"""Distributed connected components for graphs that do not fit on one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docferry.llm.corpus import broadcast_if_small
from docferry.llm.tasks import Columns, map_batches
from docferry.scratch import Workspace

_LINKS_AT_ONCE = 500_000


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each ``node`` to its component's ``root``, given edges as two non-null integer columns.

    The root is the smallest node in its component and has no row of its own. Two steps alternate until every
    component is a star: each task contracts its local edges to stars, then pointer jumping replaces each edge's root
    with that root's parent. Neither step adds edges, and edges are partitioned by leaf, so large stars cause no skew.
    """
    forest = _contract_to_stars(edges.toDF("node", "root"))
    while True:
        forest = workspace.table(
            _contract_to_stars(forest.repartition("node").sortWithinPartitions("node"))
        )
        endpoints = forest.selectExpr(
            "stack(2, node, root, root, CAST(NULL AS bigint)) AS (root, parent)"
        )
        node_stats = endpoints.groupBy("root").agg(
            F.min("parent").alias("parent"), F.count("*").alias("links")
        )
        unresolved = workspace.table(
            node_stats.filter("parent IS NOT NULL AND links > 1").drop("links")
        )
        if unresolved.isEmpty():
            return forest
        forest = forest.join(broadcast_if_small(unresolved), "root", "left").selectExpr(
            "node", "coalesce(parent, root) AS root"
        )


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    return map_batches(edges, _contract_partition, "node bigint, root bigint")


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Contract edges in bounded chunks. If the input is sorted, a node's edges stay together."""
    buffered: list[np.ndarray] = []
    for batch in batches:
        buffered.append(np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()]))
        if sum(chunk.shape[1] for chunk in buffered) >= _LINKS_AT_ONCE:
            edges = np.hstack(buffered)
            carryover_mask = edges[0] == edges[0, -1]
            carryover_mask &= not carryover_mask.all()
            yield _contract_local_edges(edges[:, ~carryover_mask])
            buffered = [edges[:, carryover_mask]]
    if buffered:
        yield _contract_local_edges(np.hstack(buffered))


def _contract_local_edges(edges: np.ndarray) -> Columns:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = parents != np.arange(len(nodes))
    return {"node": nodes[is_leaf], "root": nodes[parents[is_leaf]]}
