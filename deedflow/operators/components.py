"""Connected components of a graph with integer nodes.

This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014), which converges in few iterations even for very long chains. The
small-star step runs union-find over each task's edges, which also resolves any component that
lies entirely within one task.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.operators.joins import skew_aware_join
from deedflow.sources.tasks import map_batches
from deedflow.storage.scratch import materialize

_EDGE_SCHEMA = "node BIGINT, root BIGINT"
# Number of Arrow batches merged at a time. This bounds task memory regardless of partition size.
_MAX_BUFFERED_BATCHES = 400


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for each non-root node, where ``root`` is the smallest node in its component.

    ``edges`` must have two non-null integer columns.
    """
    forest = _small_star(
        edges.toDF("node", "root").selectExpr(
            "bigint(node) AS node", "bigint(root) AS root"
        )
    )
    while not _has_converged(forest):
        forest = _small_star(_large_star(forest))
    return forest


def _large_star(edges: DataFrame) -> DataFrame:
    """Relink each node from its smaller neighbour to that neighbour's smallest root, if it has one."""
    roots = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    return skew_aware_join(edges, roots, "root", spread_by="node").selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Co-locate each node's smaller neighbours and link them all to the smallest.

    Merging before the shuffle as well reduces a high-degree node to a few edges per task.
    """
    shuffled = (
        map_batches(edges, _merge_local_components, _EDGE_SCHEMA)
        .repartition("node")
        .sortWithinPartitions("node")
    )
    return materialize(map_batches(shuffled, _merge_local_components, _EDGE_SCHEMA))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has a parent."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (id, points)").groupBy(
        "id"
    )
    return (
        endpoints.agg(F.expr("sum(points) > 0 AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def _merge_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find on each chunk of edges, linking each non-root node to the smallest in its local component."""
    for chunk in batched(batches, _MAX_BUFFERED_BATCHES):
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        left, right = np.split(node_indices, 2)
        root = np.arange(len(nodes))
        while (root[left] != root[right]).any():
            np.minimum.at(
                root,
                np.maximum(root[left], root[right]),
                np.minimum(root[left], root[right]),
            )
            while (root[root] != root).any():
                root = root[root]
        non_root_mask = nodes[root] != nodes
        yield pa.record_batch(
            {"node": nodes[non_root_mask], "root": nodes[root][non_root_mask]}
        )
