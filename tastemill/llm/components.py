"""Distributed connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, explode

from tastemill.operators.joins import join_dimension
from tastemill.runtime import materialize

EDGE_SCHEMA = "node bigint, parent bigint"


def contract_to_stars(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return ``EDGE_SCHEMA`` rows linking each non-root node to its component's smallest node."""
    nodes, edges = np.unique(np.append(src, dst), return_inverse=True)
    edges = edges.reshape(2, -1)
    root = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        edges = root[edges]
    has_parent = nodes != nodes[root]
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[root[has_parent]]}
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for each non-root node; ``root`` is its component's smallest node.

    ``edges`` must match ``EDGE_SCHEMA``. Each iteration contracts every partition's edges to stars,
    then replaces parents with grandparents through a self-join (pointer jumping). The edge count
    never grows, and a node keeps at most one edge per partition, so no single task has to hold a
    large component.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            yield contract_to_stars(
                *(column.to_numpy() for column in pa.Table.from_batches(batches))
            )

    while True:
        stars = edges.repartition("node").mapInArrow(contract_partition, EDGE_SCHEMA)
        forest = materialize(
            stars.groupBy("node").agg(collect_set("parent").alias("parents"))
        )
        grandparents = forest.selectExpr(
            "node AS parent", "array_min(parents) AS grandparent"
        )
        joined = join_dimension(
            forest.withColumn("parent", explode("parents")),
            grandparents,
            "parent",
            "left",
        )
        if joined.filter("size(parents) > 1 OR grandparent IS NOT NULL").isEmpty():
            return forest.selectExpr("node", "parents[0] AS root")
        edges = joined.selectExpr("node", "ifnull(grandparent, parent) AS parent")
