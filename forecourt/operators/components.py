"""Connected components of a graph whose nodes have one-dimensional positions.

Every node has a ``group`` and a position. A group has a bounded number of nodes per position, and edges
connect only equal or adjacent positions within a group. Positions are partitioned into tiles, and each tile's
components are computed in a single task. The remaining cross-tile edges are merged hierarchically using
progressively larger tiles. No task has to hold a whole group, and 64-bit positions need at most seven levels.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.joins import salted_lookup_join
from forecourt.sources.constants import empty_dataframe
from forecourt.sources.scratch import materialize

_LABEL_SCHEMA = "node bigint, component bigint"
_EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame, tile: int = 1024) -> DataFrame:
    """Label every ``node`` that has an edge with its ``component``, identified by the minimum node ID.

    ``edges`` has the columns ``group``, ``node_a``, ``node_b``, ``position_a`` and ``position_b``.
    """
    spark = edges.sparkSession
    labels = empty_dataframe(spark, _LABEL_SCHEMA)
    edges = materialize(edges, "component-edges")
    while True:
        edges = edges.withColumns(
            {
                name: F.expr(f"{name} div {tile}")
                for name in ("position_a", "position_b")
            }
        )
        is_same_tile = F.col("position_a") == F.col("position_b")
        n_local, n_cross_tile = edges.agg(
            F.count_if(is_same_tile), F.count_if(~is_same_tile)
        ).first()
        n_tasks = max(spark.sparkContext.defaultParallelism, n_local // _EDGES_PER_TASK)
        task = F.pmod(F.xxhash64("group", "position_a"), n_tasks).alias("task")
        local_edges = edges.filter(is_same_tile).select(task, "node_a", "node_b")
        merged = materialize(
            local_edges.groupBy("task").applyInArrow(_label_nodes, _LABEL_SCHEMA),
            "components",
        )
        labels = _relabel(labels, "component", merged).union(
            merged.join(labels, "node", "left_anti")
        )
        if n_cross_tile == 0:
            return labels
        labels = materialize(labels, "component-labels")
        cross_tile_edges = edges.filter(~is_same_tile)
        edges = materialize(
            _relabel(_relabel(cross_tile_edges, "node_a", merged), "node_b", merged),
            "component-edges",
        )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = salted_lookup_join(
        df, labels.toDF(column, "merged_into"), [column], "left"
    )
    return joined.withColumn(column, F.coalesce("merged_into", column)).drop(
        "merged_into"
    )


def union_find(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Run vectorized union-find locally: link each root to its smallest adjacent root, then compress paths."""
    root = np.arange(n_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _label_nodes(edges: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        np.concatenate([edges["node_a"], edges["node_b"]]), return_inverse=True
    )
    return pa.table(
        {
            "node": nodes,
            "component": nodes[union_find(*endpoints.reshape(2, -1), len(nodes))],
        }
    )
