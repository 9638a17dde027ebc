"""Connected components of an undirected graph, with local and distributed implementations."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, explode, least, when

from formline.operators.skew import adaptive_skew_join
from formline.sources.storage import materialize


def find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Map each node from 0 to ``n_nodes - 1`` to the smallest node in its connected component."""
    roots = np.arange(n_nodes)
    while True:
        endpoint_roots = roots[left], roots[right]
        new_roots = roots.copy()
        np.minimum.at(
            new_roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots)
        )
        new_roots = new_roots[new_roots]
        if np.array_equal(new_roots, roots):
            return roots
        roots = new_roots


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    Input edges must point from a ``node`` to a smaller ``root``. Component roots have no output
    row. Each iteration points both endpoints of every edge at the smallest node either points to,
    which halves long chains. Iterations are materialized, so losing an executor recomputes at
    most one.
    """
    edges = edges.select("node", "root")
    while True:
        min_roots = edges.groupBy("node").agg(F.min("root").alias("from_node"))
        joined = adaptive_skew_join(edges, min_roots, ["node"])
        joined = adaptive_skew_join(
            joined, min_roots.toDF("root", "from_root"), ["root"], "left"
        )
        new_root = least("from_node", "from_root")
        root_changed = new_root != col("root")
        endpoints = when(root_changed, array("node", "root")).otherwise(array("node"))
        new_edges = joined.select(
            explode(endpoints).alias("node"),
            new_root.alias("root"),
            root_changed.alias("moved"),
        )
        edges = materialize(
            new_edges.groupBy("node", "root").agg(bool_or("moved").alias("moved"))
        )
        has_converged = edges.filter("moved").isEmpty()
        edges = edges.drop("moved")
        if has_converged:
            return edges
