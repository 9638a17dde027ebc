"""Graph traversals over child-to-parent edges that handle cycles and skewed parent keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    posexplode,
    struct,
    when,
)

from formline.operators.skew import repartition_for_fan_out, adaptive_skew_join
from formline.sources.storage import materialize


def _build_branches(
    edges: DataFrame, lineages: DataFrame | None, node_column: str
) -> DataFrame:
    """Return one row per edge with an ancestor array per generation, starting with the parent."""
    ancestor_columns = []
    if lineages is not None:
        ancestor_columns = lineages.drop(node_column).columns
        parent_lineages = lineages.withColumnRenamed(node_column, "_parent")
        edges = adaptive_skew_join(edges, parent_lineages, ["_parent"], "left")
    generations = enumerate([array("_parent"), *map(col, ancestor_columns)], start=1)
    return edges.select(
        node_column, *(ids.alias(f"_generation_{n}") for n, ids in generations)
    )


def _merge_branches(branches: DataFrame, node_column: str) -> DataFrame:
    """Merge each node's branches into one ancestor array per generation."""
    aggregations = [
        flatten(collect_list(name)).alias(name)
        for name in branches.drop(node_column).columns
    ]
    return branches.groupBy(node_column).agg(*aggregations)


def ancestor_paths(
    nodes: DataFrame, node_column: str, parent_columns: Sequence[str], depth: int
) -> DataFrame:
    """Return the node, ``ancestor`` and ``length`` of every path of 1 to ``depth`` edges.

    ``nodes`` must have one row per node; null parents are ignored. A node has at most
    ``len(parent_columns) ** length`` paths of a given length. Each parent's lineage is built once,
    as arrays, and joined to its children. Paths are exploded into rows only after the last shuffle,
    which partitions by ``node_column``, so grouping by keys that include it needs no extra shuffle.
    """
    edges = nodes.select(node_column, explode(array(*parent_columns)).alias("_parent"))
    edges = edges.filter(col("_parent").isNotNull())
    parent_ids = edges.select(col("_parent").alias(node_column)).distinct()
    parent_edges = materialize(edges.join(parent_ids, node_column, "left_semi"))
    lineages = None
    for _ in range(depth - 1):
        lineages = _merge_branches(
            _build_branches(parent_edges, lineages, node_column), node_column
        )

    max_paths = nodes.count() * sum(
        len(parent_columns) ** length for length in range(1, depth + 1)
    )
    branches = repartition_for_fan_out(
        _build_branches(edges, lineages, node_column), [node_column], max_paths
    )
    generations = posexplode(array(*branches.drop(node_column).columns)).alias(
        "_at", "_ancestors"
    )
    return branches.select(node_column, generations).select(
        node_column,
        explode("_ancestors").alias("ancestor"),
        (col("_at") + 1).alias("length"),
    )


def find_chain_roots(
    nodes: DataFrame, node_column: str, parent_column: str
) -> DataFrame:
    """Follow ``parent_column`` to find each node's root (``end``) and distance to it (``depth``).

    A root is a node with no parent or no row in ``nodes``. Both columns are null if the chain leads
    into a cycle. Uses pointer jumping, so a chain of n edges takes about log2(n) iterations.
    """
    state = materialize(
        nodes.select(
            node_column,
            coalesce(parent_column, node_column).alias("end"),
            col(parent_column).isNotNull().cast("long").alias("depth"),
            col(parent_column).isNotNull().alias("is_open"),
        )
    )
    n_unresolved = state.filter("is_open").count()
    prev_n_unresolved = None
    # Each iteration resolves at least the node nearest a root, so no progress means that all
    # remaining chains lead into cycles.
    while n_unresolved not in (0, prev_n_unresolved):
        targets = state.select(
            col(node_column).alias("end"),
            struct("end", "depth", "is_open").alias("target"),
        )
        updates = adaptive_skew_join(
            state.filter("is_open"), targets, ["end"], "left"
        ).select(
            node_column,
            coalesce("target.end", "end").alias("end"),
            (col("depth") + coalesce("target.depth", lit(0))).alias("depth"),
            coalesce("target.is_open", lit(False)).alias("is_open"),
        )
        state = materialize(state.filter(~col("is_open")).unionByName(updates))
        n_unresolved, prev_n_unresolved = state.filter("is_open").count(), n_unresolved
    has_root = ~col("is_open")
    return state.select(
        node_column, *(when(has_root, col(c)).alias(c) for c in ("end", "depth"))
    )
