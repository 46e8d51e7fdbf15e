"""Connected components and chain resolution in a logarithmic number of iterations.

Each iteration is materialized to the shared scratch folder, which truncates lineage and limits the cost of a
lost executor to the current iteration. Intermediate results are deleted once the final result is stored.
"""

from collections.abc import Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from claimloom.operators.columns import aggregate, union_by_name
from claimloom.operators.joins import null_safe_join, semi_join, anti_join
from claimloom.sources.storage import materialize, materialize_result

# A task contracts this many Arrow batches of edges at a time, which bounds its memory.
BATCHES_PER_CONTRACTION = 200

# Each pointer-jumping iteration multiplies the distance covered by this factor.
HOPS_PER_ITERATION = 4


def build_star_edges(df: DataFrame, node_column: str, keys: Sequence[str]) -> DataFrame:
    """Build edges connecting all ``node_column`` values that share ``keys``, as a star rather than all pairs."""
    roots = aggregate(
        df, keys, parent=f"min({node_column})", _highest=f"max({node_column})"
    ).filter("parent < _highest")
    return (
        null_safe_join(df, roots, keys, "inner")
        .selectExpr(f"{node_column} AS node", "parent")
        .filter("node > parent")
    )


def with_cluster_id(df: DataFrame, node_column: str, edges: DataFrame) -> DataFrame:
    """Add ``cluster_id``: the minimum node in the row's connected component, or its own node if it has no edges."""
    roots = connected_components(edges).selectExpr(
        f"node AS {node_column}", "parent AS _root"
    )
    return null_safe_join(df, roots, [node_column]).selectExpr(
        *df.columns, f"coalesce(_root, {node_column}) AS cluster_id"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Contract edges (``node``, ``parent``) into stars that map each non-root node to its component's minimum.

    Each task first contracts its own partition. Components that span partitions are hooked to smaller nodes
    and shortcut with joins (Liu and Tarjan, "Simple concurrent labeling algorithms", 2019). The edge count
    never grows, and converged stars are excluded from later iterations, so long chains don't delay the rest.
    """
    return materialize_result(edges.sparkSession, lambda: _contract_to_stars(edges))


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    converged_dfs = []
    while True:
        forest = materialize(_contract_within_partitions(edges))
        non_star_nodes = _find_non_star_nodes(forest)
        if non_star_nodes.isEmpty():
            return union_by_name([*converged_dfs, forest]).distinct()
        non_star_nodes = materialize(non_star_nodes)
        active_parents = (
            semi_join(forest, non_star_nodes, ["node"])
            .selectExpr("parent")
            .union(non_star_nodes.selectExpr("node"))
        )
        converged_dfs.append(anti_join(forest, active_parents, ["parent"]))
        edges = _hook_and_shortcut(
            semi_join(forest, active_parents, ["parent"]), non_star_nodes
        )


def _find_non_star_nodes(forest: DataFrame) -> DataFrame:
    """Find nodes that violate the star structure by having multiple parents, or both a parent and a child."""
    endpoints = forest.selectExpr(
        "stack(2, node, parent, parent, NULL) AS (node, parent)"
    )
    nodes = aggregate(
        endpoints,
        ["node"],
        lowest="min(parent)",
        highest="max(parent)",
        has_child="bool_or(parent IS NULL)",
    )
    return nodes.filter(
        "lowest < highest OR (has_child AND lowest IS NOT NULL)"
    ).selectExpr("node", "lowest")


def _hook_and_shortcut(edges: DataFrame, non_star_nodes: DataFrame) -> DataFrame:
    """Hook each node's other parents to its minimum parent, then shortcut every edge by one level."""
    hooked_edges = null_safe_join(edges, non_star_nodes, ["node"]).selectExpr(
        "if(parent > lowest, parent, node) AS node",
        "coalesce(lowest, parent) AS parent",
    )
    grandparents = non_star_nodes.selectExpr("node AS parent", "lowest")
    return null_safe_join(hooked_edges, grandparents, ["parent"]).selectExpr(
        "node", "coalesce(lowest, parent) AS parent"
    )


def _contract_within_partitions(edges: DataFrame) -> DataFrame:
    """Replace the edges in each partition with stars that connect the same nodes."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def contract(batches):
        while chunk := list(islice(batches, BATCHES_PER_CONTRACTION)):
            table = pa.Table.from_batches(chunk)
            nodes = pc.unique(
                pa.chunked_array(table["node"].chunks + table["parent"].chunks)
            ).sort()
            src, dst = (
                pc.index_in(column, nodes).to_numpy() for column in table.columns
            )
            root = np.arange(len(nodes))
            while (root[src] != root[dst]).any():
                np.minimum.at(
                    root,
                    np.maximum(root[src], root[dst]),
                    np.minimum(root[src], root[dst]),
                )
                while (root != root[root]).any():
                    root = root[root]
            non_roots = np.flatnonzero(root != np.arange(len(nodes)))
            yield pa.record_batch(
                {"node": nodes.take(non_roots), "parent": nodes.take(root[non_roots])}
            )

    pairs = edges.selectExpr("node", "parent")
    return pairs.hint("rebalance", "node").mapInArrow(contract, pairs.schema)


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Follow ``edges`` (one ``target`` per ``node``) to the terminal node of each chain.

    Returns ``node``, its terminal ``target`` and the number of ``hops`` between them. ``target`` and ``hops``
    are null if the chain is a cycle or leads into one.
    """
    return materialize_result(edges.sparkSession, lambda: _find_chain_ends(edges))


def _find_chain_ends(edges: DataFrame) -> DataFrame:
    resolved_dfs = []
    active_df = materialize(edges.selectExpr("node", "target", "1L AS hops"))
    max_hops = 1
    while True:
        successors = union_by_name([*resolved_dfs, active_df]).selectExpr(
            "node AS target", "target AS _next", "hops AS _more"
        )
        for _ in range(HOPS_PER_ITERATION - 1):
            active_df = null_safe_join(active_df, successors, ["target"]).selectExpr(
                "node",
                "coalesce(_next, target) AS target",
                "hops + coalesce(_more, 0) AS hops",
            )
        advanced_df = materialize(active_df)
        max_hops *= HOPS_PER_ITERATION
        resolved_dfs.append(advanced_df.filter(f"hops < {max_hops}"))
        active_df = advanced_df.filter(f"hops = {max_hops}")
        # Any longer acyclic chain would contain a node exactly max_hops - 1 hops from its terminal node.
        if advanced_df.filter(f"hops = {max_hops - 1}").isEmpty():
            return union_by_name([*resolved_dfs, active_df.selectExpr("node")])
