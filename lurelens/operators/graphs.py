"""Connected components and minimum spanning forests of edge tables.

Each edge has the endpoints ``src`` and ``dst`` and a ``graph`` id, which lets several graphs share the same
Spark jobs. Graphs are contracted with joins until each fits in a single task.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurelens.limits import TASK_ROWS
from lurelens.operators.blocks import Columns, for_each_block
from lurelens.operators.lookup import salted_join
from lurelens.sources.scratch import materialize

EDGE_SCHEMA = "graph int, src bigint, dst bigint, weight double"


def build_merge_tree(edges: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Run union-find over the edges in order. Return the sorted vertices and the merge tree's parent array.

    The tree's nodes are the vertices followed by the edges; a root is its own parent. An edge whose endpoints
    are already connected has a single child.
    """
    vertices, endpoints = np.unique(
        [edges["src"].to_numpy(), edges["dst"].to_numpy()], return_inverse=True
    )
    parent = list(range(len(vertices) + len(edges)))
    representative = parent.copy()
    for edge_node, pair in enumerate(
        endpoints.reshape(2, -1).T.tolist(), len(vertices)
    ):
        for node in pair:
            while representative[node] != node:
                representative[node] = representative[representative[node]]
                node = representative[node]
            parent[node] = representative[node] = edge_node
    return vertices, np.array(parent)


def find_roots(parent: np.ndarray) -> np.ndarray:
    """Find each node's root by pointer jumping."""
    while not np.array_equal(grandparent := parent[parent], parent):
        parent = grandparent
    return parent


def label_components(num_vertices: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each vertex from 0 to ``num_vertices - 1`` with the smallest vertex in its connected component."""
    labels = np.arange(num_vertices)
    while (crosses_components := src != dst).any():
        src = src[crosses_components]
        dst = dst[crosses_components]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        labels = find_roots(labels)
        src, dst = labels[src], labels[dst]
    return labels


def find_spanning_forest_edges(
    num_vertices: int, src: np.ndarray, dst: np.ndarray, weight: np.ndarray
) -> np.ndarray:
    """Return the edge indices of a minimum spanning forest over the vertices 0 to ``num_vertices - 1``."""
    edge_indices = np.arange(len(src))
    forest_indices = [edge_indices[:0]]
    while (crosses_components := src != dst).any():
        edge_indices = edge_indices[crosses_components]
        src = src[crosses_components]
        dst = dst[crosses_components]
        weight = weight[crosses_components]
        min_weight = np.full(num_vertices, np.inf)
        best_edge = np.full(num_vertices, len(edge_indices))
        for endpoint in (src, dst):
            np.minimum.at(min_weight, endpoint, weight)
        for endpoint in (src, dst):
            candidates = np.flatnonzero(weight == min_weight[endpoint])
            np.minimum.at(best_edge, endpoint[candidates], candidates)
        min_edges = np.unique(best_edge[best_edge < len(edge_indices)])
        forest_indices.append(edge_indices[min_edges])
        labels = label_components(num_vertices, src[min_edges], dst[min_edges])
        src, dst = labels[src], labels[dst]
    return np.concatenate(forest_indices)


def _fits_one_task(edges: DataFrame) -> bool:
    return (
        edges.groupBy("graph")
        .count()
        .filter(f"count > {TASK_ROWS.of(edges)}")
        .isEmpty()
    )


def _contract_edges(edges: DataFrame, components: DataFrame) -> DataFrame:
    """Replace both endpoints with their component ids, the smaller as ``src``, and drop intra-component edges."""
    for endpoint in ("src", "dst"):
        component_lookup = components.selectExpr(
            "graph", f"vertex AS {endpoint}", f"component AS {endpoint}_component"
        )
        edges = salted_join(
            edges, component_lookup, ["graph", endpoint], spread_by=["src", "dst"]
        )
    component_cols = ("src_component", "dst_component")
    crossing_edges = edges.filter("src_component != dst_component")
    return crossing_edges.withColumns(
        {"src": F.least(*component_cols), "dst": F.greatest(*component_cols)}
    ).drop(*component_cols)


def _local_components(edges: pa.Table) -> Columns:
    vertices, endpoints = np.unique(
        [edges["src"].to_numpy(), edges["dst"].to_numpy()], return_inverse=True
    )
    labels = label_components(len(vertices), *endpoints.reshape(2, -1))
    graph_ids = np.full(len(vertices), edges["graph"][0].as_py())
    return {"graph": graph_ids, "vertex": vertices, "component": vertices[labels]}


def connected_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Label each ``vertex`` with a representative vertex of its ``component``. ``edges`` should be materialised.

    Each vertex merges into the neighbour with the smallest random priority, which shrinks both chains and stars
    by a constant factor (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    edges = edges.select("graph", "src", "dst")
    if _fits_one_task(edges):
        schema = "graph int, vertex bigint, component bigint"
        return materialize(for_each_block(edges, ["graph"], _local_components, schema))
    incident_edges = edges.selectExpr("*", "explode(array(src, dst)) AS vertex")
    candidates = incident_edges.selectExpr(
        "graph", "vertex", "explode(array(src, dst)) AS offer"
    )
    representative = F.expr(f"min_by(offer, xxhash64({seed}, offer)) AS component")
    partial_components = materialize(
        candidates.groupBy("graph", "vertex").agg(representative)
    )
    merged = connected_components(
        materialize(_contract_edges(edges, partial_components).distinct()), seed + 1
    )
    merged = merged.selectExpr("graph", "vertex AS component", "component AS merged")
    components = salted_join(
        partial_components,
        merged,
        ["graph", "component"],
        spread_by=["vertex"],
        how="left",
    )
    return materialize(
        components.selectExpr(
            "graph", "vertex", "coalesce(merged, component) AS component"
        )
    )


def _local_forest(edges: pa.Table) -> Columns:
    edges = edges.flatten().sort_by(
        [(f"edge.{name}", "ascending") for name in ("weight", "src", "dst")]
    )
    vertices, parent = build_merge_tree(edges)
    child_counts = np.bincount(
        parent[parent != np.arange(len(parent))], minlength=len(parent)
    )
    forest = edges.filter(child_counts[len(vertices) :] == 2)
    return {
        "graph": forest["graph"],
        **{name: forest[f"edge.{name}"] for name in ("src", "dst", "weight")},
    }


def minimum_spanning_forest(edges: DataFrame) -> DataFrame:
    """Return each graph's minimum spanning forest, with ``src`` less than ``dst`` (Borůvka's algorithm)."""

    def deduplicate_edges(df: DataFrame) -> DataFrame:
        return materialize(
            df.groupBy("graph", "src", "dst").agg(F.min("edge").alias("edge"))
        )

    canonical_edges = edges.selectExpr(
        "graph", "least(src, dst) AS src", "greatest(src, dst) AS dst", "weight"
    )
    remaining = deduplicate_edges(
        canonical_edges.filter("src != dst").selectExpr(
            "*", "struct(weight, src, dst) AS edge"
        )
    )
    forest_parts = []
    while not _fits_one_task(remaining):
        incident_edges = remaining.selectExpr(
            "graph",
            "struct(edge, src, dst) AS way",
            "explode(array(src, dst)) AS vertex",
        )
        min_edges = incident_edges.groupBy("graph", "vertex").agg(
            F.min("way").alias("way")
        )
        min_edges = materialize(min_edges.select("graph", "way.*").distinct())
        forest_parts.append(
            min_edges.select("graph", "edge.src", "edge.dst", "edge.weight")
        )
        remaining = deduplicate_edges(
            _contract_edges(remaining, connected_components(min_edges))
        )
    return reduce(
        DataFrame.unionByName,
        forest_parts,
        for_each_block(remaining, ["graph"], _local_forest, EDGE_SCHEMA),
    )
