"""Brute-force NumPy reference implementations of the numerical algorithms, for small inputs only."""

from __future__ import annotations

import itertools
from typing import NamedTuple

import numpy as np


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def cosine_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.clip(1 - normalize_rows(left) @ normalize_rows(right).T, 0, 2).round(9)


def euclidean_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.array([np.linalg.norm(right - row, axis=1) for row in left])


def core_distances(distances: np.ndarray, n_neighbours: int) -> np.ndarray:
    return np.sort(distances + np.diag(np.full(len(distances), np.inf)), axis=1)[
        :, n_neighbours - 1
    ]


def mutual_reachability(distances: np.ndarray, n_neighbours: int) -> np.ndarray:
    core_dists = core_distances(distances, n_neighbours)
    return np.maximum(distances, np.maximum.outer(core_dists, core_dists))


def minimum_spanning_tree(weights: np.ndarray) -> list[tuple[float, int, int]]:
    """Run Prim's algorithm and return (weight, source, target) edges in ascending weight order."""
    unvisited = np.arange(len(weights)) > 0
    min_weights = weights[0].copy()
    source = np.zeros(len(weights), int)
    edges = []
    while unvisited.any():
        point = np.where(unvisited, min_weights, np.inf).argmin()
        edges.append((min_weights[point], source[point], point))
        unvisited[point] = False
        source[weights[point] < min_weights] = point
        min_weights = np.minimum(min_weights, weights[point])
    return sorted(edges)


class DendrogramNode(NamedTuple):
    """A connected component, the edge weight at which it splits, and its child nodes."""

    points: list[int]
    weight: float
    parts: list[DendrogramNode]


def _build_dendrogram(edges: list[tuple[float, int, int]]) -> DendrogramNode:
    node_by_point = [DendrogramNode([point], 0, []) for point in range(len(edges) + 1)]
    component = np.arange(len(node_by_point))
    for weight, tied_edges in itertools.groupby(edges, key=lambda edge: edge[0]):
        endpoints = [edge[1:] for edge in tied_edges]
        for source, target in endpoints:
            component[component == component[source]] = component[target]
        for component_id in {component[source] for source, _ in endpoints}:
            points = np.flatnonzero(component == component_id).tolist()
            merged = DendrogramNode(
                points,
                weight,
                list(
                    {
                        id(node_by_point[point]): node_by_point[point]
                        for point in points
                    }.values()
                ),
            )
            for point in points:
                node_by_point[point] = merged
    return node_by_point[0]


def _select_stable_clusters(
    node: DendrogramNode, birth_lambda: float, min_size: int
) -> list[tuple[list[int], float]]:
    members, stability, large_nodes = node.points, 0.0, [node]
    while len(large_nodes) == 1:
        node = large_nodes[0]
        split_lambda = 1 / max(node.weight, 1e-9)
        large_nodes = [child for child in node.parts if len(child.points) >= min_size]
        n_remaining = len(large_nodes[0].points) if len(large_nodes) == 1 else 0
        stability += (len(node.points) - n_remaining) * (split_lambda - birth_lambda)
    subclusters = [
        cluster
        for child in large_nodes
        for cluster in _select_stable_clusters(child, split_lambda, min_size)
    ]
    return (
        subclusters
        if birth_lambda == 0 or sum(value for _, value in subclusters) > stability
        else [(members, stability)]
    )


def hdbscan(
    distances: np.ndarray, min_size: int, n_neighbours: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's cluster label and persistence. Clusters are numbered in order of their first point."""
    labels = np.full(len(distances), -1)
    persistence = np.full(len(distances), np.nan)
    if len(distances) > n_neighbours:
        edges = minimum_spanning_tree(mutual_reachability(distances, n_neighbours))
        for label, (members, stability) in enumerate(
            sorted(_select_stable_clusters(_build_dendrogram(edges), 0, min_size))
        ):
            labels[members] = label
            persistence[members] = stability / len(members) * max(edges[0][0], 1e-9)
    return labels, persistence


def silhouettes(distances: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the silhouette coefficient of each non-noise point, given Euclidean distances."""
    membership = labels[labels >= 0, None] == np.unique(labels[labels >= 0])
    sums = distances[np.ix_(labels >= 0, labels >= 0)] @ membership
    sizes = membership.sum(axis=0)
    cluster_size = membership @ sizes
    intra_dist = sums[membership] / np.maximum(cluster_size - 1, 1)
    inter_dist = np.where(membership, np.inf, sums / sizes).min(axis=1)
    return np.where(
        cluster_size > 1,
        (inter_dist - intra_dist)
        / np.maximum(np.maximum(intra_dist, inter_dist), 1e-300),
        0,
    )


def davies_bouldin(matrix: np.ndarray, labels: np.ndarray) -> float:
    clusters = [matrix[labels == label] for label in np.unique(labels[labels >= 0])]
    centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
    dispersions = np.array(
        [
            np.linalg.norm(cluster - centroid, axis=1).mean()
            for cluster, centroid in zip(clusters, centroids)
        ]
    )
    centroid_distances = euclidean_distances(centroids, centroids)
    return (
        (
            np.add.outer(dispersions, dispersions)
            / np.where(centroid_distances < 1e-9, np.inf, centroid_distances)
        )
        .max(axis=1)
        .mean()
    )


def principal_coordinates(
    train: np.ndarray, matrix: np.ndarray, n_components: int
) -> np.ndarray:
    mean = train.mean(axis=0)
    components = np.linalg.svd(train - mean, full_matrices=False)[2][:n_components]
    signs = np.sign(
        components[np.arange(n_components), np.abs(components).argmax(axis=1)]
    )
    return (matrix - mean) @ components.T * signs


def apply_noise_threshold(labels: np.ndarray, distances: np.ndarray) -> np.ndarray:
    return np.where(distances > np.percentile(distances, 85), -1, labels)


def nearest_centroid(
    train: np.ndarray, labels: np.ndarray, query_points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    cluster_ids = np.unique(labels[labels >= 0])
    distances = euclidean_distances(
        query_points,
        np.array([train[labels == label].mean(axis=0) for label in cluster_ids]),
    ).round(6)
    return cluster_ids[distances.argmin(axis=1)], distances.min(axis=1)


def kmeans_inertia(matrix: np.ndarray, k: int, seed: int) -> float:
    """Run k-means to convergence from a single k-means++ initialization and return the inertia."""
    rng = np.random.default_rng(seed)
    centroids = matrix[[rng.integers(len(matrix))]]
    while len(centroids) < k:
        cost = euclidean_distances(centroids, matrix).min(axis=0) ** 2
        centroids = np.vstack(
            [centroids, matrix[rng.choice(len(matrix), p=cost / cost.sum())]]
        )
    labels = None
    while not np.array_equal(
        labels, labels := euclidean_distances(centroids, matrix).argmin(axis=0)
    ):
        centroids = np.array(
            [matrix[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return (euclidean_distances(centroids, matrix).min(axis=0) ** 2).sum()
