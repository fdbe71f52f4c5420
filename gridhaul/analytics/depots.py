"""Propose depot sites by k-means clustering of business locations.

Cluster assignment and centroid updates run in Spark. Coordinates are summed exactly and the random
seed is fixed, so unlike with MLlib, the result does not depend on how the input is partitioned.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhaul.network import Network
from gridhaul.operators.joins import count_by_key
from gridhaul.runtime import checkpoint

Site = tuple[float, float]

# Initial centroids are chosen from a grid summary of the points, with at most this many cells per axis.
_SUMMARY_CELLS = 64
_SEED_ATTEMPTS = 8
# Convergence threshold: stop when a centroid update would reduce the cost by at most this fraction.
_TOLERANCE = 0.002


def depot_siting(network: Network, depots: int = 16) -> DataFrame:
    """Return each business at a known location with the index and coordinates of its nearest site.

    There are fewer sites than ``depots`` only if there are fewer distinct points.
    """
    businesses = network.businesses.join(
        network.locations.withColumnRenamed("label", "location"), "location"
    )
    sites = _fit_kmeans(
        checkpoint(count_by_key(businesses, "businesses", "x_coord", "y_coord")), depots
    )
    return _assign_nearest_site(businesses, sites or [(0.0, 0.0)]).select(
        "long_name", "x_coord", "y_coord", "site", "site_x", "site_y"
    )


def _fit_kmeans(points: DataFrame, depots: int) -> list[Site]:
    sites = _seeds(points, depots)
    while sites:
        assignments = _assign_nearest_site(points, sites)
        clusters = _compute_centroids(
            assignments, "site", "sum(businesses * squared) as cost"
        )
        active_sites = [sites[cluster.site] for cluster in clusters]
        cost = sum(cluster.cost for cluster in clusters)
        if len(active_sites) < depots and cost > 0:
            farthest = assignments.where("squared > 0").orderBy(
                F.desc("squared"), "x_coord", "y_coord"
            )
            sites = active_sites + [
                (float(row.x_coord), float(row.y_coord))
                for row in farthest.take(depots - len(active_sites))
            ]
            continue
        cost_reduction = sum(
            row.weight * ((row.x - x) ** 2 + (row.y - y) ** 2)
            for row, (x, y) in zip(clusters, active_sites)
        )
        if cost_reduction <= _TOLERANCE * cost:
            return active_sites
        sites = [(cluster.x, cluster.y) for cluster in clusters]
    return sites


def _assign_nearest_site(points: DataFrame, sites: Sequence[Site]) -> DataFrame:
    """Add the nearest ``site``, its coordinates and the ``squared`` distance to it."""
    candidates_sql = ", ".join(
        f"struct(pow(x_coord - {x!r}D, 2) + pow(y_coord - {y!r}D, 2) as squared,"
        f" {index}L as site, {x!r}D as site_x, {y!r}D as site_y)"
        for index, (x, y) in enumerate(sites)
    )
    return points.selectExpr("*", f"inline(array(array_min(array({candidates_sql}))))")


def _compute_centroids(points: DataFrame, group_col: str, *extra_aggs: str) -> list:
    """Collect each group's ``weight`` and centroid, sorted by group. The number of groups must be bounded."""
    mean_exprs = (
        f"double(sum(cast({axis}_coord as decimal(19)) * businesses)) / sum(businesses) as {axis}"
        for axis in "xy"
    )
    return sorted(
        points.groupBy(group_col)
        .agg(*map(F.expr, ["sum(businesses) as weight", *mean_exprs, *extra_aggs]))
        .collect()
    )


def _seeds(points: DataFrame, depots: int) -> list[Site]:
    """Return the best of several k-means++ initializations, each refined on a coarse grid of the points."""
    bbox = points.selectExpr(
        "min(x_coord)", "max(x_coord)", "min(y_coord)", "max(y_coord)"
    ).first()
    if bbox[0] is None:
        return []
    cell_x, cell_y = (
        f"least(floor(({name} - {low}D) * {_SUMMARY_CELLS} / {max(high - low, 1)}D), {_SUMMARY_CELLS - 1})"
        for name, low, high in (("x_coord", *bbox[:2]), ("y_coord", *bbox[2:]))
    )
    cells = _compute_centroids(
        points.selectExpr("*", f"{cell_x} * {_SUMMARY_CELLS} + {cell_y} as cell"),
        "cell",
    )
    coords = np.array([(cell.x, cell.y) for cell in cells])
    weights = np.array([cell.weight for cell in cells], float)
    rng = np.random.default_rng(0)
    attempts = (
        _refine_centroids(
            coords, weights, _init_centroids(coords, weights, depots, rng)
        )
        for _ in range(_SEED_ATTEMPTS)
    )
    _, best_centroids = min(attempts, key=lambda attempt: attempt[0])
    return sorted(map(tuple, best_centroids.tolist()))


def _squared_distances(coords: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (coords[:, :1] - centroids[:, 0]) ** 2 + (
        coords[:, 1:] - centroids[:, 1]
    ) ** 2


def _init_centroids(
    coords: np.ndarray, weights: np.ndarray, depots: int, rng: np.random.Generator
) -> np.ndarray:
    indices, sampling_weights = [], weights
    while len(indices) < depots and sampling_weights.any():
        indices.append(
            rng.choice(len(coords), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * _squared_distances(coords, coords[indices]).min(
            axis=1
        )
    return coords[indices]


def _refine_centroids(
    coords: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> tuple[float, np.ndarray]:
    cost = weights @ _squared_distances(coords, centroids).min(axis=1)
    prev_cost = np.inf
    while prev_cost - cost > _TOLERANCE * cost:
        assignments = _squared_distances(coords, centroids).argmin(axis=1)
        cluster_weights = np.bincount(assignments, weights)
        weighted_sums = np.column_stack(
            [np.bincount(assignments, weights * axis) for axis in coords.T]
        )
        centroids = (
            weighted_sums[cluster_weights > 0]
            / cluster_weights[cluster_weights > 0, None]
        )
        cost, prev_cost = (
            weights @ _squared_distances(coords, centroids).min(axis=1),
            cost,
        )
    return cost, centroids
