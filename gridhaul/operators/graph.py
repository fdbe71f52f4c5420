"""Graph algorithms over an edge table with columns ``a`` and ``b``.

The number of iterations is logarithmic in the graph size rather than proportional to its longest path.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhaul.operators.joins import count_by_key, skew_join, union_all
from gridhaul.runtime import (
    as_table,
    drop_working_tables,
    rows_per_task,
    saved_counting,
)

# Double the stride only while the jump table stays within this multiple of the edge count.
_JUMPS_PER_EDGE = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` that has an edge to another with its ``component``, identified by one of its nodes.

    Applies randomised contraction (Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020) until no edges remain. Each task runs union-find on its partition, and
    each node merges into the lowest-hash node that any task connects it to. The merge is a plain aggregation,
    so high-degree nodes do not cause skew.
    """
    edges, num_edges = saved_counting(_normalize_edges(edges))
    node_type = edges.schema["a"].dataType.simpleString()
    union_find = partial(_union_find, at_once=rows_per_task(edges.sparkSession))
    contractions = []
    while num_edges:
        hashed = edges.selectExpr(
            "a",
            "b",
            *(
                f"xxhash64({len(contractions)}, {endpoint}) as hash_{endpoint}"
                for endpoint in "ab"
            ),
        )
        candidates = hashed.mapInPandas(
            union_find, f"node {node_type}, hash long, leader {node_type}"
        )
        leaders = as_table(
            candidates.groupBy("node").agg(
                F.expr("min(struct(hash, leader)).leader as leader")
            )
        )
        prev_df = edges
        for endpoint in "ab":
            edges = (
                skew_join(edges, leaders, {"node": endpoint})
                .drop(endpoint)
                .withColumnRenamed("leader", endpoint)
            )
        edges, num_edges = saved_counting(_normalize_edges(edges), save=as_table)
        drop_working_tables(prev_df)
        contractions.append(leaders)

    labels = contractions.pop() if contractions else edges
    for leaders in reversed(contractions):
        prev_df = labels
        propagated = skew_join(
            leaders, labels.toDF("node", "component"), {"node": "leader"}
        )
        labels = as_table(
            propagated.selectExpr("node", "coalesce(component, leader) as component")
        )
        drop_working_tables(prev_df, leaders)
    return labels.toDF("node", "component")


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum total ``steps`` for every pair with a path of one or more edges from ``a`` to ``b``.

    Any longer path has a prefix of exactly the current maximum hop count, so only those prefixes
    are extended. The maximum hop count doubles on each iteration.
    """

    def keep_shortest(paths: DataFrame) -> DataFrame:
        return (
            paths.groupBy("a", "b")
            .agg(F.expr("min(struct(steps, edges)) as best"))
            .select("a", "b", "best.*")
        )

    paths, frontier_size = saved_counting(
        keep_shortest(edges.selectExpr("a", "b", "steps", "1L as edges")), save=as_table
    )
    hops = 1
    while frontier_size:
        prefixes = paths.where(f"edges = {hops} and a <> b").selectExpr(
            "a", "b as via", "steps as before"
        )
        extended = prefixes.join(paths.withColumnRenamed("a", "via"), "via").selectExpr(
            "a", "b", "before + steps as steps", f"edges + {hops} as edges"
        )
        prev_paths, hops = paths, 2 * hops
        paths, frontier_size = saved_counting(
            keep_shortest(paths.unionByName(extended)), f"edges = {hops}", save=as_table
        )
        drop_working_tables(prev_paths)
    return paths.drop("edges")


def nearest_roots(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the nearest ``root`` and the ``depth`` of every reachable ``node``. Ties go to the smallest root.

    Runs a multi-source breadth-first search with an increasing stride. ``jumps`` pairs each
    unvisited node with the nodes exactly one stride upstream.
    """
    visited = [as_table(roots.selectExpr("node", "node as root", "0L as depth"))]
    jumps, num_jumps = saved_counting(edges, save=as_table)
    max_jumps = _JUMPS_PER_EDGE * num_jumps
    stride = 1
    while num_jumps:
        frontier = (
            jumps.join(union_all(visited).withColumnRenamed("node", "a"), "a")
            .groupBy("b")
            .agg(F.expr("min(struct(depth, root)) as best"))
            .selectExpr("b as node", "best.root", f"best.depth + {stride} as depth")
        )
        frontier, frontier_size = saved_counting(frontier, save=as_table)
        if not frontier_size:
            break
        visited.append(frontier)
        prev_jumps = jumps
        upstream = jumps.selectExpr("a", "b as via")
        jumps = jumps.join(frontier.selectExpr("node as b"), "b", "left_anti")
        downstream = jumps.selectExpr("a as via", "b")
        if _count_join_rows(upstream, downstream, "via") <= max_jumps:
            jumps = upstream.join(downstream, "via").select("a", "b").distinct()
            stride *= 2
        jumps, num_jumps = saved_counting(jumps, save=as_table)
        drop_working_tables(prev_jumps)
    return union_all(visited)


def _count_join_rows(left: DataFrame, right: DataFrame, key: str) -> int:
    key_counts = count_by_key(left, "lefts", key).join(
        count_by_key(right, "rights", key), key
    )
    return key_counts.selectExpr("coalesce(sum(double(lefts) * rights), 0)").first()[0]


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a <> b")
        .selectExpr("least(a, b) as a", "greatest(a, b) as b")
        .distinct()
    )


def _union_find(
    batches: Iterator[pd.DataFrame], at_once: int
) -> Iterator[pd.DataFrame]:
    """Map each node to the lowest-hash node connected to it within each chunk of ``at_once`` edges."""
    parents, hashes = {}, {}

    def find(node):
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    edges = (
        edge for batch in batches for edge in batch.itertuples(index=False, name=None)
    )
    while True:
        for a, b, hash_a, hash_b in islice(edges, at_once):
            hashes[a], hashes[b] = hash_a, hash_b
            low_root, high_root = sorted((find(a), find(b)), key=hashes.get)
            parents[high_root] = low_root
        if not parents:
            return
        leaders = [find(node) for node in parents]
        yield pd.DataFrame(
            {
                "node": list(parents),
                "hash": [hashes[node] for node in leaders],
                "leader": leaders,
            }
        )
        parents.clear()
        hashes.clear()
