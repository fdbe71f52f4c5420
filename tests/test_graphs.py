"""Test graph jobs against breadth-first search, including worst-case topologies: chains, hubs, cycles and meshes."""

import random
from collections import defaultdict

import pytest

from gridhaul.operators import graph
from gridhaul.operators.graph import connected_components
from gridhaul.plans import analysis
from tests.exports import assert_rows
from tests.sequential import non_null_set


def shortest_distances(start, successors):
    """Return the minimum hop count to each reachable node. ``start`` is included only if it is on a cycle."""
    distances, frontier, depth = {}, {start}, 0
    while frontier:
        depth += 1
        frontier = {
            node for source in frontier for node in successors[source]
        } - distances.keys()
        distances |= dict.fromkeys(frontier, depth)
    return distances


def edge_case_workers():
    rng = random.Random(3)
    trainers = {f"chain{n:03}": [f"chain{n - 1:03}"] for n in range(150)}
    trainers |= {f"fan{n}": ["chain040", None, "chain040"] for n in range(200)}
    trainers |= {f"ring{n}": [f"ring{(n + 1) % 9}"] for n in range(9)}
    trainers |= {
        f"mesh{n}": [f"mesh{m}" for m in range(n // 20 * 20 - 20, n // 20 * 20)]
        for n in range(120)
    }
    trainers |= {
        f"web{n}": [f"web{rng.randrange(70)}" for _ in range(rng.randrange(3))]
        for n in range(60)
    }
    trainers |= {
        f"knot{n}": [f"knot{rng.randrange(150)}" for _ in range(1 + (n % 15 == 0))]
        for n in range(150)
    }
    trainers |= {
        f"loop{n}": [f"loop{n // 15 * 15 + rng.randrange(15)}"] for n in range(90)
    }
    trainers |= {"below": ["ring0"], "self": ["self"], "tied": ["self", "chain000"]}
    return [
        (name, None, trainer_names, None) for name, trainer_names in trainers.items()
    ]


@pytest.fixture(params=["medium", "awkward"])
def training(request, write_export):
    """Return an export and each worker's shortest distances to their direct and indirect trainees."""
    export = (
        request.getfixturevalue("medium")
        if request.param == "medium"
        else write_export(workers=edge_case_workers())
    )
    trainees = defaultdict(set)
    for worker in export.tables["workers"]:
        for trainer in non_null_set(worker["trainers"]):
            trainees[trainer].add(worker["username"])
    return export, {
        worker["username"]: shortest_distances(worker["username"], trainees)
        for worker in export.tables["workers"]
    }


def test_training_lineage(spark, training):
    export, hops = training
    expected = []
    for name, distances in hops.items():
        depths = [
            distance for trainee, distance in distances.items() if trainee != name
        ]
        expected.append(
            (
                name,
                depths.count(1),
                len(depths),
                max(depths, default=0),
                name in distances,
            )
        )
    assert_rows(analysis.training_lineage(spark, export.folder), expected)


def test_lineage_of_long_chain_and_cycle_avoids_transitive_closure(spark, write_export):
    size = 100_000
    workers = [(f"c{n}", None, [f"c{n - 1}"], None) for n in range(size)]
    workers += [(f"r{n}", None, [f"r{(n - 1) % size}"], None) for n in range(size)]
    expected = [
        (f"c{size - 1 - height}", min(height, 1), height, height, False)
        for height in range(size)
    ]
    expected += [(f"r{n}", 1, size - 1, size - 1, True) for n in range(size)]
    assert_rows(
        analysis.training_lineage(spark, write_export(workers=workers).folder), expected
    )


def test_training_depth(spark, training):
    export, hops = training
    roots = hops.keys() - {
        trainee
        for name, distances in hops.items()
        for trainee in distances
        if trainee != name
    }
    expected = []
    for name in hops:
        candidates = (
            [(0, name)]
            if name in roots
            else [(hops[root][name], root) for root in roots if name in hops[root]]
        )
        depth, root = min(candidates, default=(None, None))
        expected.append((name, root, depth))
    assert_rows(analysis.training_depth(spark, export.folder), expected)


@pytest.mark.parametrize("task_size", [1, 40, 10_000])
def test_connected_components(spark, rows_per_task, task_size):
    rng = random.Random(5)
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(300, n) for n in range(301, 450)]
        + [(500, 500)]
    )
    edges += [(rng.randrange(600, 800), rng.randrange(600, 800)) for _ in range(120)]
    neighbours = defaultdict(set)
    for a, b in edges:
        if a != b:
            neighbours[a].add(b)
            neighbours[b].add(a)
    rows_per_task(task_size)
    components = defaultdict(set)
    for node, component in connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect():
        components[component].add(node)
    assert set(map(frozenset, components.values())) == {
        frozenset(shortest_distances(node, neighbours)) for node in neighbours
    }
    assert all(component in nodes for component, nodes in components.items())


def test_no_single_task_processes_entire_partitioned_graph(
    spark, settings, monkeypatch
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    union_find, num_edges = graph._union_find, 300
    total_tasks = spark.sparkContext.accumulator(0)
    full_graph_tasks = spark.sparkContext.accumulator(0)

    def union_find_spy(batches, **kwargs):
        batches = list(batches)
        total_tasks.add(1)
        full_graph_tasks.add(sum(map(len, batches)) == num_edges)
        return union_find(iter(batches), **kwargs)

    monkeypatch.setattr(graph, "_union_find", union_find_spy)
    rows = connected_components(
        spark.range(num_edges).selectExpr("string(id) as a", "string(id + 1) as b")
    ).collect()
    assert len(rows) == num_edges + 1 and len({row.component for row in rows}) == 1
    assert total_tasks.value > 1 and full_graph_tasks.value == 0


def test_graph_with_only_self_loops_has_no_components(spark):
    components_df = connected_components(
        spark.range(3).selectExpr("id as a", "id as b")
    )
    assert (
        components_df.columns == ["node", "component"] and not components_df.collect()
    )
