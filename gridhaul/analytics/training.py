"""Analyze direct and transitive trainer-trainee relationships between workers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhaul.functions.lists import explode_worker_list
from gridhaul.network import Network
from gridhaul.operators.forest import Forest
from gridhaul.operators.graph import nearest_roots, shortest_paths
from gridhaul.operators.joins import skew_join, union_all
from gridhaul.runtime import as_table


def training_lineage(network: Network) -> DataFrame:
    """Count each worker's direct trainees, transitive trainees and generations, and flag workers in a cycle.

    Workers with a single trainer form trees, where outside edges can only point to the root. A worker
    therefore reaches their own subtree plus every tree whose root they reach. Sizes and heights are
    aggregated within each tree, and only paths to roots are materialized: none for a chain, and one
    per worker for a simple cycle.
    """
    all_edges = as_table(_training_edges(network))
    edges = all_edges.where("a <> b")
    trainers = edges.groupBy(F.col("b").alias("node")).agg(
        F.min("a").alias("up"), F.count("*").alias("trainers")
    )
    forest = Forest.of(trainers.where("trainers = 1").drop("trainers"))
    nodes = network.workers.selectExpr("username as node").join(
        forest.places, "node", "left"
    )
    nodes = as_table(
        nodes.selectExpr("node", "nvl(root, node) as root", "nvl(depth, 0) as depth")
    )

    # Aggregate each subtree: its size, its maximum depth, and the minimum depth of a trainer of each root.
    root_edges = skew_join(
        edges, nodes.where("depth = 0").select("node"), {"node": "b"}, "left_semi"
    )
    root_edges = skew_join(root_edges, nodes, {"node": "a"}, "inner").selectExpr(
        "a as node", "b as target", "depth as exit"
    )
    node_stats = nodes.selectExpr("node", "1L as size", "depth as deepest")
    subtree_stats = forest.over_subtrees(
        union_all([node_stats, root_edges]),
        ["target"],
        {"size": "sum", "deepest": "max", "exit": "min"},
    )
    subtrees = as_table(
        nodes.join(
            subtree_stats.where("target is null").select("node", "size", "deepest"),
            "node",
        )
    )
    hops = skew_join(
        subtree_stats.where("target is not null"), nodes, ["node"], "inner"
    )
    reachable = _find_reachable_roots(
        hops.selectExpr("node", "root", "target", "exit - depth + 1 as steps")
    )

    trees = subtrees.where("depth = 0").selectExpr("node", "size", "deepest as height")
    reachable = skew_join(reachable, trees, {"node": "target"}, "inner")
    reachable = skew_join(
        reachable,
        _heights_excluding_subtree(forest, subtrees, reachable.where("target = root")),
        ["node"],
    )
    partial_stats = [
        subtrees.selectExpr(
            "node", "size as own_size", "deepest - depth as generations"
        ),
        reachable.selectExpr(
            "node",
            "size",
            "target = root as returns",
            "steps + if(target = root, outside, height) as generations",
        ),
        all_edges.selectExpr("a as node", "a <> b as trains_another"),
    ]
    return (
        union_all(partial_stats)
        .groupBy(F.col("node").alias("username"))
        .agg(
            F.expr("count_if(trains_another) as direct_trainees"),
            F.expr(
                "nvl(sum(size), 0) + if(bool_or(returns), 0, max(own_size)) - 1 as all_trainees"
            ),
            F.expr("max(generations) as generations"),
            F.expr("count_if(returns or not trains_another) > 0 as in_cycle"),
        )
    )


def _find_reachable_roots(hops: DataFrame) -> DataFrame:
    """Compute the minimum ``steps`` from each node to every reachable root, given its hops to the next roots."""
    root_hops = skew_join(
        hops, hops.select("target").distinct(), {"target": "node"}, "left_semi"
    )
    paths = shortest_paths(root_hops.selectExpr("node as a", "target as b", "steps"))
    transitive_hops = hops.join(paths.toDF("target", "beyond", "more"), "target")
    reachable = union_all(
        [
            hops,
            transitive_hops.selectExpr(
                "node", "root", "beyond as target", "steps + more as steps"
            ),
        ]
    )
    return as_table(
        reachable.groupBy("node", "root", "target").agg(F.min("steps").alias("steps"))
    )


def _heights_excluding_subtree(
    forest: Forest, subtrees: DataFrame, cycle_nodes: DataFrame
) -> DataFrame:
    """For each node with a path back to its root, compute the tree height excluding the node's subtree."""
    if not forest.jumps:
        return subtrees.selectExpr("node", "bigint(null) as outside")
    children = subtrees.join(forest.jumps[0], "node")
    tallest = children.groupBy("up").agg(
        F.expr("max(struct(deepest, node)) as tallest")
    )
    children = skew_join(children, tallest, ["up"])
    second_tallest = (
        children.where("node <> tallest.node")
        .groupBy("up")
        .agg(F.max("deepest").alias("second"))
    )
    sibling_depths = skew_join(children, second_tallest, ["up"]).join(
        cycle_nodes, "node", "left_semi"
    )
    height_expr = "greatest(depth - 1, if(node = tallest.node, second, tallest.deepest)) as outside"
    return forest.highest_on_path(
        as_table(sibling_depths.selectExpr("node", height_expr)), "outside"
    )


def training_depth(network: Network) -> DataFrame:
    """Return each worker's nearest root trainer and distance from it; null in or downstream of a rootless cycle."""
    edges = _training_edges(network).where("a <> b")
    workers = network.workers.selectExpr("username as node")
    roots = workers.join(edges.selectExpr("b as node"), "node", "left_anti")
    return workers.join(nearest_roots(roots, edges), "node", "left").withColumnRenamed(
        "node", "username"
    )


def _training_edges(network: Network) -> DataFrame:
    """Return trainer-to-trainee edges, keeping only trainers who are workers."""
    edges = explode_worker_list(network.workers, "trainers", "a").selectExpr(
        "a", "username as b"
    )
    return edges.join(network.workers.selectExpr("username as a"), "a", "left_semi")
