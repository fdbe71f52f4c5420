"""Exact spatial searches over points with integer columns ``x`` and ``y``.

Searches traverse a grid pyramid from coarse to fine. Each cell stores the bounding box and aggregates
of its points, so a search accepts or prunes whole cells and expands only those on the boundary of the
search region. This avoids a cross join of queries and points, even in dense areas.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhaul.functions.geometry import Point, fuel_for, leg_fuel, length, point
from gridhaul.operators.joins import (
    broadcast_if_small,
    count_by_key,
    skew_join,
    repartition_for_fanout,
    union_all,
)
from gridhaul.runtime import checkpoint, run_concurrently, saved_counting

# Number of levels a search descends per step; a cell at level n is 2**n units wide. Nearest-neighbour
# search prunes all but a few children, so it uses the smaller step.
_REACH_LEVEL_STEP = 3
_NEAREST_LEVEL_STEP = 2
# Keys with at most this many offers are searched by brute force.
_SMALL_OFFER_COUNT = 64

_CELL_COLUMNS = ["cell_x", "cell_y"]
_TRIP_COLUMNS = [*point("here"), *point("home"), "fuel"]


def sum_reachable_weights(
    trips: DataFrame, points: DataFrame, weight_cols: Sequence[str]
) -> DataFrame:
    """Sum ``weight_cols`` over the points that a trip can visit on its way from ``here`` to ``home``.

    ``trips`` has those two points and ``fuel``, which must cover both legs. The result has one row
    per distinct trip that reaches any point, with the sums and the longest outbound leg, ``longest_leg``.
    """
    trips = checkpoint(
        trips.select(*_TRIP_COLUMNS).dropna().where("fuel > 1").distinct()
    )
    endpoints = (
        trips.selectExpr(f"{name}_x as x", f"{name}_y as y", "fuel")
        for name in ("here", "home")
    )
    span = _bounding_box_span(union_all([points, *endpoints]), at_most="max(fuel)")
    levels = _grid_levels(span, _REACH_LEVEL_STEP)
    pyramid = _build_grid_pyramid(
        points, [], levels, *(f"sum({name}) as {name}" for name in weight_cols)
    )

    # Every reachable point lies within half the fuel range of the trip's midpoint.
    radius = f"shiftright(least(fuel div 2, {span}L) + 1, {levels[0]}) + 1"
    frontier = repartition_for_fanout(trips, *_TRIP_COLUMNS).selectExpr(
        "*", "false as summed"
    )
    for axis in "xy":
        midpoint = f"shiftright(shiftright(here_{axis}, 1) + shiftright(home_{axis}, 1), {levels[0]})"
        cell_range = f"sequence({midpoint} - ({radius}), {midpoint} + {radius})"
        frontier = frontier.selectExpr("*", f"explode({cell_range}) as cell_{axis}")

    outbound = _FuelBounds(point("here"))
    inbound = _FuelBounds(point("home"))
    reachable_cells = []
    for level in levels:
        cells = _expand_frontier(
            frontier,
            pyramid,
            [],
            level,
            shift=0 if level == levels[0] else _REACH_LEVEL_STEP,
        )
        cells = cells.where(f"{outbound.least} + {inbound.least} <= fuel").selectExpr(
            *(*_TRIP_COLUMNS, *_CELL_COLUMNS),
            *(f"if(summed, 0, {name}) as {name}" for name in weight_cols),
            f"{outbound.most} + {inbound.most} <= fuel as inside",
            f"{outbound.most} as longest_at_most",
            f"{outbound.attained} as longest_leg",
        )
        if level:
            # Expand a fully reachable cell only if it may contain a longer leg than the current maximum.
            max_leg = f"max(if(inside, longest_leg, 0)) over (partition by {', '.join(_TRIP_COLUMNS)})"
            cells = checkpoint(
                cells.selectExpr(
                    "*", f"not inside or longest_at_most > {max_leg} as open"
                )
            )
            frontier = cells.where("open").selectExpr(
                *_TRIP_COLUMNS, *_CELL_COLUMNS, "inside as summed"
            )
        reachable_cells.append(
            cells.where("inside").select(*_TRIP_COLUMNS, *weight_cols, "longest_leg")
        )
    return (
        union_all(reachable_cells)
        .groupBy(*_TRIP_COLUMNS)
        .agg(
            *(F.sum(name).alias(name) for name in weight_cols),
            F.max("longest_leg").alias("longest_leg"),
        )
    )


def join_nearest_offer(seekers: DataFrame, offers: DataFrame, key: str) -> DataFrame:
    """Join each seeker to the ``offer`` with the same ``key``, sufficient quantity and the lowest ``leg_fuel``.

    Both sides have the key, a ``label`` and its coordinates. Seekers have a ``need``. Offers have ``have``
    and ``offer``; ties go to the smallest ``offer``. Unmatched seekers get nulls.
    """
    seekers, offers = run_concurrently(
        seekers.sparkSession, checkpoint, [seekers, offers]
    )
    query_keys = {
        key: key,
        "seeker_label": "label",
        "seeker_x": "x",
        "seeker_y": "y",
        "need": "need",
    }
    queries = seekers.select(*query_keys.values()).toDF(*query_keys).distinct()
    large_keys = count_by_key(offers, "offers", key).where(
        f"offers > {_SMALL_OFFER_COUNT}"
    )
    large_keys = broadcast_if_small(*saved_counting(large_keys))
    direct_offers, grid_offers = (
        skew_join(offers, large_keys, [key], how) for how in ("left_anti", "left_semi")
    )
    grid_queries = checkpoint(skew_join(queries, large_keys, [key], "left_semi"))

    # An offer at the seeker's own label costs no fuel, so it beats a better one at another label on the same point.
    label_offers = _drop_dominated_offers(
        grid_offers, [key, "label", "x", "y"]
    ).selectExpr("*", "label as seeker_label")
    point_offers = checkpoint(_drop_dominated_offers(grid_offers, [key, "x", "y"]))
    candidates = [
        queries.join(direct_offers, key),
        grid_queries.join(label_offers, [key, "seeker_label"]),
        _find_nearest_points(grid_queries, point_offers, key).join(
            point_offers, [key, "x", "y"]
        ),
    ]
    fuel_expr = leg_fuel("seeker_label", point("seeker"), "label", ("x", "y"))
    best_offers = (
        union_all(candidates)
        .where("have >= need")
        .groupBy(*query_keys)
        .agg(F.expr(f"min(struct({fuel_expr} as leg_fuel, offer)) as best"))
    )
    return skew_join(seekers, best_offers.select(*query_keys, "best.*"), query_keys)


def _find_nearest_points(queries: DataFrame, offers: DataFrame, key: str) -> DataFrame:
    """Return each query with the points ``x``, ``y`` that have sufficient quantity at the lowest fuel cost."""
    query_cols = queries.columns
    levels = _grid_levels(_bounding_box_span(offers), _NEAREST_LEVEL_STEP)
    pyramid = _build_grid_pyramid(offers, [key], levels, "max(have) as have")
    bounds = _FuelBounds(point("seeker"))

    def prune(cells: DataFrame) -> DataFrame:
        return (
            cells.where("have >= need")
            .selectExpr(
                *query_cols,
                *_CELL_COLUMNS,
                f"{bounds.least} as at_least",
                f"{bounds.most} as at_most",
            )
            .selectExpr(
                "*",
                f"min(at_most) over (partition by {', '.join(query_cols)}) as assured",
            )
            .where("at_least <= assured")
            .select(*query_cols, *_CELL_COLUMNS)
        )

    roots = pyramid.where(f"level = {levels[0]}")
    frontier = prune(
        repartition_for_fanout(queries, *query_cols).join(
            broadcast_if_small(roots, roots.count()), key
        )
    )
    for level in levels[1:]:
        frontier = prune(
            _expand_frontier(frontier, pyramid, [key], level, _NEAREST_LEVEL_STEP)
        )
    return frontier.toDF(*query_cols, "x", "y")


def _drop_dominated_offers(offers: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Drop offers for which a better offer in the same group has at least the same quantity."""
    best_offers = offers.groupBy(*group_cols, "have").agg(F.min("offer").alias("offer"))
    running_min = (
        f"min(offer) over (partition by {', '.join(group_cols)} order by have desc)"
    )
    return (
        best_offers.selectExpr("*", f"{running_min} as rival")
        .where("offer = rival")
        .drop("rival")
    )


class _FuelBounds:
    """SQL expressions that bound the fuel needed from an origin to the points of a cell."""

    def __init__(self, origin: Point):
        near, far = [], []
        for axis, coord in zip("xy", origin):
            below = f"low_{axis} - double({coord})"
            above = f"double({coord}) - high_{axis}"
            near.append(f"greatest({below}, {above}, 0)")
            far.append(f"least({below}, {above})")
        self.least = fuel_for(length(*near))
        self.most = fuel_for(length(*far))
        # The bounding box is tight, so at least one point lies on each of its far edges.
        self.attained = fuel_for(
            f"greatest({length(far[0], near[1])}, {length(near[0], far[1])})"
        )


def _bounding_box_span(points: DataFrame, at_most: str = "null") -> int:
    """Return the longer side of the points' bounding box, capped by the aggregate expression ``at_most``."""
    longer_side = "greatest(double(max(x)) - min(x), double(max(y)) - min(y))"
    return min(
        int(points.selectExpr(f"least({longer_side}, {at_most})").first()[0] or 0),
        2**62,
    )


def _grid_levels(span: int, step: int) -> list[int]:
    """Return the levels from the coarsest with cells no wider than ``span`` down to level 0 (individual points)."""
    top_level = max(span.bit_length() - 1, 0) // step * step
    return list(range(top_level, -1, -step))


def _build_grid_pyramid(
    points: DataFrame, key: Sequence[str], levels: Sequence[int], *agg_exprs: str
) -> DataFrame:
    bbox = [
        "double(min(x)) as low_x",
        "double(max(x)) as high_x",
        "double(min(y)) as low_y",
        "double(max(y)) as high_y",
    ]
    cells = (
        points.selectExpr(
            "*", f"explode(array({', '.join(map(str, levels))})) as level"
        )
        .groupBy(
            *key,
            "level",
            *(F.expr(f"shiftright({axis}, level) as cell_{axis}") for axis in "xy"),
        )
        .agg(*map(F.expr, [*bbox, *agg_exprs]))
    )
    return broadcast_if_small(*saved_counting(cells))


def _expand_frontier(
    frontier: DataFrame, pyramid: DataFrame, key: Sequence[str], level: int, shift: int
) -> DataFrame:
    """Replace each frontier cell with its non-empty children at ``level``, which is ``shift`` levels lower."""
    parent_cols = {f"cell_{axis}": f"parent_{axis}" for axis in "xy"}
    children = pyramid.where(f"level = {level}").selectExpr(
        "*",
        *(
            f"shiftright({cell}, {shift}) as {parent}"
            for cell, parent in parent_cols.items()
        ),
    )
    return frontier.withColumnsRenamed(parent_cols).join(
        children, [*key, *parent_cols.values()]
    )
