"""Plan greedy nearest-neighbour tours through each van's requested destinations."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhaul.functions.geometry import distance, fuel_for, point
from gridhaul.network import Network
from gridhaul.operators.joins import get_latest_records, skew_join, union_all
from gridhaul.operators.timeline import has_no_hot_keys, with_row_number
from gridhaul.reports.fleet import get_van_positions, with_coordinates
from gridhaul.runtime import as_table, rows_per_task, saved_counting
from gridhaul.schema import VAN_KEY

_TOUR_SCHEMA = "id string, tag bigint, stop_number bigint, label string, leg_fuel bigint, fuel_left bigint"
_STOP_COLUMNS = ["label", *point("stop"), "leg_home"]
_PROGRESS_COLUMNS = [*point("here"), "fuel", "stops_made"]
_OUTBOUND_FUEL = fuel_for(distance(point("stop"), point("here")))
_IS_REACHABLE = f"{_OUTBOUND_FUEL} + leg_home <= fuel"
# Vans with more stops than this are routed with a spatial index.
_STOP_COUNT_THRESHOLD = 256
_INFINITE_COST = np.iinfo(np.int64).max


def van_tour_plan(network: Network, requests: DataFrame) -> DataFrame:
    """Order each van's stops by repeatedly choosing the nearest one that leaves enough fuel to return home.

    Requests are deduplicated and filtered to reachable stops, and each van is routed independently.
    A van whose stops exceed the per-task row limit is routed in segments: each iteration loads only
    the nearest stops and extends the tour until an excluded stop could be a better choice. The next
    iteration resumes from that position.
    """
    stops, row_count = saved_counting(_requested_stops(network, requests))
    segments = []
    while not has_no_hot_keys(stops, row_count, VAN_KEY):
        segments.append(as_table(_build_tours(_nearest_stops(stops))))
        stops, row_count = saved_counting(
            _remaining_stops(network, stops, segments[-1]), save=as_table
        )
    return union_all(
        [*segments, _build_tours(stops.selectExpr("*", "bigint(null) as horizon"))]
    )


def _requested_stops(network: Network, requests: DataFrame) -> DataFrame:
    destinations = (
        requests.where("op = 'drive_van'").select(*VAN_KEY, "label").distinct()
    )
    return (
        skew_join(
            with_coordinates(destinations, network, "label", "stop", "inner"),
            get_van_positions(network),
            VAN_KEY,
            "inner",
        )
        .selectExpr(
            "*",
            f"{fuel_for(distance(point('stop'), point('home')))} as leg_home",
            "0L as stops_made",
        )
        .where(f"label <> located_at and label <> home_base and {_IS_REACHABLE}")
        .select(*VAN_KEY, *_PROGRESS_COLUMNS, *_STOP_COLUMNS)
    )


def _nearest_stops(stops: DataFrame) -> DataFrame:
    """Keep each van's nearest stops that fit in a task. ``horizon`` is the fuel cost to the nearest excluded stop."""
    limit = rows_per_task(stops.sparkSession)
    stops = with_row_number(stops, VAN_KEY, [F.expr(_OUTBOUND_FUEL), "label"], "place")
    horizons = stops.where(f"place = {limit + 1}").selectExpr(
        *VAN_KEY, f"{_OUTBOUND_FUEL} as horizon"
    )
    return skew_join(stops.where(f"place <= {limit}"), horizons, VAN_KEY)


def _remaining_stops(
    network: Network, stops: DataFrame, visited: DataFrame
) -> DataFrame:
    progress = with_coordinates(
        get_latest_records(visited, VAN_KEY, "stop_number"), network, "label", "here"
    ).selectExpr(
        *VAN_KEY, *point("here"), "fuel_left as fuel", "stop_number as stops_made"
    )
    unvisited = stops.drop(*_PROGRESS_COLUMNS).join(
        visited, [*VAN_KEY, "label"], "left_anti"
    )
    return skew_join(unvisited, progress, VAN_KEY, "inner").where(_IS_REACHABLE)


def _build_tours(stops: DataFrame) -> DataFrame:
    sorted_stops = F.expr(
        f"sort_array(collect_list(struct({', '.join(_STOP_COLUMNS)}))) as stops"
    )
    return (
        stops.groupBy(*VAN_KEY, *_PROGRESS_COLUMNS, "horizon")
        .agg(sorted_stops)
        .mapInArrow(_build_tour_batches, _TOUR_SCHEMA)
    )


class _Stops(NamedTuple):
    """The stops in a batch, ordered by van and then by label as a tiebreaker."""

    x: np.ndarray
    y: np.ndarray
    leg_home: np.ndarray
    van: np.ndarray


class _Tours:
    """Mutable routing state for the vans in a batch.

    A detour never saves fuel, so a stop can be pruned once it is unreachable or beyond the
    shrinking ``horizon``. Initially, all stops are within the horizon.
    """

    def __init__(self, vans: pa.RecordBatch, stops: _Stops):
        self.stops = stops
        self.x, self.y = (
            vans[name].to_numpy().astype(float) for name in ("here_x", "here_y")
        )
        self.fuel, self.stops_made = (
            vans[name].to_numpy().copy() for name in ("fuel", "stops_made")
        )
        self.horizon = vans["horizon"].fill_null(_INFINITE_COST).to_numpy().copy()
        self.started = np.zeros(len(vans), bool)
        # Stop number, leg fuel and remaining fuel for each stop. A stop number of 0 means unvisited.
        self.visits = np.zeros((3, len(stops.van)), np.int64)

    def usable(self, candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate stops that their van can visit next, and the fuel cost of each."""
        stops = self.stops
        van = self.stops.van[candidates]
        leg_fuel = _fuel_for(
            stops.x[candidates] - self.x[van], stops.y[candidates] - self.y[van]
        )
        is_feasible = (leg_fuel + stops.leg_home[candidates] <= self.fuel[van]) & (
            ~self.started[van] | (leg_fuel < self.horizon[van])
        )
        return candidates[is_feasible], leg_fuel[is_feasible]

    def visit(self, stop: np.ndarray | int, leg_fuel: np.ndarray | int) -> None:
        van = self.stops.van[stop]
        self.x[van], self.y[van], self.started[van] = (
            self.stops.x[stop],
            self.stops.y[stop],
            True,
        )
        self.fuel[van] -= leg_fuel
        self.horizon[van] -= leg_fuel
        self.stops_made[van] += 1
        self.visits[:, stop] = self.stops_made[van], leg_fuel, self.fuel[van]


def _build_tour_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for vans in batches:
        labels, *numeric_cols = vans["stops"].flatten().flatten()
        stop_counts = vans["stops"].value_lengths().to_numpy()
        stops = _Stops(
            *(column.to_numpy() for column in numeric_cols),
            np.repeat(np.arange(len(vans)), stop_counts),
        )
        tours = _Tours(vans, stops)
        end_offsets = np.cumsum(stop_counts)
        _route_vectorized(
            tours, np.flatnonzero(stop_counts[stops.van] <= _STOP_COUNT_THRESHOLD)
        )
        for van in np.flatnonzero(stop_counts > _STOP_COUNT_THRESHOLD):
            _route_with_spatial_index(
                tours,
                van,
                np.arange(end_offsets[van] - stop_counts[van], end_offsets[van]),
            )
        visited = np.flatnonzero(tours.visits[0])
        stop_number, leg_fuel, fuel_left = tours.visits[:, visited]
        keys = {name: vans[name].take(stops.van[visited]) for name in VAN_KEY}
        yield pa.record_batch(
            keys
            | {
                "stop_number": stop_number,
                "label": labels.take(visited),
                "leg_fuel": leg_fuel,
                "fuel_left": fuel_left,
            }
        )


def _route_vectorized(tours: _Tours, candidates: np.ndarray) -> None:
    """Route many vans at once, one stop per iteration, by brute-force search over their remaining stops."""
    while len(candidates):
        candidates, leg_fuel = tours.usable(candidates)
        van = tours.stops.van[candidates]
        sort_order = np.lexsort((leg_fuel, van))
        nearest = sort_order[np.diff(van[sort_order], prepend=-1) != 0]
        tours.visit(candidates[nearest], leg_fuel[nearest])
        candidates = np.delete(candidates, nearest)


def _route_with_spatial_index(tours: _Tours, van: int, candidates: np.ndarray) -> None:
    """Route one van, searching only the tiles whose bounding box could contain a better stop."""
    x, y = tours.stops.x, tours.stops.y
    tiles_per_axis = math.isqrt(math.isqrt(len(candidates)))
    strips = np.array_split(
        candidates[np.lexsort((y[candidates], x[candidates]))], tiles_per_axis
    )
    tiles = [
        np.sort(tile)
        for strip in strips
        for tile in np.array_split(
            strip[np.lexsort((x[strip], y[strip]))], tiles_per_axis
        )
    ]
    min_x, max_x, min_y, max_y = np.array(
        [(x[t].min(), x[t].max(), y[t].min(), y[t].max()) for t in tiles], float
    ).T
    first_stops = np.array([tile[0] for tile in tiles])
    while True:
        van_x = tours.x[van]
        van_y = tours.y[van]
        best = (_INFINITE_COST, 0, 0)
        lower_bounds = _fuel_for(
            np.clip(van_x, min_x, max_x) - van_x, np.clip(van_y, min_y, max_y) - van_y
        )
        lower_bounds[first_stops == _INFINITE_COST] = _INFINITE_COST
        while (
            bound := lower_bounds.min(),
            first_stops[
                tile := np.where(
                    lower_bounds == bound, first_stops, _INFINITE_COST
                ).argmin()
            ],
        ) < best[:2]:
            (tiles[tile], fuel_costs), lower_bounds[tile] = (
                tours.usable(tiles[tile]),
                _INFINITE_COST,
            )
            first_stops[tile] = tiles[tile].min(initial=_INFINITE_COST)
            if len(fuel_costs):
                best = min(
                    best, (fuel_costs.min(), tiles[tile][fuel_costs.argmin()], tile)
                )
        leg_fuel, stop, tile = best
        if leg_fuel == _INFINITE_COST:
            return
        tours.visit(stop, leg_fuel)
        tiles[tile] = tiles[tile][tiles[tile] != stop]
        first_stops[tile] = tiles[tile].min(initial=_INFINITE_COST)


def _fuel_for(dx: np.ndarray, dy: np.ndarray) -> np.ndarray:
    return 1 + np.sqrt(dx * dx + dy * dy).astype(np.int64)
