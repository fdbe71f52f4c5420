"""Compare spatial jobs with brute force on data with dense clusters, duplicate coordinates and distant outliers."""

import random
from collections import defaultdict

import numpy as np
import pytest

from gridhaul.analytics import depots
from gridhaul.plain_sql import load_sql
from gridhaul.plans import analysis
from gridhaul.sources.tables import read_network
from tests.exports import Export, assert_rows, make_requests, collect_dicts
from tests.sequential import unique


@pytest.fixture(scope="module", params=[300, 30_000_000], ids=["compact", "vast"])
def landscape(request, tmp_path_factory):
    rng = random.Random(7)
    outlier_spread = request.param
    spreads = [2] * 80 + [12] * 150 + [150] * 120 + [outlier_spread] * 10
    locations = [
        (
            f"L{n}",
            rng.randint(-spread, spread),
            rng.randint(-spread, spread),
            rng.choice([None, None, 0, 2, 5]),
        )
        for n, spread in enumerate(spreads)
    ]
    labels = [row[0] for row in locations] + ["nowhere"]
    services = [(f"s{n}", None, rng.choice(labels), None) for n in range(60)]
    vans = [
        (
            service,
            tag,
            rng.choice([rng.randint(-1, 12), rng.randint(0, 400), 2**63 - 1]),
            9,
            0,
            None,
            location,
        )
        for service, _, home, _ in services
        for tag, location in enumerate([home, home, *rng.choices(labels, k=8)])
    ]
    stock_probabilities = {"common": 0.9, "usual": 0.3, "rare": 0.02}
    businesses = [(f"b{n}", 3, 0, rng.choice(labels)) for n in range(300)]
    calls = [
        (
            "purchase_product",
            rng.choice(businesses)[0],
            None,
            None,
            rng.choice([*stock_probabilities, None]),
            rng.randint(0, 13),
        )
        for _ in range(1500)
    ]
    calls += [
        ("drive_van", *rng.choice(vans[:40])[:2], rng.choice(labels))
        for _ in range(1500)
    ]
    return Export.write(
        tmp_path_factory.mktemp("landscape"),
        locations=locations,
        delivery_services=services[1:],
        vans=vans,
        contain=[
            (*van[:2], barcode, rng.randint(-1, 12), rng.randint(1, 3))
            for van in vans
            for barcode, probability in stock_probabilities.items()
            if rng.random() < probability
        ],
        businesses=businesses,
        requests=make_requests(*calls),
    )


@pytest.mark.parametrize("job", ["van_reach", "nearest_stocked_van", "delivery_zones"])
def test_spatial_search_matches_brute_force(spark, landscape, job):
    assert_rows(
        getattr(analysis, job)(spark, landscape.folder),
        landscape.sql(load_sql(f"analytics/{job}")),
    )


def nearest_first_tours(export):
    model = export.model()
    requested_stops = defaultdict(set)
    for req in unique(export.requests):
        if req["op"] == "drive_van" and req["label"] in model.locations:
            requested_stops[req["id"], req["tag"]].add(req["label"])
    for key, van in model.vans.items():
        current, home, fuel, stop_number = (
            van["located_at"],
            model.home(van["id"]),
            van["fuel"],
            0,
        )
        stops = (
            requested_stops[key] - {current, home}
            if {current, home} <= model.locations.keys()
            else set()
        )
        while candidates := [
            (model.leg(current, s), s)
            for s in stops
            if model.leg(current, s) + model.leg(s, home) <= fuel
        ]:
            leg_fuel, current = min(candidates)
            fuel, stop_number = fuel - leg_fuel, stop_number + 1
            stops.remove(current)
            yield *key, stop_number, current, leg_fuel, fuel


def test_tours(spark, export):
    assert_rows(
        analysis.van_tour_plan(spark, export.folder), nearest_first_tours(export)
    )


def test_long_tours(spark, landscape):
    assert_rows(
        analysis.van_tour_plan(spark, landscape.folder), nearest_first_tours(landscape)
    )


def test_tour_with_more_stops_than_rows_per_task(spark, write_export, rows_per_task):
    rng = random.Random(9)
    locations = [
        (f"L{n}", 150 * (n % 3) + rng.randint(0, 3), rng.randint(0, 3), None)
        for n in range(45)
    ]
    export = write_export(
        locations=locations,
        delivery_services=[("s", None, "L0", None)],
        vans=[("s", 1, 9000, 0, 0, None, "L1"), ("s", 2, 12, 0, 0, None, "L0")],
        requests=make_requests(
            *(
                ("drive_van", "s", tag, label)
                for tag in (1, 2)
                for label, *_ in locations
            )
        ),
    )
    rows_per_task(16)
    assert_rows(
        analysis.van_tour_plan(spark, export.folder), nearest_first_tours(export)
    )


def test_indexed_tours_match_brute_force(spark, write_export):
    rng = random.Random(4)
    locations = [
        (f"L{n}", 90 * (n % 4) + rng.randint(0, n % 30), rng.randint(0, n % 7), None)
        for n in range(400)
    ]
    export = write_export(
        locations=locations,
        delivery_services=[("s", None, "L0", None)],
        vans=[("s", 1, 10**6, 0, 0, None, "L1"), ("s", 2, 900, 0, 0, None, "L2")],
        requests=make_requests(
            *(
                ("drive_van", "s", tag, label)
                for tag in (1, 2)
                for label, *_ in locations
            )
        ),
    )
    assert_rows(
        analysis.van_tour_plan(spark, export.folder), nearest_first_tours(export)
    )


def assert_valid_depots(export, rows):
    model = export.model()
    assert {row["long_name"] for row in rows} == {
        name
        for name, business in model.businesses.items()
        if business["location"] in model.locations
    }
    points = np.array([(row["x_coord"], row["y_coord"]) for row in rows], float)
    sites = sorted({(row["site"], row["site_x"], row["site_y"]) for row in rows})
    assert [site[0] for site in sites] == list(
        range(min(16, len(np.unique(points, axis=0))))
    )
    sq_distances = ((points[:, None] - np.array(sites)[:, 1:]) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[
        np.arange(len(rows)), [row["site"] for row in rows]
    ]
    assert np.allclose(assigned_sq_distances, sq_distances.min(axis=1))

    cells = np.minimum(
        (points - points.min(axis=0)) * 4 // np.maximum(np.ptp(points, axis=0), 1), 3
    ) @ [4, 1]
    grid_cost = sum(
        points[cells == cell].var(axis=0).sum() * (cells == cell).sum()
        for cell in set(cells)
    )
    assert assigned_sq_distances.sum() <= grid_cost + 1e-6


def test_depots_beat_grid_baseline_regardless_of_partitioning(spark, export):
    rows = collect_dicts(analysis.depot_siting(spark, export.folder))
    assert_valid_depots(export, rows)
    network = read_network(spark, export.folder)
    assert_rows(
        depots.depot_siting(
            network.replace({"businesses": network.businesses.repartition(7)})
        ),
        rows,
    )


def test_depots_with_outliers(spark, landscape):
    assert_valid_depots(
        landscape, collect_dicts(analysis.depot_siting(spark, landscape.folder))
    )


def test_depots_converge_from_poor_initialization(spark, write_export, monkeypatch):
    export = write_export(
        locations=[(f"L{n}", n, 0, None) for n in range(1000)],
        businesses=[(f"b{n}", 1, 0, f"L{n}") for n in range(1000)],
    )
    # Initialized at one end of the line, the centroids need about 60 iterations to spread along it.
    monkeypatch.setattr(
        depots, "_seeds", lambda _, count: [(float(n), 0.0) for n in range(count)]
    )
    offsets_by_site = defaultdict(list)
    for row in depots.depot_siting(
        read_network(spark, export.folder), depots=8
    ).collect():
        offsets_by_site[row.site].append(row.x_coord - row.site_x)
    cost = sum(np.square(offsets).sum() for offsets in offsets_by_site.values())
    cost_reduction = sum(
        len(offsets) * np.mean(offsets) ** 2 for offsets in offsets_by_site.values()
    )
    assert len(offsets_by_site) == 8 and cost_reduction <= 0.002 * cost


@pytest.mark.parametrize("points", [1, 5, 16])
def test_assigns_one_depot_per_point_for_small_inputs(spark, write_export, points):
    export = write_export(
        locations=[(f"L{n}", 10**6 * (n == 3) + n, -n, None) for n in range(points)],
        businesses=[(f"b{n}", 1, 0, f"L{n % points}") for n in range(40)],
    )
    assert_valid_depots(
        export, collect_dicts(analysis.depot_siting(spark, export.folder))
    )
