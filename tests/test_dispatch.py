"""Test dispatch plans by running them through the sequential reference model, which must accept every step."""

from collections import Counter
from itertools import groupby
from operator import itemgetter

import pytest

from gridhaul.plans import analysis
from tests.exports import assert_rows, make_requests, collect_dicts
from tests.sequential import unique


def requested_packages(export):
    model, demand = export.model(), Counter()
    for request in unique(export.requests):
        has_valid_keys = (
            request["long_name"] in model.businesses
            and request["barcode"] in model.products
        )
        if (
            request["op"] == "purchase_product"
            and has_valid_keys
            and (request["quantity"] or 0) > 0
        ):
            demand[request["long_name"], request["barcode"]] += request["quantity"]
    return demand


def execute_plan(export, plan, vans_reversed=False):
    """Run the plan on the model and return the quantity sold per (business, product) and the total fuel used."""
    model = export.model()
    sold = Counter()
    fuel_used = 0
    steps = sorted(plan, key=lambda step: (step["trip"], step["step"]))
    steps = sorted(
        steps, key=lambda step: (step["id"], step["tag"]), reverse=vans_reversed
    )
    trips = (
        list(trip) * times
        for (*_, times), trip in groupby(
            steps, itemgetter("id", "tag", "trip", "times")
        )
    )
    for step in (step for trip in trips for step in trip):
        result = model.call(step)
        assert result["outcome"] == "accepted", step
        assert result["receipt"].get("fuel_used") == step["fuel_used"]
        fuel_used += step["fuel_used"] or 0
        if step["op"] == "purchase_product":
            sold[step["long_name"], step["barcode"]] += step["quantity"]
    return sold, fuel_used


@pytest.mark.parametrize("vans_reversed", [False, True])
def test_plan_for_edge_case_network_is_valid_in_any_van_order(
    spark, tangled, vans_reversed
):
    sold, _ = execute_plan(
        tangled,
        collect_dicts(analysis.dispatch_plan(spark, tangled.folder)),
        vans_reversed,
    )
    assert sold and sold <= requested_packages(tangled)


def test_plan_sells_more_and_uses_less_fuel_than_request_log(spark, medium):
    sold, fuel_used = execute_plan(
        medium, collect_dicts(analysis.dispatch_plan(spark, medium.folder))
    )
    accepted = [
        request for request in medium.replayed()[1] if request["outcome"] == "accepted"
    ]
    assert sold <= requested_packages(medium)
    assert sold.total() >= 0.9 * requested_packages(medium).total()
    assert sold.total() > sum(
        request["quantity"]
        for request in accepted
        if request["op"] == "purchase_product"
    )
    assert (
        fuel_used
        < sum(request["receipt"].get("fuel_used", 0) for request in accepted) / 2
    )


def test_order_is_filled_from_stock_first_then_split_across_trips(spark, write_export):
    export = write_export(
        locations=[("yard", 0, 0, 1), ("town", 3, 4, 2)],
        delivery_services=[("s", None, "yard", None)],
        vans=[("s", 1, 0, 10, 0, None, "yard"), ("s", 2, 0, 4, 0, None, "town")],
        contain=[("s", 2, "p", 4, 7)],
        products=[("p", None, None)],
        businesses=[("shop", 3, 0, "town")],
        requests=make_requests(*[("purchase_product", "shop", None, None, "p", 9)] * 2),
    )
    plan = collect_dicts(analysis.dispatch_plan(spark, export.folder))
    sales = sorted(
        (step["tag"], step["trip"], step["quantity"])
        for step in plan
        if step["op"] == "purchase_product"
    )
    assert sales == [(1, 2, 10), (1, 3, 4), (2, 0, 4)]
    assert execute_plan(export, plan) == ({("shop", "p"): 18}, 24)


# (capacity, fuel, cargo, order quantity, expected trips) for a van at its home base and a buyer 6 fuel units away.
CASES = {
    "larger than the van": (10, 0, None, 11, 2),
    "a very large van": (50_000, 0, None, 50_000, 1),
    "very many loads": (2, 0, None, 5001, 2501),
    "cargo aboard": (10, 12, 10, 10, 1),
    "cargo and then more": (10, 0, 10, 15, 2),
    "a negative line": (10, 0, -4, 12, 2),
}


def test_trip_load_is_limited_only_by_van_capacity(spark, write_export):
    x_coords = {name: 1000 * index for index, name in enumerate(CASES)}
    export = write_export(
        locations=[
            row
            for name, x in x_coords.items()
            for row in ((f"{name} yard", x, 0, 2), (name, x + 3, 4, 1))
        ],
        delivery_services=[(name, None, f"{name} yard", None) for name in CASES],
        vans=[
            (name, 1, fuel, capacity, 0, None, f"{name} yard")
            for name, (capacity, fuel, *_) in CASES.items()
        ]
        + [("cargo and then more", 2, 0, 1, 0, None, "cargo and then more yard")],
        contain=[
            (name, 1, name, cargo, 7)
            for name, (_, _, cargo, *_) in CASES.items()
            if cargo
        ],
        products=[(name, None, None) for name in CASES],
        businesses=[(name, 3, 0, name) for name in CASES],
        requests=make_requests(
            *(
                ("purchase_product", name, None, None, name, case[3])
                for name, case in CASES.items()
            )
        ),
    )
    plan = collect_dicts(analysis.dispatch_plan(spark, export.folder))
    for name, (*_, quantity, trips) in CASES.items():
        assert execute_plan(export, [step for step in plan if step["id"] == name]) == (
            {(name, name): quantity},
            12 * trips,
        )
    assert {step["op"] for step in plan if step["id"] == "cargo aboard"} == {
        "drive_van",
        "purchase_product",
    }


def test_shortfall_reports_undeliverable_quantity_after_selling_local_stock(
    spark, write_export
):
    export = write_export(
        locations=[("yard", 0, 0, 1), ("full", 3, 4, 1), ("open", 4, 3, None)],
        delivery_services=[("s", None, "yard", None)],
        vans=[
            ("s", 1, 0, 10, 0, None, "yard"),
            ("s", 2, 0, 4, 0, None, "full"),
            ("s", 3, 0, 4, 0, None, "full"),
        ],
        contain=[("s", 1, "p", 10, 7), ("s", 2, "p", 4, 7), ("s", 3, "p", 3, 7)],
        products=[("p", None, None)],
        businesses=[
            ("shop", 3, 0, "full"),
            ("kiosk", 3, 0, "open"),
            ("lost", 3, 0, "nowhere"),
        ],
        requests=make_requests(
            *(
                ("purchase_product", name, None, None, "p", 15)
                for name in ("shop", "kiosk", "lost")
            )
        ),
    )
    unfilled_orders = [("shop", "p", "full", 15, 8), ("lost", "p", "nowhere", 15, 15)]
    assert_rows(analysis.dispatch_shortfall(spark, export.folder), unfilled_orders)
