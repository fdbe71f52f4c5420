"""Scenario tests with hand-computed expected results. All personal data is synthetic."""

from datetime import date

import pytest

from gridhaul.changes.batch import apply_requests
from gridhaul.changes.intake import requests_from_calls
from gridhaul.network import Network
from gridhaul.plans import reporting
from gridhaul.plans.steps import apply_request_log
from gridhaul.reports import fleet
from gridhaul.sources.tables import read_network, read_requests
from tests.exports import assert_rows, make_requests

BORN, HIRED = date(1990, 1, 1), date(2026, 1, 15)


def outcomes(applied):
    return [row.outcome for row in applied.outcomes.orderBy("seq").collect()]


def test_fuel_required_between_locations(spark, write_export):
    export = write_export(
        locations=[
            ("a", 0, 0, None),
            ("b", 3, 4, None),
            ("c", -1, -1, None),
            ("twin", 0, 0, 1),
        ]
    )
    legs = [("a", "b", 6), ("c", "a", 2), ("a", "twin", 1), ("a", "a", 0)]
    legs += [("?", "?", 0), ("a", "?", None), (None, None, None)]
    trips = spark.createDataFrame(
        [leg[:2] for leg in legs], "departure string, arrival string"
    )
    assert_rows(fleet.fuel_required(read_network(spark, export.folder), trips), legs)


def test_rejected_request_does_not_reserve_unique_keys(spark):
    employees = [("u1", "t1"), ("u2", "t1"), ("u2", "t2"), ("u2", "t3")]
    calls = [
        ("add_employee", name, "A", "B", "C", BORN, tax_id, HIRED, 0, 0)
        for name, tax_id in employees
    ]
    applied = apply_requests(
        Network.empty(spark), requests_from_calls(spark, calls), ["add_employee"]
    )
    assert outcomes(applied) == [
        "accepted",
        "tax_id_taken",
        "accepted",
        "username_taken",
    ]


def test_payload_line_retains_price_until_sold_out(spark, write_export):
    export = write_export(
        delivery_services=[("s", None, "yard", None)],
        vans=[("s", 1, 0, 10, 0, None, "yard")],
        products=[("p", None, None)],
        businesses=[("shop", 3, 0, "yard")],
        requests=make_requests(
            *(
                ("load_van", "s", 1, "p", quantity, price)
                for quantity, price in [(6, 2), (7, 3), (4, 4)]
            ),
            *(
                ("purchase_product", "shop", "s", 1, "p", quantity)
                for quantity in (6, 7, 4, 1)
            ),
            ("load_van", "s", 1, "p", 1, 9),
        ),
    )
    applied = apply_request_log(spark, export.folder, ["load_van", "purchase_product"])
    assert outcomes(applied) == [
        *("accepted", "over_capacity", "accepted"),
        *("accepted", "low_stock", "accepted", "low_stock"),
        "accepted",
    ]
    assert_rows(applied.after.contain, [("s", 1, "p", 1, 9)])
    assert_rows(applied.after.businesses, [("shop", 3, 20, "yard")])


def test_drive_frees_parking_space_and_accepts_exact_fuel(spark, write_export):
    export = write_export(
        locations=[("yard", 0, 0, None), ("lot", 3, 4, 1)],
        delivery_services=[("s", None, "yard", None)],
        vans=[
            ("s", 1, 6, 0, 0, None, "lot"),
            ("s", 2, 12, 0, 0, None, "yard"),
            ("s", 3, 11, 0, 0, None, "yard"),
        ],
        requests=make_requests(
            *(
                ("drive_van", "s", *args)
                for args in [(2, "lot"), (1, "yard"), (3, "lot"), (2, "lot")]
            )
        ),
    )
    applied = apply_request_log(spark, export.folder, ["drive_van"])
    assert outcomes(applied) == ["no_space", "accepted", "low_fuel", "accepted"]
    vans = applied.after.vans.select("tag", "fuel", "located_at")
    assert_rows(vans, [(1, 0, "yard"), (2, 6, "lot"), (3, 11, "yard")])


def test_driver_can_change_service_after_last_van_is_reassigned(spark, write_export):
    export = write_export(
        drivers=[("d1", None, None, None), ("d2", None, None, None)],
        vans=[("a", 1, 0, 0, 0, "d1", "yard"), ("b", 1, 0, 0, 0, None, "yard")],
        requests=make_requests(
            *(
                ("takeover_van", *args, 1)
                for args in [("d1", "b"), ("d2", "a"), ("d1", "b")]
            )
        ),
    )
    assert outcomes(apply_request_log(spark, export.folder, ["takeover_van"])) == [
        "drives_elsewhere",
        "accepted",
        "accepted",
    ]


def test_null_username_requires_at_least_one_user_in_role(spark, write_export):
    export = write_export(
        locations=[("yard", 0, 0, None)],
        employees=[("w", None, None, None, None), ("d", None, None, None, None)],
        vans=[("old", 1, 0, 0, 0, "gone", "yard")],
        requests=make_requests(
            ("add_service", "s", "S", "yard", None),
            ("add_worker_role", "w"),
            ("add_service", "s", "S", "yard", None),
            ("manage_service", None, "s"),
            ("hire_employee", "w", "s"),
            ("manage_service", None, "s"),
            ("takeover_van", None, "old", 1),
            ("add_driver_role", "d", "L", "goods", 0),
            ("takeover_van", None, "old", 1),
            ("remove_driver_role", "d"),
            ("takeover_van", None, "old", 1),
        ),
    )
    assert outcomes(apply_request_log(spark, export.folder)) == [
        *("not_worker", "accepted", "accepted"),
        *("not_hired", "accepted", "accepted"),
        *("not_driver", "accepted", "accepted", "accepted", "not_driver"),
    ]


def test_drive_is_accepted_after_missing_locations_are_added(spark, write_export):
    drive = ("drive_van", "s", 1, "town")
    export = write_export(
        locations=[("town", 0, 0, None)],
        delivery_services=[("s", None, "yard", None)],
        vans=[("s", 1, 8, 0, 0, None, "field")],
        requests=make_requests(
            drive,
            ("add_location", "field", 3, 4, 0),
            drive,
            ("add_location", "yard", 1, 1, 0),
            drive,
        ),
    )
    applied = apply_request_log(spark, export.folder, ["add_location", "drive_van"])
    assert outcomes(applied) == [
        "no_route",
        "accepted",
        "no_route",
        "accepted",
        "accepted",
    ]
    assert_rows(applied.after.vans.select("fuel", "located_at"), [(2, "town")])


def test_location_report_sorts_vans_by_tag_and_repeats_them_per_service(
    spark, write_export
):
    parked_vans = [
        ("b", 2, "one"),
        ("a", 10, "one"),
        ("a", 2, "one"),
        ("a", 9000, "one"),
        ("a", -5000, "one"),
    ]
    parked_vans += [("a", 1, "two")]
    export = write_export(
        locations=[("one", 0, 0, None), ("two", 1, 0, 5), ("empty", 2, 0, 5)],
        businesses=[("shop", 1, 0, "two")],
        delivery_services=[("a", "A", "two", None), ("b", "B", "two", None)],
        vans=[
            (service, tag, 0, 0, 0, None, label) for service, tag, label in parked_vans
        ],
    )
    assert_rows(
        reporting.location_report(spark, export.folder),
        [
            ("one", None, 0, 0, None, 5, "a-5000,a2,b2,a10,a9000", None),
            ("two", "shop", 1, 0, 5, 2, "a1,a1", 3),
        ],
    )


def test_call_with_missing_arguments_raises(spark):
    with pytest.raises(ValueError, match="remove_van takes id, tag"):
        requests_from_calls(spark, [("remove_van", "s")])


def test_unknown_operation_raises(spark, blank):
    with pytest.raises(ValueError, match="fly_van"):
        apply_requests(
            read_network(spark, blank.folder),
            read_requests(spark, blank.folder),
            ["fly_van"],
        )
