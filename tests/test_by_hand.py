"""Test audits and operational reports on synthetic networks against hand-computed results."""

from gridhaul.plans import reporting
from tests.exports import assert_rows, make_requests


def make_user(name, is_owner=False):
    return name, None, None, None, None, is_owner


def van(service, tag, at="yard", fuel=0, capacity=10, driver=None):
    return service, tag, fuel, capacity, 0, driver, at


def test_audit_references_reports_only_foreign_key_violations(spark, write_export):
    export = write_export(
        users=[make_user("ann"), make_user("olga", True)],
        employees=[("ann", None, None, None, None), ("Ann", None, None, None, None)],
        drivers=[("Ann", None, None, None), ("olga", None, None, None)],
        workers=[
            ("ann", ["s", None, "S", "S"], ["ann", "Ann"], None),
            ("ann ", None, [], None),
        ],
        locations=[("yard", 0, 0, None)],
        businesses=[("shop", 3, 0, "yard"), ("café", 3, 0, "Yard")],
        delivery_services=[
            ("s", None, "yard", "ann "),
            ("t", None, " yard", "Ann"),
            ("u", None, "yard", None),
        ],
        products=[("01", None, None)],
        vans=[
            van("s", 1, driver="olga"),
            van("t", 2),
            van("S", 1, at="", driver="ann"),
        ],
        contain=[("s", 1, "01", 1, 1), ("s", 2, "01", 1, 1), ("S", 1, "1", 1, 1)],
        fund=[
            ("olga", 1, None, "shop"),
            ("ann", 1, None, "café"),
            ("olga", 1, None, "cafe"),
        ],
    )
    violations = [
        ("employees", "username", "Ann", "Ann"),
        ("drivers", "username", "olga", "olga"),
        ("workers", "username", "ann ", "ann "),
        ("workers", "work_for", "ann", "S"),
        ("workers", "trainers", "ann", "Ann"),
        ("businesses", "location", "café", "Yard"),
        ("delivery_services", "home_base", "t", " yard"),
        ("delivery_services", "manager", "t", "Ann"),
        ("vans", "id", "S|1", "S"),
        ("vans", "driven_by", "S|1", "ann"),
        ("vans", "located_at", "S|1", ""),
        ("contain", "tag", "s|2|01", "2"),
        ("contain", "barcode", "S|1|1", "1"),
        ("fund", "username", "ann|café", "ann"),
        ("fund", "business", "olga|cafe", "cafe"),
    ]
    assert_rows(reporting.audit_references(spark, export.folder), violations)


def test_audit_rules_reports_violations_and_allows_valid_edge_cases(
    spark, write_export
):
    tax_ids = {"a": "T", "b": "T", "c": "t", "d": None, "e": None}
    licenses = {"a": "L", "b": "l", "c": "L", "d": None, "e": None}
    ratings = {"zero": 0, "one": 1, "five": 5, "six": 6, "none": None}
    managers = {"s": "m", "t": "m", "u": "M", "v": None, "w": None}
    export = write_export(
        users=[make_user("a", True), make_user("b"), make_user("B", True)],
        employees=[
            (name, tax_id, None, None, None) for name, tax_id in tax_ids.items()
        ],
        drivers=[
            (name, license_id, None, None) for name, license_id in licenses.items()
        ],
        workers=[("b", None, None, None), ("C", None, None, None)],
        locations=[
            ("yard", 1, 2, 2),
            ("lot", 1, 2, 2),
            ("open", 2, 1, None),
            ("pit", 1, 1, -1),
            ("shut", 2, 2, 0),
        ],
        businesses=[(name, rating, 0, "yard") for name, rating in ratings.items()],
        delivery_services=[
            (service, None, "yard", manager) for service, manager in managers.items()
        ],
        vans=[
            *(
                van("s", 1, driver="a"),
                van("t", 1, driver="a"),
                van("s", 2, driver="b"),
            ),
            *(
                van("s", 3, "lot", driver="b"),
                van("s", 4, "lot", capacity=-1),
                van("t", 5, "open", capacity=0),
            ),
        ],
        contain=[
            ("s", 1, "p", 10, 1),
            ("s", 1, "q", 1, 1),
            ("s", 2, "p", 10, 1),
            ("s", 2, "q", 0, 1),
        ],
    )
    violations_by_rule = {
        "owner_is_employee": ["a"],
        "driver_is_worker": ["b"],
        "tax_id_shared": ["a", "b"],
        "license_shared": ["a", "c"],
        "double_manager": ["m"],
        "driver_two_services": ["a"],
        "coords_shared": ["yard", "lot"],
        "overfull_location": ["yard", "pit"],
        "bad_rating": ["zero", "six"],
        "over_capacity": ["s|1", "s|4"],
        "bad_quantity": ["s|2|q"],
    }
    expected = [
        (rule, key) for rule, keys in violations_by_rule.items() for key in keys
    ]
    assert_rows(reporting.audit_rules(spark, export.folder), expected)


def test_parking_report_and_list(spark, write_export):
    export = write_export(
        locations=[("yard", 0, 0, 2), ("town", 3, 4, None), ("empty", 9, 9, 1)],
        businesses=[("shop", 3, 0, "yard"), ("café", 3, 0, "yard")],
        delivery_services=[("s", None, "yard", None), ("t", None, "yard", None)],
        vans=[
            van("s", 10),
            van("t", 9),
            van("ghost", 9),
            van("s", 1, "town"),
            van("s", 2, "nowhere"),
        ],
    )
    report = [
        ("yard", 2, 3, 2, 2, 2, 2, -1),
        ("town", None, 1, 0, 0, 0, 0, None),
        ("empty", 1, 0, 0, 0, 0, 0, 1),
    ]
    assert_rows(reporting.parking_report(spark, export.folder), report)
    yard_rows = [
        ("yard", 1, "ghost", 9, False),
        ("yard", 2, "t", 9, False),
        ("yard", 3, "s", 10, True),
    ]
    assert_rows(
        reporting.parking_list(spark, export.folder),
        [*yard_rows, ("town", 1, "s", 1, False)],
    )


def test_stranded_vans_excludes_van_with_exactly_enough_fuel(spark, write_export):
    export = write_export(
        locations=[("yard", 0, 0, None), ("town", 3, 4, None), ("twin", 0, 0, None)],
        delivery_services=[("s", None, "yard", None), ("t", None, "nowhere", None)],
        vans=[
            *(
                van("s", 1, "town", fuel=6),
                van("s", 2, "town", fuel=5),
                van("s", 3, fuel=-1),
                van("s", 4, "twin"),
            ),
            *(van("s", 5, "nowhere", fuel=99), van("t", 1, "nowhere"), van("ghost", 1)),
        ],
        contain=[("s", 2, "p", 3, 7), ("s", 2, "q", -1, 2)],
    )
    no_route_rows = [
        ("s", 5, "nowhere", 99, None, None, 0),
        ("ghost", 1, "yard", 0, None, None, 0),
    ]
    low_fuel_rows = [("s", 2, "town", 5, 6, 1, 19), ("s", 4, "twin", 0, 1, 1, 0)]
    assert_rows(
        reporting.stranded_vans(spark, export.folder), low_fuel_rows + no_route_rows
    )


def test_purchase_offers_rank_by_price_then_service_then_tag(spark, write_export):
    export = write_export(
        businesses=[
            ("shop", 3, 0, "yard"),
            ("café", 3, 0, "yard"),
            ("far", 3, 0, "Yard"),
        ],
        vans=[van("a", 1), van("Z", 10), van("Z", 9), van("a", 2, "town")],
        contain=[
            *(
                ("a", 1, "p", 1, 5),
                ("Z", 10, "p", 2, 5),
                ("Z", 9, "p", 4, 5),
                ("a", 2, "p", 8, 1),
            ),
            *(("a", 1, "q", 1, -1), ("Z", 9, "q", 0, -9), ("Z", 10, "q", 2, 0)),
        ],
    )
    offers = [("p", 3, 7, "Z", 9, 5, 4), ("q", 2, 3, "a", 1, -1, 1)]
    expected = [(buyer, *offer) for buyer in ("shop", "café") for offer in offers]
    assert_rows(reporting.purchase_offers(spark, export.folder), expected)


def test_any_payload_line_blocks_removal(spark, write_export):
    export = write_export(
        drivers=[(name, None, None, None) for name in ("idle", "free", "tied")],
        products=[("p", None, None), ("P", None, None), ("q", None, None)],
        vans=[
            van("s", tag, driver=name)
            for tag, name in enumerate(["tied", "tied", "free", "free"])
        ],
        contain=[("s", 0, "p", 0, 1), ("ghost", 1, "q", 1, 1)],
    )
    expected = [
        ("product", "P", None, 0),
        ("driver", "idle", None, 0),
        ("driver", "free", None, 2),
    ]
    assert_rows(
        reporting.removal_candidates(spark, export.folder),
        expected + [("van", "s", n, 0) for n in (1, 2, 3)],
    )


def test_manager_candidates_work_for_one_service_and_rank_by_experience(
    spark, write_export
):
    export = write_export(
        employees=[
            (name, None, None, years, None)
            for name, years in {"a": 3, "Z": 3, "old": 9, "new": -1}.items()
        ],
        workers=[
            ("a", ["s", "s", None], None, ["x", "x", None, "X"]),
            *(
                (name, ["s"], None, None)
                for name in ("Z", "old", "new", "unlisted", "boss")
            ),
            *(
                ("busy", ["s", "ghost"], None, None),
                ("lost", ["S"], None, None),
                ("idle", None, None, None),
            ),
        ],
        delivery_services=[("s", None, "yard", "boss"), ("t", None, "yard", "old")],
    )
    ranking = [
        ("old", 9, 0, True),
        ("Z", 3, 0, False),
        ("a", 3, 2, False),
        ("new", -1, 0, False),
    ]
    expected = [
        ("s", *row, rank)
        for rank, row in enumerate([*ranking, ("unlisted", None, 0, False)], start=1)
    ]
    assert_rows(reporting.manager_candidates(spark, export.folder), expected)
