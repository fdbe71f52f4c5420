"""However long a chain of outcomes that decide each other, a batch takes few passes and gives the sequential result."""

import random

import pytest

from gridhaul.changes import settlement
from gridhaul.plans.steps import apply_request_log
from tests.exports import assert_rows, assert_tables, make_requests

YARD = [("yard", 0, 0, None)]


def changing_role(size):
    calls = [
        ("add_driver_role", "ann", "L1", "van", 0),
        ("remove_driver_role", "ann"),
    ] * (size // 2)
    return calls, {"employees": [("ann", None, None, None, None)]}


def handovers(size):
    """Each handover frees the driver of the next."""
    return [("takeover_van", f"d{n}", f"s{n}", 1) for n in range(size)], {
        "drivers": [(f"d{n}", None, None, None) for n in range(size + 1)],
        "vans": [(f"s{n}", 1, 0, 0, 0, f"d{n + 1}", "yard") for n in range(size)],
    }


def full_lots(size):
    """Each van aims at the place that the one before it has just left."""
    return [("drive_van", "s", n, f"lot{n}") for n in range(size)], {
        "locations": YARD + [(f"lot{n}", n, 1, 1) for n in range(size + 1)],
        "delivery_services": [("s", None, "yard", None)],
        "vans": [("s", n, 10**6, 0, 0, None, f"lot{n + 1}") for n in range(size)],
    }


def crowded_markets(size):
    """A few vans circle among markets that have room for only some of them."""
    rng = random.Random(1)
    return [
        ("drive_van", "s", rng.randrange(9), f"market{rng.randrange(5)}")
        for _ in range(size)
    ], {
        "locations": YARD + [(f"market{n}", n, 1, 2) for n in range(5)],
        "delivery_services": [("s", None, "yard", None)],
        "vans": [
            ("s", n, 150 * n + 50, 0, 0, None, f"market{n // 2}") for n in range(9)
        ],
    }


def restless_staff(size):
    rng = random.Random(0)
    ops = ["hire_employee", "fire_employee", "manage_service"]
    return [(rng.choice(ops), rng.choice(["ann", "bob"]), "s") for _ in range(size)], {
        "workers": [("ann", None, None, None), ("bob", None, None, None)],
        "delivery_services": [("s", None, "yard", None)],
    }


def clashing_vans(size):
    """Each new van clashes with the one before, on its driver and on its key in turn."""
    return [
        ("add_van", f"s{(n + 1) // 2}", 1, 0, 0, 0, f"d{n // 2}") for n in range(size)
    ], {
        "drivers": [(f"d{n}", None, None, None) for n in range(size)],
        "delivery_services": [(f"s{n}", None, "yard", None) for n in range(size)],
    }


def product_in_use(size):
    """A product can be loaded only because it could not be removed while it was last aboard."""
    calls = [
        ("load_van", "s", 1, "p", 2, 5),
        ("remove_product", "p"),
        ("purchase_product", "shop", "s", 1, "p", 2),
    ]
    return calls * (size // 3), {
        "delivery_services": [("s", None, "yard", None)],
        "vans": [("s", 1, 0, 9, 0, None, "yard")],
        "products": [("p", None, None)],
        "businesses": [("shop", 3, 0, "yard")],
    }


@pytest.fixture
def at_most_passes(caplog):
    """Fail as soon as a batch takes one pass too many."""

    def limit(passes):
        def check(_):
            assert len(caplog.records) < passes, caplog.messages
            return True

        caplog.set_level("INFO", settlement.__name__)
        return caplog.filtering(check)

    return limit


def assert_matches_model(spark, write_export, calls, tables):
    export = write_export(requests=make_requests(*calls), **tables)
    applied, (model, judged) = (
        apply_request_log(spark, export.folder, {call[0] for call in calls}),
        export.replayed(),
    )
    assert_rows(applied.outcomes, judged)
    assert_tables(applied.changed, model, applied.changed)


@pytest.mark.parametrize(
    "chain",
    [
        changing_role,
        handovers,
        full_lots,
        crowded_markets,
        restless_staff,
        clashing_vans,
        product_in_use,
    ],
)
def test_a_long_chain_takes_few_passes(spark, write_export, at_most_passes, chain):
    with at_most_passes(10):
        assert_matches_model(spark, write_export, *chain(5000))


def test_a_chain_longer_than_a_task_takes_a_pass_per_stretch(
    spark, write_export, at_most_passes, rows_per_task
):
    rows_per_task(400)
    with at_most_passes(10):
        assert_matches_model(spark, write_export, *restless_staff(1000))


def test_walks_agree_with_the_rules_on_a_tangle_of_all_operations(
    spark, tangled, at_most_passes, monkeypatch
):
    monkeypatch.setattr(settlement, "_PLAIN_PASSES", 1)
    with at_most_passes(6):
        assert_rows(
            apply_request_log(spark, tangled.folder).outcomes, tangled.replayed()[1]
        )
