"""Multi-operation jobs match the results derived from the sequential model's log and tables."""

from collections import Counter, defaultdict, deque

import pytest

from gridhaul.changes.operations import DELIVERY_OPS
from gridhaul.plain_sql import load_sql
from gridhaul.plans import mixed_ops
from gridhaul.plans.steps import apply_request_log
from gridhaul.reports import aftermath, standard
from gridhaul.sources.store import VersionedStore
from tests.exports import assert_rows, assert_tables, make_requests
from tests.sequential import non_null_set


def accepted(results, *ops):
    return [req for req in results if req["outcome"] == "accepted" and req["op"] in ops]


def van_of(row):
    return row["id"], row["tag"]


def test_onboard_people(spark, export, output):
    ops = [
        "add_owner",
        "add_employee",
        "add_driver_role",
        "add_worker_role",
        "remove_driver_role",
    ]
    model, _ = export.replayed(ops)
    existing_users = export.model().users
    expected = [
        (
            name,
            model.users.get(name, {}).get("is_owner", False),
            *(
                name in table
                for table in (model.employees, model.drivers, model.workers)
            ),
            model.employees.get(name, {}).get("tax_id"),
            model.drivers.get(name, {}).get("license_id"),
            name in model.users and name not in existing_users,
        )
        for name in {*model.users, *model.employees, *model.drivers, *model.workers}
    ]
    assert_rows(mixed_ops.onboard_people(spark, export.folder, output), expected)
    assert_tables(
        VersionedStore(spark, output).tables(),
        model,
        ["users", "employees", "drivers", "workers"],
    )


def test_staffing_changes(spark, export, output):
    model, results = export.replayed(
        ["add_service", "hire_employee", "fire_employee", "manage_service"]
    )
    hires, fires = (
        Counter(req["id"] for req in accepted(results, op))
        for op in ("hire_employee", "fire_employee")
    )
    before = Counter(
        service
        for worker in export.tables["workers"]
        for service in non_null_set(worker["work_for"])
    )
    expected = []
    for key, service in model.delivery_services.items():
        staff = [name for name in model.workers if key in model.employers(name)]
        payroll = sum(
            model.employees.get(name, {}).get("salary") or 0 for name in staff
        )
        assert len(staff) == before[key] + hires[key] - fires[key]
        expected.append(
            (
                key,
                service["manager"],
                before[key],
                hires[key],
                fires[key],
                len(staff),
                payroll,
            )
        )
    assert_rows(mixed_ops.staffing_changes(spark, export.folder, output), expected)
    assert_tables(
        VersionedStore(spark, output).tables(), model, ["workers", "delivery_services"]
    )


def test_fleet_changes(spark, export, output):
    model, _ = export.replayed(
        [
            "add_driver_role",
            "add_van",
            "takeover_van",
            "remove_van",
            "remove_driver_role",
        ]
    )
    van_counts = Counter(van["driven_by"] for van in model.rows("vans"))
    expected = [
        driver
        | {
            "num_vans": van_counts[name],
            "service_id": min(model.driven(name), default=None),
        }
        for name, driver in model.drivers.items()
    ]
    assert_rows(mixed_ops.fleet_changes(spark, export.folder, output), expected)
    assert_tables(VersionedStore(spark, output).tables(), model, ["drivers", "vans"])


def test_catalog_changes(spark, export, output):
    model, results = export.replayed(["add_product", "remove_product"])
    added_seqs = {
        req["barcode"]: req["seq"] for req in accepted(results, "add_product")
    }
    expected = [
        product | {"added_seq": added_seqs.get(barcode)}
        for barcode, product in model.products.items()
    ]
    assert_rows(mixed_ops.catalog_changes(spark, export.folder, output), expected)
    assert_tables(VersionedStore(spark, output).tables(), model, ["products"])


def test_payload_merge(spark, export, output):
    model, _ = export.replayed(DELIVERY_OPS)
    old, new = (
        {key: (line["quantity"], line["price"]) for key, line in state.contain.items()}
        for state in (export.model(), model)
    )

    def classify(key):
        if key in old and key in new:
            return "unchanged" if old[key] == new[key] else "updated"
        return "deleted" if key in old else "inserted"

    expected = [
        (*key, *old.get(key, (None, None)), *new.get(key, (None, None)), classify(key))
        for key in old | new
    ]
    assert_rows(mixed_ops.payload_merge(spark, export.folder, output), expected)
    assert_tables(VersionedStore(spark, output).tables(), model, ["contain"])


@pytest.mark.parametrize(
    "stages", [DELIVERY_OPS, ("drive_van", "purchase_product", "load_van")]
)
def test_delivery_cycle(spark, tangled, output, stages):
    model = tangled.model()
    results = [
        req | {"stage": stage}
        for stage, op in enumerate(stages, 1)
        for req in model.run(tangled.requests, [op])
    ]
    counts = Counter(map(van_of, accepted(results, *stages)))
    expected = [
        van | {"aboard": model.aboard(*key), "accepted_requests": counts[key]}
        for key, van in model.vans.items()
    ]
    assert_rows(
        mixed_ops.delivery_cycle(spark, tangled.folder, output, stages), expected
    )
    tables = VersionedStore(spark, output).tables()
    assert_tables(tables, model, ["vans", "contain", "businesses", "drivers"])
    assert_rows(tables["ledger"], results)


def test_delivery_cycle_rejects_duplicate_stages(spark, tangled):
    with pytest.raises(ValueError, match="only one stage"):
        mixed_ops.delivery_cycle(
            spark, tangled.folder, stages=["load_van", "drive_van", "load_van"]
        )


def test_sales_ledger(spark, export):
    _, results = export.replayed(DELIVERY_OPS)
    expected = [
        req | req["receipt"] | {"sale_date": req["issued_at"].date()}
        for req in accepted(results, "purchase_product")
    ]
    assert_rows(mixed_ops.sales_ledger(spark, export.folder), expected)


def test_trip_ledger(spark, export):
    model, results = export.replayed(["takeover_van", "refuel_van", "drive_van"])
    completed_tours, expected = Counter(), []
    for req in accepted(results, "drive_van"):
        trip = req["receipt"]
        extra_columns = {
            "driver": trip["driven_by"],
            "arrival": req["label"],
            "fuel_left": trip["fuel"],
        }
        expected.append(
            req | trip | extra_columns | {"tour": 1 + completed_tours[van_of(req)]}
        )
        completed_tours[van_of(req)] += req["label"] == model.home(req["id"])
    assert_rows(mixed_ops.trip_ledger(spark, export.folder), expected)


def test_van_driver_history(spark, export):
    _, results = export.replayed(["takeover_van"])
    periods = {
        van_of(van): [van | {"period_number": 1}] for van in export.tables["vans"]
    }
    for req in accepted(results, "takeover_van"):
        current_period = periods[van_of(req)][-1]
        if req["username"] != current_period["driven_by"]:
            current_period["to_seq"] = req["seq"]
            next_period = {
                "period_number": current_period["period_number"] + 1,
                "from_seq": req["seq"],
            }
            periods[van_of(req)].append(req["receipt"] | next_period)
    expected = [period for van_periods in periods.values() for period in van_periods]
    assert_rows(mixed_ops.van_driver_history(spark, export.folder), expected)


def test_owner_debt_history(spark, export):
    opening, (_, results) = export.model(), export.replayed(["purchase_product"])
    debt, charges = Counter(), defaultdict(list)
    for owner, business in opening.fund:
        if (
            opening.users.get(owner, {}).get("is_owner")
            and business in opening.businesses
        ):
            debt[owner] += opening.businesses[business]["spent"]
            for req in results:
                if req["long_name"] == business and req["receipt"]:
                    charges[owner, req["issued_at"].date()].append(
                        req["receipt"]["amount"]
                    )
    expected = []
    for (owner, day), amounts in sorted(charges.items()):
        debt[owner] += sum(amounts)
        expected.append((owner, day, len(amounts), sum(amounts), debt[owner]))
    assert_rows(mixed_ops.owner_debt_history(spark, export.folder), expected)


def test_service_reconciliation(spark, export):
    opening, (closing, results) = export.model(), export.replayed(DELIVERY_OPS)
    totals = defaultdict(Counter)
    for name, state in (("opening", opening), ("closing", closing)):
        for van in state.rows("vans"):
            totals[van["id"]][f"{name}_fuel"] += van["fuel"]
        for line in state.rows("contain"):
            totals[line["id"]][f"{name}_value"] += (
                line["quantity"] * line["price"] * (van_of(line) in state.vans)
            )
    for req in accepted(results, *DELIVERY_OPS):
        receipt = req["receipt"]
        totals[req["id"]].update(
            loaded_value=(
                req["quantity"] * receipt["price"] if req["op"] == "load_van" else 0
            ),
            fuel_added=req["fuel"] if req["op"] == "refuel_van" else 0,
            sold_value=receipt.get("amount", 0),
            fuel_used=receipt.get("fuel_used", 0),
        )
    report = mixed_ops.service_reconciliation(spark, export.folder)
    metrics = report.columns[1:]
    assert_rows(
        report,
        [
            (key, *(totals[key][name] for name in metrics))
            for key in opening.delivery_services
        ],
    )
    balance_check = "opening_value + loaded_value - sold_value = closing_value"
    assert report.where(
        f"not ({balance_check} and opening_fuel + fuel_added - fuel_used = closing_fuel)"
    ).isEmpty()


def test_incremental_refresh_matches_full_recompute_and_is_idempotent(
    spark, export, output, write_export
):
    model, _ = export.replayed(DELIVERY_OPS)
    expected = write_export(**model.tables()).sql(load_sql("reports/product_report"))
    for _ in range(2):
        assert_rows(
            mixed_ops.refresh_product_report(spark, export.folder, output), expected
        )
        assert VersionedStore(spark, output).numbers() == [1, 2, 3]


def test_merging_batch_into_report_is_idempotent(spark, tangled):
    applied = apply_request_log(spark, tangled.folder, DELIVERY_OPS)
    merged = aftermath.refreshed_product_report(
        standard.product_report(applied.before), applied
    )
    assert_rows(
        aftermath.refreshed_product_report(merged, applied),
        standard.product_report(applied.after).collect(),
    )


def test_refresh_includes_late_arriving_request(spark, write_export, output):
    tables = {
        "delivery_services": [("s", None, "yard", None)],
        "vans": [("s", 1, 0, 20, 0, None, "yard")],
        "products": [("p", "salt", 1)],
    }
    requests = make_requests(
        ("load_van", "s", 1, "p", 5, 3), ("load_van", "s", 1, "p", 7, 3)
    )
    for received, available in ((requests[1:], 7), (requests, 12)):
        report = mixed_ops.refresh_product_report(
            spark, write_export(**tables, requests=received).folder, output
        )
        assert_rows(report, [("salt", "yard", available, 3, 3)])


def test_stock_aging(spark, export):
    lots = []
    fifo_queues = defaultdict(deque)
    vans = export.model().vans
    as_of_date = max(req["issued_at"] for req in export.requests).date()
    opening = [
        line | {"seq": None}
        for line in export.tables["contain"]
        if (line["id"], line["tag"]) in vans
    ]
    results = export.replayed(DELIVERY_OPS)[1]
    for row in [line for line in opening if line["quantity"] > 0] + accepted(
        results, "load_van"
    ):
        load_date = row["issued_at"].date() if "issued_at" in row else None
        lots.append(
            row
            | {
                "load_seq": row["seq"],
                "load_date": load_date,
                "packages": row["quantity"],
                "takers": [],
            }
        )
        fifo_queues[row["id"], row["tag"], row["barcode"]].extend(
            [lots[-1]] * row["quantity"]
        )
    for row in [line for line in opening if line["quantity"] < 0] + accepted(
        results, "purchase_product"
    ):
        packages = fifo_queues[row["id"], row["tag"], row["barcode"]]
        for _ in range(min(abs(row["quantity"]), len(packages))):
            packages.popleft()["takers"].append(row.get("issued_at"))
    for lot in lots:
        days = [
            (sold_at.date() - (lot["load_date"] or as_of_date)).days
            for sold_at in lot["takers"]
            if sold_at
        ]
        withdrawals = lot["takers"]
        lot.update(
            written_off=withdrawals.count(None),
            sold=len(days),
            remaining=lot["packages"] - len(withdrawals),
        )
        if lot["load_date"]:
            lot["days_to_sell"] = sum(days) / len(days) if days else None
            lot["age_days"] = (
                (as_of_date - lot["load_date"]).days if lot["remaining"] else None
            )
    assert_rows(mixed_ops.stock_aging(spark, export.folder), lots)
