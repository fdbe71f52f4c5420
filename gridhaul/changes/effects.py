"""Build the updated tables from a batch's ledger.

Every table is derived from the same ledger, so a request takes effect in all of them or in none.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhaul.changes.ledger import Ledger
from gridhaul.changes.operations import case_by_operation, get_written_tables
from gridhaul.network import Network
from gridhaul.operators.joins import (
    get_latest_records,
    skew_join,
    merge_changes,
    union_all,
)
from gridhaul.schema import LINE_KEY, SNAPSHOT_SCHEMAS, VAN_KEY

AMOUNT = "quantity * line.price"
_EMPTY_ARRAY = "cast(array() as array<string>)"

# Column overrides for inserted rows. Other columns default to the request argument of the same name.
_NEW_ROWS = {
    "add_owner": {"users": {"is_owner": "true"}},
    "add_employee": {"users": {"is_owner": "false"}, "employees": {}},
    "add_driver_role": {"drivers": {"successful_trips": "experience"}},
    "add_worker_role": {
        "workers": dict.fromkeys(
            ["work_for", "trainers", "certifications"], _EMPTY_ARRAY
        )
    },
    "add_location": {"locations": {}},
    "add_business": {"businesses": {"location": "label"}},
    "start_funding": {"fund": {"business": "long_name"}},
    "add_service": {"delivery_services": {"home_base": "label", "manager": "username"}},
    "add_product": {"products": {}},
}

# Van columns updated by each operation.
VAN_UPDATES = {
    "add_van": {
        "fuel": "fuel",
        "capacity": "capacity",
        "sales": "sales",
        "driven_by": "username",
        "located_at": "service.home_base",
    },
    "takeover_van": {"driven_by": "username"},
    "refuel_van": {"fuel": "van.fuel + fuel"},
    "drive_van": {"located_at": "label", "fuel": "van.fuel - leg"},
    "purchase_product": {"sales": f"van.sales + {AMOUNT}"},
    "remove_van": {},
}

# Payload line columns updated by each operation. A line keeps its price until it sells out.
LINE_UPDATES = {
    "load_van": {
        "quantity": "coalesce(line.quantity, 0) + quantity",
        "price": "coalesce(line.price, price)",
    },
    "purchase_product": {"quantity": "line.quantity - quantity"},
}


def apply_ledger(network: Network, ledger: Ledger) -> Network:
    """Apply the ledger's accepted requests and return the updated network."""
    builders = {
        "drivers": _update_drivers,
        "workers": _update_workers,
        "businesses": _update_businesses,
        "delivery_services": _update_services,
        "products": merged_products,
        "vans": _vans,
        "contain": _merge_payload_lines,
    }

    def build_table(name: str) -> DataFrame:
        if name not in get_written_tables(ledger.operations):
            return network[name]
        df = (
            builders[name](network, ledger)
            if name in builders
            else _append_inserted_rows(network, ledger, name)
        )
        return df.selectExpr(*SNAPSHOT_SCHEMAS[name].columns)

    return Network(build_table)


def new_row_exprs(op: str, table: str) -> dict[str, str]:
    """Map each column of the row that ``op`` inserts into ``table`` to a SQL expression over the request."""
    return {
        name: _NEW_ROWS[op][table].get(name, name)
        for name in SNAPSHOT_SCHEMAS[table].columns
    }


def merged_products(network: Network, ledger: Ledger) -> DataFrame:
    """Return the updated product catalog, with the ``turn`` that inserted each row."""
    return merge_changes(
        network.products,
        _build_insert_delete_feed(ledger, "products", "remove_product"),
        ["barcode"],
    )


def _get_inserted_rows(ledger: Ledger, table: str) -> list[DataFrame]:
    return [
        ledger.accepted(op).selectExpr(
            "turn",
            *(f"{sql} as {name}" for name, sql in new_row_exprs(op, table).items()),
        )
        for op, tables in _NEW_ROWS.items()
        if op in ledger and table in tables
    ]


def _append_inserted_rows(network: Network, ledger: Ledger, table: str) -> DataFrame:
    return union_all([network[table], *_get_inserted_rows(ledger, table)]).drop("turn")


def _build_insert_delete_feed(ledger: Ledger, table: str, delete_op: str) -> DataFrame:
    feed = [
        df.selectExpr("*", "false as deleted")
        for df in _get_inserted_rows(ledger, table)
    ]
    if delete_op in ledger:
        feed.append(
            ledger.accepted(delete_op).selectExpr(
                "turn", *SNAPSHOT_SCHEMAS[table].key, "true as deleted"
            )
        )
    return union_all(feed)


def _build_update_feed(
    ledger: Ledger,
    table: str,
    fact: str,
    updates: Mapping[str, Mapping],
    delete_condition: str,
) -> DataFrame:
    """Build a change feed with one row per accepted request, applying ``updates`` to the ``fact`` it read."""
    key = SNAPSHOT_SCHEMAS[table].key
    value_exprs = []
    for name in SNAPSHOT_SCHEMAS[table].columns[len(key) :]:
        exprs_by_op = {
            op: columns[name]
            for op, columns in updates.items()
            if op in ledger and name in columns
        }
        value_exprs.append(
            f"{case_by_operation(exprs_by_op, f'{fact}.{name}')} as {name}"
        )
    return ledger.accepted(*updates).selectExpr(
        "turn", *key, *value_exprs, f"{delete_condition} as deleted"
    )


def _vans(network: Network, ledger: Ledger) -> DataFrame:
    return merge_changes(
        network.vans,
        _build_update_feed(ledger, "vans", "van", VAN_UPDATES, "op = 'remove_van'"),
        VAN_KEY,
    )


def _merge_payload_lines(network: Network, ledger: Ledger) -> DataFrame:
    sold_out = "op = 'purchase_product' and line.quantity = quantity"
    return merge_changes(
        network.contain,
        _build_update_feed(ledger, "contain", "line", LINE_UPDATES, sold_out),
        LINE_KEY,
    )


def _update_drivers(network: Network, ledger: Ledger) -> DataFrame:
    drivers = network.drivers
    trips = None
    if "drive_van" in ledger:
        trips = ledger.accepted("drive_van").selectExpr(
            "van.driven_by as username", "turn"
        )
    if "add_driver_role" in ledger or "remove_driver_role" in ledger:
        role_changes = _build_insert_delete_feed(
            ledger, "drivers", "remove_driver_role"
        )
        drivers = merge_changes(drivers, role_changes, ["username"])
        if trips is not None:
            # Re-adding the driver role reinitializes the trip count, so exclude earlier trips.
            latest_role_changes = role_changes.groupBy("username").agg(
                F.expr("max(turn) as appointed")
            )
            trips = skew_join(trips, latest_role_changes, ["username"]).where(
                "appointed is null or turn > appointed"
            )
    if trips is None:
        return drivers
    return drivers.join(
        trips.groupBy("username").count(), "username", "left"
    ).withColumn("successful_trips", F.expr("successful_trips + coalesce(count, 0)"))


def _update_workers(network: Network, ledger: Ledger) -> DataFrame:
    workers = _append_inserted_rows(network, ledger, "workers")
    if "hire_employee" not in ledger and "fire_employee" not in ledger:
        return workers
    employment_events = ledger.accepted("hire_employee", "fire_employee").select(
        "username", "id", "op", "turn"
    )
    changes_by_worker = (
        get_latest_records(employment_events, ["username", "id"], "turn")
        .groupBy("username")
        .agg(
            F.expr("collect_list(id) as touched"),
            F.expr(
                "sort_array(collect_list(id) filter (where op = 'hire_employee')) as joined"
            ),
        )
    )
    unchanged_employers = "array_except(coalesce(work_for, array()), touched)"
    return workers.join(changes_by_worker, "username", "left").withColumn(
        "work_for",
        F.expr(f"if(touched is null, work_for, concat({unchanged_employers}, joined))"),
    )


def _update_businesses(network: Network, ledger: Ledger) -> DataFrame:
    businesses = _append_inserted_rows(network, ledger, "businesses")
    if "purchase_product" not in ledger:
        return businesses
    purchase_totals = (
        ledger.accepted("purchase_product")
        .groupBy("long_name")
        .agg(F.expr(f"sum({AMOUNT}) as billed"))
    )
    return businesses.join(purchase_totals, "long_name", "left").withColumn(
        "spent", F.expr("spent + coalesce(billed, 0)")
    )


def _update_services(network: Network, ledger: Ledger) -> DataFrame:
    services = _append_inserted_rows(network, ledger, "delivery_services")
    if "manage_service" not in ledger:
        return services
    # Assigning a manager to a service that does not exist at the time is accepted but is a no-op.
    effective_assignments = ledger.accepted("manage_service").where(
        "manager is not null"
    )
    latest_assignments = get_latest_records(
        effective_assignments.select("id", "username", "turn"), ["id"], "turn"
    )
    return services.join(latest_assignments, "id", "left").withColumn(
        "manager", F.expr("if(turn is null, manager, username)")
    )
