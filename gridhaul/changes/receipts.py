"""Build receipts: each request's outcome and, if it was accepted, the resulting values."""

from pyspark.sql import DataFrame

from gridhaul.changes.batch import Applied
from gridhaul.changes.effects import AMOUNT, LINE_UPDATES, VAN_UPDATES, new_row_exprs
from gridhaul.functions.lists import entries
from gridhaul.operators.joins import skew_join, union_all
from gridhaul.operators.timeline import with_running_aggregates


def _request_columns(*names: str) -> dict[str, str]:
    return {name: name for name in names}


def _stored_columns(*names: str) -> dict[str, str]:
    return {name: f"stored.{name}" for name in names}


_VAN_COLUMNS = _request_columns("id", "tag")
_EMPLOYMENT_COLUMNS = {
    **_request_columns("username", "id"),
    "num_employers": f"size({entries('stored.work_for')}) + so_far",
}

# Receipt columns by operation, as SQL over the ledger row, ``stored`` and ``so_far``.
_RECEIPT_COLUMNS = {
    "add_owner": _request_columns(
        "username", "first_name", "last_name", "address", "birthdate"
    ),
    "add_employee": new_row_exprs("add_employee", "employees"),
    "add_driver_role": new_row_exprs("add_driver_role", "drivers"),
    "add_worker_role": _request_columns("username"),
    "remove_driver_role": _stored_columns(
        "username", "license_id", "license_type", "successful_trips"
    ),
    "add_location": new_row_exprs("add_location", "locations"),
    "add_business": new_row_exprs("add_business", "businesses"),
    "start_funding": new_row_exprs("start_funding", "fund"),
    "add_service": new_row_exprs("add_service", "delivery_services"),
    "hire_employee": _EMPLOYMENT_COLUMNS,
    "fire_employee": _EMPLOYMENT_COLUMNS,
    "manage_service": {
        "id": "id",
        "old_manager": "manager.username",
        "manager": "if(manager is null, null, username)",
    },
    "add_product": new_row_exprs("add_product", "products"),
    "remove_product": _stored_columns("barcode", "iname", "weight"),
    "add_van": {**_VAN_COLUMNS, **VAN_UPDATES["add_van"]},
    "takeover_van": {
        **_VAN_COLUMNS,
        "old_driver": "van.driven_by",
        **VAN_UPDATES["takeover_van"],
    },
    "remove_van": {
        **_VAN_COLUMNS,
        "sales": "van.sales",
        "driven_by": "van.driven_by",
        "located_at": "van.located_at",
    },
    "load_van": {
        **_VAN_COLUMNS,
        "barcode": "barcode",
        **LINE_UPDATES["load_van"],
        "aboard": "payload.packages + quantity",
    },
    "refuel_van": {**_VAN_COLUMNS, **VAN_UPDATES["refuel_van"]},
    "drive_van": {
        **_VAN_COLUMNS,
        **VAN_UPDATES["drive_van"],
        "successful_trips": "stored.successful_trips + so_far",
    },
    "purchase_product": {
        "amount": AMOUNT,
        "quantity_left": LINE_UPDATES["purchase_product"]["quantity"],
        **VAN_UPDATES["purchase_product"],
        "spent": "stored.spent + so_far",
    },
}

# Lookups for receipts that report values no rule reads: the snapshot table joined in as ``stored``,
# the join key, and the delta that each accepted request adds to the key's running total ``so_far``.
_BALANCES = {
    "remove_driver_role": ("drivers", "username", None),
    "remove_product": ("products", "barcode", None),
    "hire_employee": ("workers", "username", "1L"),
    "fire_employee": ("workers", "username", "-1L"),
    "drive_van": ("drivers", "van.driven_by", "1L"),
    "purchase_product": ("businesses", "long_name", AMOUNT),
}


def build_receipts(applied: Applied) -> DataFrame:
    """Build the receipts for a single-operation batch. Rejected requests populate only ``seq`` and ``outcome``."""
    if len(applied.ledger.operations) != 1:
        raise ValueError("receipts are given for batches of a single operation")
    op = applied.ledger.operations[0].name
    accepted = applied.ledger.accepted(op)
    if op in _BALANCES:
        table_name, join_key, delta = _BALANCES[op]
        if delta:
            accepted = accepted.selectExpr("*", f"{join_key} as holder")
            accepted = with_running_aggregates(
                accepted, applied.ledger.size, ["holder"], sums={"so_far": delta}
            )
        table = applied.before[table_name]
        accepted = skew_join(
            accepted,
            table.selectExpr(f"{table.columns[0]} as key", "struct(*) as stored"),
            {"key": join_key},
        )
    accepted_receipts = accepted.selectExpr(
        "seq",
        "outcome",
        *(f"{expr} as {name}" for name, expr in _RECEIPT_COLUMNS[op].items()),
    )
    return union_all(
        [
            accepted_receipts,
            applied.ledger.of(op)
            .where("outcome <> 'accepted'")
            .select("seq", "outcome"),
        ]
    )
