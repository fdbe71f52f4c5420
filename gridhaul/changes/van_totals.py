"""Compute van state with window functions, for batches with a single simple van operation.

The results match :mod:`gridhaul.changes.van_state`, and a skewed van is split across multiple tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhaul.changes.effects import AMOUNT
from gridhaul.changes.lanes import Lane
from gridhaul.operators.timeline import with_budget_check, with_running_aggregates

_VAN_PARTITION_KEY = ["unit", "id", "tag"]
_LINE_PARTITION_KEY = [*_VAN_PARTITION_KEY, "barcode"]
# Partition key and package budget for each operation. Requests with the same key share the budget.
_BUDGETS = {
    "load_van": (_VAN_PARTITION_KEY, "van.capacity - nvl(payload.packages, 0)"),
    "purchase_product": (_LINE_PARTITION_KEY, "line.quantity"),
}


def can_use_running_totals(lane: Lane) -> bool:
    """Return whether the lane's van state can be computed without a stateful scan."""
    return len(lane.operations) == 1 and lane.operations[0].name in _STATE_HANDLERS


def with_van_state(requests: DataFrame, lane: Lane, num_partitions: int) -> DataFrame:
    """Replace the snapshot's ``van``, ``payload`` and ``line`` with their values just before each request.

    Input partitioned by ``unit`` into ``num_partitions`` keeps that partitioning, unless a van is skewed.
    """
    (operation,), at_most = lane.operations, lane.size if lane.busy_units else 0
    rows = requests.selectExpr(
        "*", f"{operation.passes(ignoring=['over_capacity', 'low_stock'])} as passes"
    )
    if operation.name in _BUDGETS:
        rows = _with_packages_moved(
            rows, at_most, num_partitions, *_BUDGETS[operation.name]
        )
    return _STATE_HANDLERS[operation.name](rows, at_most).select(*requests.columns)


def _apply_refuels(rows: DataFrame, at_most: int) -> DataFrame:
    rows = with_running_aggregates(
        rows,
        at_most,
        _VAN_PARTITION_KEY,
        sums={"added": "if(passes, fuel, 0)"},
        inclusive=False,
    )
    return rows.withColumn(
        "van", F.col("van").withField("fuel", F.expr("van.fuel + nvl(added, 0)"))
    )


def _apply_removals(rows: DataFrame, at_most: int) -> DataFrame:
    rows = with_running_aggregates(
        rows,
        at_most,
        _VAN_PARTITION_KEY,
        sums={"removals": "bigint(passes)"},
        inclusive=False,
    )
    return rows.withColumn("van", F.expr("if(removals > 0, null, van)"))


def _apply_takeovers(rows: DataFrame, at_most: int) -> DataFrame:
    rows = with_running_aggregates(
        rows,
        at_most,
        _VAN_PARTITION_KEY,
        sums={},
        lasts={"taker": "if(passes, struct(username), null)"},
        inclusive=False,
    )
    driver = F.expr("if(taker is null, van.driven_by, taker.username)")
    return rows.withColumn("van", F.col("van").withField("driven_by", driver))


def _apply_loads(rows: DataFrame, at_most: int) -> DataFrame:
    is_new_line = "fits and line is null and moved is null"
    rows = with_running_aggregates(
        rows,
        at_most,
        _LINE_PARTITION_KEY,
        sums={},
        lasts={"first_price": f"if({is_new_line}, price, null)"},
    )
    increments = {
        "packages": "if(fits, quantity, 0)",
        "lines": f"bigint({is_new_line})",
    }
    payload_fields = ", ".join(
        f"nvl(payload.{name}, 0) + nvl({name}, 0) as {name}" for name in increments
    )
    line_fields = "nvl(line.quantity, 0) + moved as quantity, nvl(line.price, first_price) as price"
    return with_running_aggregates(
        rows, at_most, _VAN_PARTITION_KEY, sums=increments, inclusive=False
    ).withColumns(
        {
            "payload": F.expr(f"struct({payload_fields})"),
            "line": F.expr(f"if(moved is null, line, struct({line_fields}))"),
        }
    )


def _apply_purchases(rows: DataFrame, at_most: int) -> DataFrame:
    rows = with_running_aggregates(
        rows,
        at_most,
        _VAN_PARTITION_KEY,
        sums={"takings": f"if(fits, {AMOUNT}, 0)"},
        inclusive=False,
    )
    updated_line = F.col("line").withField(
        "quantity", F.expr("line.quantity - nvl(moved, 0)")
    )
    return rows.withColumns(
        {
            "van": F.col("van").withField(
                "sales", F.expr("van.sales + nvl(takings, 0)")
            ),
            "line": F.when(F.expr("not line.quantity <=> moved"), updated_line),
        }
    )


def _with_packages_moved(
    rows: DataFrame,
    at_most: int,
    num_partitions: int,
    partition_key: Sequence[str],
    budget: str,
) -> DataFrame:
    """Add the ``fits`` and ``moved`` columns.

    ``fits`` is whether the request is within its key's budget. ``moved`` is the total quantity of
    earlier accepted requests on the same line, or null if there are none.
    """

    def restore_partitioning(scanned_df: DataFrame) -> DataFrame:
        return scanned_df if at_most else scanned_df.repartition(num_partitions, "unit")

    rows = with_budget_check(
        rows,
        at_most,
        partition_key,
        "if(passes, quantity, null)",
        budget,
        "fits",
        restore_partitioning,
    )
    return with_running_aggregates(
        rows,
        at_most,
        _LINE_PARTITION_KEY,
        sums={"moved": "if(fits, quantity, null)"},
        inclusive=False,
    )


_STATE_HANDLERS = {
    "refuel_van": _apply_refuels,
    "remove_van": _apply_removals,
    "takeover_van": _apply_takeovers,
    "load_van": _apply_loads,
    "purchase_product": _apply_purchases,
}
