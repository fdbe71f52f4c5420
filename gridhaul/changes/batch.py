"""Apply or preview a batch of requests."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhaul.changes.effects import apply_ledger
from gridhaul.changes.lanes import enrich_with_facts, group_operations, prepare
from gridhaul.changes.ledger import Ledger
from gridhaul.changes.operations import (
    get_argument_columns,
    derived_columns,
    is_one_of,
    get_operations,
    outcome,
    get_written_tables,
)
from gridhaul.changes.settlement import settle_requests
from gridhaul.network import Network
from gridhaul.operators.joins import union_all
from gridhaul.operators.timeline import with_ordering_key
from gridhaul.runtime import checkpoint

ISSUE_ORDER = ("seq",)
ARRIVAL_ORDER = ("received_at", "seq")


@dataclass(frozen=True)
class Applied:
    """The result of applying a batch of requests.

    Attributes:
        before: The network state before the batch.
        after: The network state after the batch.
        ledger: The evaluated requests and the fact values each one read.
        outcomes: One row per request with ``seq``, ``op``, any passthrough columns and ``outcome``.
    """

    before: Network
    after: Network
    ledger: Ledger
    outcomes: DataFrame

    @property
    def changed(self) -> dict[str, DataFrame]:
        """The new state of the tables written by the batch's operations."""
        return self.after.tables(*get_written_tables(self.ledger.operations))

    def reading(self, written_tables: Mapping[str, DataFrame]) -> "Applied":
        """Return a copy with tables in ``after`` replaced by their persisted versions."""
        return replace(self, after=self.after.replace(written_tables))


def apply_requests(
    network: Network,
    requests: DataFrame,
    ops: Iterable[str] | None = None,
    order: Sequence[str] = ISSUE_ORDER,
    keep: Sequence[str] = (),
    save: Callable[[DataFrame], DataFrame] = checkpoint,
) -> Applied:
    """Apply requests as if run serially, so each sees the effects of earlier accepted requests.

    Args:
        network: The initial network state.
        requests: Rows with ``seq``, ``op`` and the arguments of ``ops``. Duplicate rows are dropped.
        ops: The operations to apply; other requests are ignored. By default all are applied,
            and requests with an unrecognized operation get the outcome ``unknown_op``.
        order: The columns to order by; together they must uniquely identify a request.
        keep: Additional request columns to pass through to the ledger and the outcomes.
        save: The function that materializes the ledger. Prefer :func:`gridhaul.runtime.as_table`
            if the ledger is read many times.
    """
    operations = get_operations(ops)
    if tuple(order) == ISSUE_ORDER:
        ordered = requests.selectExpr("*", "seq as turn")
    else:
        required_columns = dict.fromkeys(
            ["seq", "op", *order, *keep, *get_argument_columns(operations)]
        )
        ordered = with_ordering_key(
            requests.where(is_one_of(operations)).selectExpr(*required_columns), order
        )

    ledger = settle_requests(prepare(network, ordered, operations, keep), save)
    outcomes = [
        df.selectExpr("seq", "op", *keep, "outcome") for _, df in ledger.sections
    ]
    if ops is None:
        outcomes.append(_reject_unknown_ops(requests, keep))
    return Applied(network, apply_ledger(network, ledger), ledger, union_all(outcomes))


def apply_batches(
    network: Network, batches: Sequence[tuple[str, DataFrame]]
) -> Applied:
    """Apply ``(op, requests)`` batches sequentially, each in ``seq`` order.

    The ledger and the outcomes include the 1-based batch number in a ``stage`` column.
    """
    staged = union_all(
        requests.withColumns({"op": F.lit(op), "stage": F.lit(stage)})
        for stage, (op, requests) in enumerate(batches, start=1)
    )
    return apply_requests(
        network,
        staged,
        [op for op, _ in batches],
        order=["stage", "seq"],
        keep=["stage"],
    )


def preview_requests(network: Network, requests: DataFrame) -> DataFrame:
    """Evaluate each request in isolation and return its ``seq``, ``op`` and ``outcome``."""
    outcomes = (
        enrich_with_facts(network, requests, operations)
        .selectExpr("*", *derived_columns(operations))
        .selectExpr("seq", "op", outcome(operations))
        for operations in group_operations(get_operations(None), "on_van")
    )
    return union_all([*outcomes, _reject_unknown_ops(requests, ())])


def _reject_unknown_ops(requests: DataFrame, keep: Sequence[str]) -> DataFrame:
    unknown_requests = requests.where(f"not {is_one_of(get_operations(None))}")
    return unknown_requests.selectExpr(
        "seq", "op", *keep, "'unknown_op' as outcome"
    ).distinct()
