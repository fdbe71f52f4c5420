"""Jobs that apply several operations to a shared state and report on the result."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridhaul.changes.batch import apply_batches, apply_requests
from gridhaul.changes.operations import DELIVERY_OPS
from gridhaul.operators.timeline import split_into_ranges
from gridhaul.plans.steps import apply_request_log, publish_state, publish_table
from gridhaul.reports import aftermath, aging, history, standard
from gridhaul.runtime import as_table, drop_working_tables, materialize_tables
from gridhaul.sources.store import VersionedStore
from gridhaul.sources.tables import read_network, read_requests

_PEOPLE_OPS = (
    "add_owner",
    "add_employee",
    "add_driver_role",
    "add_worker_role",
    "remove_driver_role",
)
_STAFFING_OPS = ("add_service", "hire_employee", "fire_employee", "manage_service")
_FLEET_OPS = (
    "add_driver_role",
    "add_van",
    "takeover_van",
    "remove_van",
    "remove_driver_role",
)
_TRADE_TABLES = ("vans", "contain", "businesses")


def onboard_people(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Process registrations and role changes, and report the resulting role assignments."""
    return aftermath.role_report(
        publish_state(apply_request_log(spark, folder, _PEOPLE_OPS), output)
    )


def staffing_changes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Process new services, hires, dismissals and promotions, and report each service's staff and payroll."""
    return aftermath.staffing(
        publish_state(apply_request_log(spark, folder, _STAFFING_OPS), output)
    )


def fleet_changes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Process driver and van additions, removals and handovers, and report driver assignments."""
    return aftermath.driver_assignments(
        publish_state(apply_request_log(spark, folder, _FLEET_OPS), output)
    )


def catalog_changes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge product additions and removals into the catalog."""
    return aftermath.catalog(
        publish_state(
            apply_request_log(spark, folder, ("add_product", "remove_product")), output
        )
    )


def payload_merge(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge all loads and sales into the payload table, and report each line before and after."""
    return aftermath.payload_changes(
        publish_state(apply_request_log(spark, folder, DELIVERY_OPS), output, "contain")
    )


def delivery_cycle(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    stages: Sequence[str] = DELIVERY_OPS,
) -> DataFrame:
    """Apply one batch of requests per operation, in ``stages`` order, and report the resulting fleet state."""
    if len(set(stages)) != len(stages):
        raise ValueError(
            "an operation can be only one stage, or its requests would be applied twice"
        )
    requests = read_requests(spark, folder)
    applied = apply_batches(
        read_network(spark, folder),
        [(op, requests.where(requests.op == op)) for op in stages],
    )
    store = VersionedStore(spark, output)
    version = store.publish({**applied.changed, "ledger": applied.outcomes})
    return aftermath.fleet(applied.reading(store.tables(version)))


def sales_ledger(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Reconstruct all completed sales with their prices, and publish them as a table partitioned by day."""
    applied = apply_request_log(spark, folder, DELIVERY_OPS, keep=["issued_at"])
    return publish_table(
        "sales", history.sales_ledger(applied), output, partition_by="sale_date"
    )


def stock_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Report the quantity sold, time to sale and age of the remaining stock for each van load."""
    return aging.stock_aging(
        apply_request_log(spark, folder, DELIVERY_OPS, keep=["issued_at"]),
        read_requests(spark, folder),
    )


def trip_ledger(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Reconstruct every completed trip with its driver, fuel use and tour number."""
    applied = apply_request_log(
        spark, folder, ("takeover_van", "refuel_van", "drive_van")
    )
    return publish_table("trips", history.trip_ledger(applied), output)


def van_driver_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Reconstruct each van's driver history as validity intervals between handovers."""
    return publish_table(
        "van_drivers",
        history.van_driver_history(apply_request_log(spark, folder, ["takeover_van"])),
        output,
    )


def owner_debt_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each owner's daily debt as the businesses they fund make purchases."""
    return history.owner_debt_history(
        apply_request_log(spark, folder, ["purchase_product"], keep=["issued_at"])
    )


def service_reconciliation(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Reconcile each service's stock value and fuel, publishing the closing tables only if sales equal spending."""
    applied = apply_request_log(spark, folder, DELIVERY_OPS)
    store = VersionedStore(spark, output)
    staged_version = store.stage(applied.after.tables(*_TRADE_TABLES))
    applied = applied.reading(store.tables(staged_version))
    history.check_sales_equal_spending(applied.before, applied.after)
    store.commit(staged_version)
    return history.service_reconciliation(applied)


def refresh_product_report(
    spark: SparkSession, folder: str, output: str | None = None, batches: int = 2
) -> DataFrame:
    """Incrementally refresh the stored product report from delivery requests.

    Each version records the ``seq`` of the requests it merged. A run processes all unmerged requests in
    up to ``batches`` batches, so reruns are idempotent and late-arriving requests are picked up by the next run.
    """
    initial_state = read_network(spark, folder)
    requests = read_requests(spark, folder)
    requests = requests.where(requests.op.isin(*DELIVERY_OPS))
    store = VersionedStore(spark, output)
    if store.current():
        requests = as_table(requests.join(store.appended("merged"), "seq", "left_anti"))
    else:
        report = standard.aggregate_availability(
            standard.get_offered_lines(initial_state, initial_state.vans)
        )
        store.publish(
            {"product_report": report, "merged": requests.select("seq").limit(0)}
        )
    for first_seq, last_seq in split_into_ranges(requests, "seq", batches)[1]:
        batch = requests.where(requests.seq.between(first_seq, last_seq))
        applied = apply_requests(store.network(initial_state), batch, DELIVERY_OPS)
        tables = materialize_tables(applied.after.tables(*_TRADE_TABLES))
        report = aftermath.refreshed_product_report(
            store.read("product_report"), applied.reading(tables)
        )
        store.publish(
            {
                **tables,
                "product_report": report,
                "merged": applied.outcomes.select("seq"),
            }
        )
        drop_working_tables(*tables.values())
    return store.read("product_report")
