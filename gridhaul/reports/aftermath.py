"""Reports on the post-batch state and how it differs from the pre-batch state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from gridhaul.changes.batch import Applied
from gridhaul.changes.effects import merged_products
from gridhaul.functions.lists import entries, explode_worker_list
from gridhaul.operators.joins import count_by_key, skew_join, union_all
from gridhaul.reports.standard import aggregate_availability, get_offered_lines
from gridhaul.runtime import checkpoint
from gridhaul.schema import LINE_KEY, SNAPSHOT_SCHEMAS, VAN_KEY


def role_report(batch_result: Applied) -> DataFrame:
    """Return each person's post-batch roles and whether they are newly registered."""
    after = batch_result.after
    role_flags = union_all(
        [
            after.users.select("username", "is_owner"),
            after.employees.selectExpr("username", "true as is_employee", "tax_id"),
            after.drivers.selectExpr("username", "true as is_driver", "license_id"),
            after.workers.selectExpr("username", "true as is_worker"),
            batch_result.ledger.accepted("add_owner", "add_employee").selectExpr(
                "username", "true as is_new"
            ),
        ]
    )
    columns = [
        "is_owner",
        "is_employee",
        "is_driver",
        "is_worker",
        "tax_id",
        "license_id",
        "is_new",
    ]
    return (
        role_flags.groupBy("username")
        .agg(*(F.max(name).alias(name) for name in columns))
        .fillna(False)
    )


def staffing(batch_result: Applied) -> DataFrame:
    """Return each service's manager, headcount before and after the batch, hires, dismissals and payroll."""
    staff = explode_worker_list(batch_result.after.workers, "work_for", "id").join(
        batch_result.after.employees, "username", "left"
    )
    metrics = union_all(
        [
            explode_worker_list(
                batch_result.before.workers, "work_for", "id"
            ).selectExpr("id", "1 as staff_before"),
            batch_result.ledger.accepted("hire_employee", "fire_employee").selectExpr(
                "id",
                "int(op = 'hire_employee') as hires",
                "int(op = 'fire_employee') as fires",
            ),
            staff.selectExpr("id", "1 as staff_after", "salary as payroll"),
        ]
    )
    totals = metrics.groupBy("id").agg(
        *(F.sum(name).alias(name) for name in metrics.columns[1:])
    )
    return (
        batch_result.after.delivery_services.select("id", "manager")
        .join(totals, "id", "left")
        .fillna(0)
    )


def driver_assignments(batch_result: Applied) -> DataFrame:
    """Return each remaining driver's van count and service after the batch."""
    assignments = batch_result.after.vans.groupBy(
        F.col("driven_by").alias("username")
    ).agg(F.count("*").alias("num_vans"), F.min("id").alias("service_id"))
    return (
        batch_result.after.drivers.drop("license_type")
        .join(assignments, "username", "left")
        .fillna(0, "num_vans")
    )


def fleet(batch_result: Applied) -> DataFrame:
    """Return each van's final fuel, location, sales, load and accepted request count."""
    van_ops = [
        operation.name
        for operation in batch_result.ledger.operations
        if operation.on_van
    ]
    load_totals = batch_result.after.contain.groupBy(*VAN_KEY).agg(
        F.sum("quantity").alias("aboard")
    )
    return (
        batch_result.after.vans.select(*VAN_KEY, "fuel", "located_at", "sales")
        .join(load_totals, VAN_KEY, "left")
        .join(
            count_by_key(
                batch_result.ledger.accepted(*van_ops), "accepted_requests", *VAN_KEY
            ),
            VAN_KEY,
            "left",
        )
        .fillna(0)
    )


def catalog(batch_result: Applied) -> DataFrame:
    """Return the final catalog with the request that added each row; the batch must be applied in ``seq`` order."""
    return merged_products(batch_result.before, batch_result.ledger).withColumnRenamed(
        "turn", "added_seq"
    )


def payload_changes(batch_result: Applied) -> DataFrame:
    """Return each payload line's old and new values, marked as inserted, deleted, updated or unchanged."""
    old_lines = batch_result.before.contain.selectExpr(
        *LINE_KEY, "quantity as old_quantity", "price as old_price"
    )
    change_type = (
        F.when(F.isnull("old_quantity"), "inserted")
        .when(F.isnull("quantity"), "deleted")
        .when(F.expr("quantity = old_quantity and price = old_price"), "unchanged")
        .otherwise("updated")
    )
    return old_lines.join(batch_result.after.contain, LINE_KEY, "full").withColumn(
        "change_type", change_type
    )


def diff_table(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """Return rows that differ between two table versions, with new values, ``change_type`` and ``changed_columns``.

    Comparisons are null-safe, and arrays are compared as sets.
    """
    table = SNAPSHOT_SCHEMAS[name]
    value_columns = [column for column in table.columns if column not in table.key]

    def normalize_column(side: str, column: str) -> str:
        is_array = isinstance(table.schema[column].dataType, ArrayType)
        return (
            f"sort_array({entries(f'{side}.{column}')})"
            if is_array
            else f"{side}.{column}"
        )

    changed_columns_sql = ", ".join(
        f"if({normalize_column('old', column)} <=> {normalize_column('new', column)}, null, '{column}')"
        for column in sorted(value_columns)
    )
    old_df = before.selectExpr(*table.key, f"struct({', '.join(value_columns)}) as old")
    new_df = after.selectExpr(*table.key, f"struct({', '.join(value_columns)}) as new")
    return (
        old_df.join(new_df, table.key, "full")
        .selectExpr(
            *table.key,
            "new.*",
            "if(old is null, 'inserted', if(new is null, 'deleted', 'updated')) as change_type",
            f"if(old is null or new is null, null, concat_ws(',', {changed_columns_sql})) as changed_columns",
        )
        .where("not changed_columns <=> ''")
    )


def refreshed_product_report(report: DataFrame, batch_result: Applied) -> DataFrame:
    """Incrementally refresh a product report after a batch of loads, drives and purchases.

    Only locations where an affected van started or ended the batch are recomputed. Their rows are
    replaced rather than adjusted, because min and max prices cannot be maintained from deltas and
    because replacement keeps the merge idempotent.
    """
    after = batch_result.after
    affected_vans = (
        batch_result.ledger.accepted("load_van", "drive_van", "purchase_product")
        .select(*VAN_KEY)
        .distinct()
    )
    van_locations = union_all(
        state.vans.selectExpr(*VAN_KEY, "located_at as location")
        for state in (batch_result.before, after)
    )
    stale_locations = checkpoint(
        van_locations.join(affected_vans, VAN_KEY, "left_semi")
        .select("location")
        .distinct()
    )
    vans_to_refresh = skew_join(
        after.vans, stale_locations, {"location": "located_at"}, "left_semi"
    )
    refreshed_rows = aggregate_availability(get_offered_lines(after, vans_to_refresh))
    return skew_join(report, stale_locations, ["location"], "left_anti").unionByName(
        refreshed_rows
    )
