"""Inventory aging for packages loaded on vans."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhaul.changes.batch import Applied
from gridhaul.operators.joins import skew_join, union_all
from gridhaul.operators.queues import match_fifo, build_queue
from gridhaul.schema import LINE_KEY, VAN_KEY


def stock_aging(batch_result: Applied, requests: DataFrame) -> DataFrame:
    """Return inventory aging metrics with one row per lot.

    A lot is an accepted load or a positive opening balance from the snapshot, which has no load
    sequence number or date. Purchases consume the lots of their payload line in FIFO order.
    A negative opening balance is allocated first, and its packages are written off.
    Age is calculated as of the latest date in ``requests``.
    The batch must include loads and purchases and retain ``issued_at``.
    """
    opening_stock = skew_join(
        batch_result.before.contain,
        batch_result.before.vans.select(*VAN_KEY),
        VAN_KEY,
        "left_semi",
    )

    def build_movement_queue(
        op: str, queue_name: str, opening_quantity_sql: str
    ) -> DataFrame:
        accepted_requests = batch_result.ledger.accepted(op).selectExpr(
            *LINE_KEY, "quantity", "seq", "date(issued_at) as day"
        )
        movements = union_all(
            [
                accepted_requests,
                opening_stock.selectExpr(
                    *LINE_KEY, f"{opening_quantity_sql} as quantity"
                ),
            ]
        )
        return build_queue(movements, LINE_KEY, queue_name, "seq", "day")

    inflows = build_movement_queue("load_van", "lot", "quantity")
    outflows = build_movement_queue("purchase_product", "use", "-quantity")
    allocations = match_fifo(inflows, outflows, LINE_KEY)
    lots = (
        allocations.where("lot is not null")
        .groupBy(
            *LINE_KEY,
            F.col("lot.seq").alias("load_seq"),
            F.col("lot.day").alias("load_date"),
        )
        .agg(
            F.expr("sum(quantity) as packages"),
            F.expr(
                "sum(if(use is not null and use.seq is null, quantity, 0)) as written_off"
            ),
            F.expr("sum(if(use.seq is not null, quantity, 0)) as sold"),
            F.expr("sum(if(use is null, quantity, 0)) as remaining"),
            F.expr(
                "sum(double(quantity) * datediff(use.day, lot.day)) as package_days"
            ),
        )
    )
    age_days = F.datediff(
        requests.selectExpr("date(max(issued_at))").scalar(), "load_date"
    ).cast("long")
    return lots.withColumns(
        {
            "days_to_sell": F.try_divide("package_days", "sold"),
            "age_days": F.when(F.col("remaining") > 0, age_days),
        }
    ).drop("package_days")
