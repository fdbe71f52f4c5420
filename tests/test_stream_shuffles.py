"""Resolving a few undecided purchases does not require shuffling the entire incoming batch."""

from gridhaul.changes.batch import apply_requests
from gridhaul.sources.tables import read_network, read_requests
from tests.exports import assert_rows, make_requests
from tests.shuffles import shuffles_above

OUTCOMES = [(1, "accepted"), (2, "low_stock"), (3, "accepted")]


def make_low_stock_inputs(spark, write_export):
    export = write_export(
        businesses=[("shop", 3, 0, "market")],
        vans=[("s", 1, 100, 20, 0, None, "market")],
        contain=[("s", 1, "p", 10, 2)],
        requests=make_requests(
            *(
                ("purchase_product", "shop", "s", 1, "p", quantity)
                for quantity in (6, 7, 3)
            )
        ),
    )
    return read_network(spark, export.folder), read_requests(spark, export.folder)


def test_purchases_resolved_by_running_totals_use_one_shuffle(spark, write_export):
    applied = apply_requests(
        *make_low_stock_inputs(spark, write_export),
        ["purchase_product"],
        save=lambda df: df
    )
    assert (
        min(map(len, shuffles_above(applied.ledger.of("purchase_product"), "seq#")))
        == 1
    )
    assert_rows(applied.outcomes.drop("op"), OUTCOMES)
