"""Tables and reports derived from a batch avoid unnecessary shuffles."""

import pytest

from gridhaul.changes.operations import DELIVERY_OPS
from gridhaul.operators import timeline
from gridhaul.operators.joins import merge_changes
from gridhaul.operators.queues import match_fifo, build_queue
from gridhaul.plans.steps import apply_request_log
from gridhaul.reports import aftermath, standard
from gridhaul.runtime import checkpoint, materialize_tables
from tests.exports import assert_rows, make_requests
from tests.shuffles import get_query_plan, shuffles_above


@pytest.fixture
def tour(spark, write_export, settings):
    """One van loads at the yard, sells out of p1 at the market and drives to the pier; another stays at the yard."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 1000,
        }
    )
    export = write_export(
        locations=[("yard", 0, 0, None), ("market", 0, 3, None), ("pier", 0, 6, None)],
        delivery_services=[("s", None, "yard", None)],
        businesses=[("shop", 3, 0, "market")],
        products=[("p1", "pears", 1), ("p2", None, 1)],
        vans=[("s", 1, 100, 20, 0, None, "yard"), ("s", 2, 100, 20, 0, None, "yard")],
        contain=[("s", 1, "p1", 2, 9), ("s", 2, "p1", 4, 5)],
        requests=make_requests(
            ("load_van", "s", 1, "p2", 3, 7),
            ("drive_van", "s", 1, "market"),
            ("purchase_product", "shop", "s", 1, "p1", 2),
            ("drive_van", "s", 1, "pier"),
        ),
    )
    return apply_request_log(spark, export.folder, DELIVERY_OPS)


def test_refresh_joins_payload_once(tour, monkeypatch):
    captured_dfs = []
    monkeypatch.setattr(
        aftermath,
        "checkpoint",
        lambda df: captured_dfs.append(df.select("*")) or checkpoint(df),
    )
    previous_report = checkpoint(standard.product_report(tour.before))
    report = aftermath.refreshed_product_report(
        previous_report, tour.reading(materialize_tables(tour.changed))
    )
    assert (
        sum(
            len(shuffles_above(df, "tag:bigint,barcode:string"))
            for df in (*captured_dfs, report)
        )
        == 1
    )
    assert_rows(report, [("pears", "yard", 4, 5, 5), (None, "pier", 3, 7, 7)])


def test_fifo_matching_skips_hot_key_detection_for_short_queues(
    spark, rows_per_task, monkeypatch
):
    checked_keys, hot_keys = [], timeline.hot_keys
    monkeypatch.setattr(
        timeline,
        "hot_keys",
        lambda df, key: checked_keys.append(key) or hot_keys(df, key),
    )
    rows_per_task(100)
    lots, uses = (
        build_queue(
            spark.range(500).selectExpr("id", f"{quantity}L as quantity", "1 as seq"),
            ["id"],
            name,
            "seq",
        )
        for name, quantity in (("lot", 5), ("use", 2))
    )
    allocations = match_fifo(lots, uses, ["id"]).select("id", "use.seq", "quantity")
    assert_rows(
        allocations, [row for n in range(500) for row in [(n, 1, 2), (n, None, 3)]]
    )
    assert not checked_keys


def test_payload_merge_uses_one_shuffle(tour):
    plan = get_query_plan(tour.after.contain)
    assert plan.count("Exchange") == 1 and "Partial" in plan
    assert_rows(tour.after.contain, [("s", 1, "p2", 3, 7), ("s", 2, "p1", 4, 5)])


def test_merge_preserves_unmatched_duplicates_and_deduplicates_changes(spark):
    target = spark.createDataFrame(
        [(1, "a"), (2, "b"), (3, "c"), (None, "d")] * 2, "id long, value string"
    )
    change_feed = [
        (2, "x", 1, True),
        (2, "y", 2, False),
        (3, "z", 3, False),
        (3, None, 4, True),
        (4, "w", 5, False),
    ]
    changes = spark.createDataFrame(
        change_feed * 2, "id long, value string, turn long, deleted boolean"
    )
    assert_rows(
        merge_changes(target, changes, ["id"]),
        [(1, "a", None), (None, "d", None)] * 2 + [(2, "y", 2), (4, "w", 5)],
    )
