"""Test that van requests are joined to the snapshot tables with few shuffles."""

import pytest
from pyspark.sql import functions as F

from gridhaul.changes import lanes
from gridhaul.changes.operations import DELIVERY_OPS, get_operations
from gridhaul.plans import mixed_ops
from gridhaul.runtime import saved_counting
from gridhaul.sources.tables import read_network, read_requests
from tests.exports import make_requests
from tests.shuffles import shuffles_above


def prepare_lane(spark, export, ops):
    requests_df = read_requests(spark, export.folder).selectExpr("*", "seq as turn")
    (lane,) = lanes.prepare(
        read_network(spark, export.folder), requests_df, get_operations(ops), ()
    )
    return lane


@pytest.fixture
def request_shuffles(spark, write_export, settings, monkeypatch):
    """Return a function listing each request group's shuffles during preparation, with auto-broadcast disabled."""
    export = write_export(requests=make_requests(("refuel_van", "s", 1, 5)))
    saved_dfs = []
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(
        lanes,
        "saved_counting",
        lambda df: saved_dfs.append(df.select("*")) or saved_counting(df),
    )

    def get_shuffles(ops):
        prepare_lane(spark, export, ops)
        return shuffles_above(saved_dfs[0], "[seq#")

    return get_shuffles


def test_no_request_is_shuffled_more_than_twice(request_shuffles):
    assert [len(shuffles) for shuffles in request_shuffles(DELIVERY_OPS)] == [2, 2, 2]


def test_requests_are_deduplicated_and_partitioned_by_van(spark, write_export):
    requests = make_requests(
        *(("load_van", "s", n % 50, f"p{n % 7}", 1, 5) for n in range(12_000))
    )
    export = write_export(
        contain=[("s", 1, "p1", 3, 4), ("s", 99, "p1", 5, 6)], requests=requests * 2
    )
    prepared_df = prepare_lane(spark, export, DELIVERY_OPS).requests.withColumn(
        "task", F.spark_partition_id()
    )
    assert prepared_df.count() == 12_000
    assert prepared_df.select("tag", "task").distinct().count() == 50
    assert prepared_df.select("task").distinct().count() > 1
    assert prepared_df.select(
        "tag", "barcode", "line.*"
    ).dropna().distinct().collect() == [(1, "p1", 3, 4)]


def test_trips_are_not_partitioned_by_service_alone(request_shuffles):
    shuffles_per_scan = request_shuffles(["takeover_van", "refuel_van", "drive_van"])
    by_service = [
        shuffle
        for shuffles in shuffles_per_scan
        for shuffle in shuffles
        if " id#" in shuffle
    ]
    assert len(shuffles_per_scan) == 3 and all(
        "tag#" in shuffle or "username#" in shuffle for shuffle in by_service
    )


def test_purchase_only_batch_is_shuffled_by_business_and_by_van(request_shuffles):
    assert [len(shuffles) for shuffles in request_shuffles(["purchase_product"])] == [2]


@pytest.mark.parametrize(
    "job",
    [
        "refresh_product_report",
        "stock_aging",
        "payload_merge",
        "service_reconciliation",
    ],
)
def test_delivery_jobs_shuffle_requests_by_van_once(
    spark, write_export, settings, monkeypatch, job
):
    saved_dfs = []
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(
        lanes,
        "saved_counting",
        lambda df: saved_dfs.append(df.select("*")) or saved_counting(df),
    )
    getattr(mixed_ops, job)(
        spark, write_export(requests=make_requests(("refuel_van", "s", 1, 5))).folder
    )
    by_van = [
        [shuffle for shuffle in shuffles if "tag#" in shuffle]
        for shuffles in shuffles_above(saved_dfs[0], "[seq#")
    ]
    assert [len(shuffles) for shuffles in by_van] == [1, 1, 1]


def test_trips_with_null_tag_are_distributed_across_partitions(
    spark, write_export, rows_per_task
):
    export = write_export(
        requests=make_requests(
            *[("drive_van", "s", None, "yard")] * 3000, ("drive_van", None, 7, "yard")
        )
        * 2
    )
    rows_per_task(2000)
    lane = prepare_lane(spark, export, ["takeover_van", "refuel_van", "drive_van"])
    assert lane.gathered
    assert (
        max(
            size
            for _, size in lane.requests.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        <= 2000
    )
    assert set(lane.requests.groupBy("id", "tag").count().collect()) == {
        ("s", None, 3000),
        (None, 7, 1),
    }
