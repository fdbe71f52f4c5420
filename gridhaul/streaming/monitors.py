"""Streaming metrics for the request feed. Requests are deduplicated, and late data is never dropped.

The transformations accept both streaming and batch DataFrames of requests.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridhaul.changes.intake import IS_LATE
from gridhaul.changes.operations import DELIVERY_OPS
from gridhaul.schema import VAN_KEY

_SHIFT_GAP = "interval 60 minutes"
_MAX_WAIT_MINUTES = 30


def request_counts(feed: DataFrame) -> DataFrame:
    """Compute the request count, late count and latest arrival time per issue hour and operation."""
    return (
        _deduplicate_requests(feed, "op", "issued_at", "received_at")
        .groupBy(F.window("issued_at", "1 hour"), "op")
        .agg(
            F.count("*").alias("requests"),
            F.expr(f"count_if({IS_LATE}) as late_requests"),
            F.max("received_at").alias("last_received"),
        )
        .selectExpr(
            "window.start as hour_start",
            "op",
            "requests",
            "late_requests",
            "last_received",
        )
    )


def location_demand(feed: DataFrame, businesses: DataFrame) -> DataFrame:
    """Aggregate purchase requests and packages per location over 24-hour windows sliding every 6 hours."""
    return (
        _deduplicate_requests(
            feed.where("op = 'purchase_product' and quantity > 0"),
            "issued_at",
            "long_name",
            "quantity",
        )
        .join(businesses, "long_name")
        .groupBy(F.window("issued_at", "24 hours", "6 hours"), "location")
        .agg(F.count("*").alias("requests"), F.sum("quantity").alias("packages"))
        .selectExpr("window.start as window_start", "location", "requests", "packages")
    )


def van_hours(feed: DataFrame) -> DataFrame:
    """Aggregate each van's activity per clock ``hour``, as input to :func:`sessionize_van_shifts`.

    A gap within an hour cannot end a shift, so this pre-aggregation preserves shift boundaries. Rows can
    be updated in any order, and each van has at most one per hour regardless of request volume.
    """
    van_requests = feed.where(F.col("op").isin(*DELIVERY_OPS)).dropna(subset=VAN_KEY)
    hourly_activity = (
        _deduplicate_requests(van_requests, "op", "issued_at", *VAN_KEY)
        .groupBy(*VAN_KEY, F.window("issued_at", "1 hour").alias("hour"))
        .agg(
            F.min("issued_at").alias("first_call"),
            F.max("issued_at").alias("last_call"),
            F.count("*").alias("requests"),
            F.expr("count_if(op = 'drive_van') as drives"),
            F.expr("count_if(op = 'purchase_product') as purchases"),
        )
    )
    return hourly_activity.withColumn("hour", F.col("hour.start"))


def sessionize_van_shifts(hourly_activity: DataFrame) -> DataFrame:
    """Sessionize stored :func:`van_hours` rows into shifts, splitting on gaps of more than 60 minutes."""
    van_window = Window.partitionBy(*VAN_KEY).orderBy("hour")
    is_shift_start = F.col("first_call") > F.lag("last_call").over(van_window) + F.expr(
        _SHIFT_GAP
    )
    return (
        hourly_activity.withColumn("begins", is_shift_start)
        .withColumn("shift", F.count_if("begins").over(van_window))
        .groupBy(*VAN_KEY, "shift")
        .agg(
            F.min("first_call").alias("shift_start"),
            F.max("last_call").alias("shift_end"),
            *(F.sum(name).alias(name) for name in ("requests", "drives", "purchases")),
        )
        .drop("shift")
    )


def trip_purchases(feed: DataFrame, businesses: DataFrame) -> DataFrame:
    """Join each drive to the purchases from that van at its destination within the next 30 minutes.

    The join key includes a 30-minute time bucket. This limits candidates to requests close in time,
    rather than the van's full history at that location, and spreads hot van keys across tasks.
    """
    bucket = f"floor(timestampdiff(minute, timestamp_ntz'0001-01-01 00:00:00', issued_at) / {_MAX_WAIT_MINUTES})"
    drives = _deduplicate_requests(
        feed.where("op = 'drive_van'"), "issued_at", *VAN_KEY, "label"
    ).selectExpr(
        "seq as drive_seq",
        *VAN_KEY,
        "label",
        "issued_at as left_at",
        f"explode(array({bucket}, {bucket} + 1)) as slot",
    )
    purchases = (
        _deduplicate_requests(
            feed.where("op = 'purchase_product'"), "issued_at", *VAN_KEY, "long_name"
        )
        .join(businesses, "long_name")
        .selectExpr(
            "seq as purchase_seq",
            *VAN_KEY,
            "location as label",
            "long_name",
            "issued_at",
            f"{bucket} as slot",
        )
    )
    return (
        drives.join(purchases, [*VAN_KEY, "label", "slot"])
        .where(
            f"issued_at >= left_at and issued_at <= left_at + interval {_MAX_WAIT_MINUTES} minutes"
        )
        .selectExpr(
            *("drive_seq", "purchase_seq", *VAN_KEY, "label", "long_name"),
            "timestampdiff(second, left_at, issued_at) as wait_seconds",
        )
    )


def _deduplicate_requests(feed: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate redelivered requests by ``seq``.

    Streaming deduplication has no map-side combine. Each Arrow batch is deduplicated before the
    shuffle, so that a heavily duplicated request does not overload a single task.
    """
    df = feed.select("seq", *columns)
    return df.mapInArrow(_deduplicate_batches, df.schema).dropDuplicates(["seq"])


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, first_indices = np.unique(batch["seq"].to_numpy(), return_index=True)
        yield batch.take(first_indices)
