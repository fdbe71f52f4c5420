"""Tests that ordering keys are assigned to requests with as few shuffles as possible."""

import random
from datetime import date, datetime

import pytest

from gridhaul.operators import timeline
from gridhaul.operators.timeline import with_ordering_key
from gridhaul.runtime import as_table
from tests.shuffles import shuffles_above

WEEKS = [date(1969, 12, 29), date(2026, 3, 2), date(2026, 3, 9)]


@pytest.fixture
def shuffles_to_order(spark, settings, monkeypatch):
    """Return a function that takes rows in expected order, verifies their ordering keys and counts the shuffles."""
    materialized_dfs = []
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    monkeypatch.setattr(
        timeline, "as_table", lambda df: materialized_dfs.append(df) or as_table(df)
    )

    def count_shuffles(batch_type, rows):
        input_df = spark.createDataFrame(
            random.Random(0).sample(rows * 2, 2 * len(rows)),
            f"batch {batch_type}, seq long",
        )
        keyed_df = with_ordering_key(input_df, ["batch", "seq"])
        actual_rows = sorted(set(keyed_df.collect()), key=lambda row: row.turn)
        assert [row[:2] for row in actual_rows] == rows and len(
            {row.turn for row in actual_rows}
        ) == len(rows)
        return sum(
            len(shuffles)
            for df in (*materialized_dfs, keyed_df)
            for shuffles in shuffles_above(df, "seq#")
        )

    return count_shuffles


def test_orders_date_batches_without_shuffle(shuffles_to_order):
    assert (
        shuffles_to_order(
            "date", [(week, seq) for week in WEEKS for seq in (-5, 0, 7, 10**12)]
        )
        == 0
    )


@pytest.mark.parametrize(
    "weeks, seqs", [(WEEKS, [-(2**63), 0, 2**63 - 1]), ([None, *WEEKS], [1, 2])]
)
def test_falls_back_to_sort_when_key_cannot_be_packed(shuffles_to_order, weeks, seqs):
    assert (
        shuffles_to_order("date", [(week, seq) for week in weeks for seq in seqs]) == 1
    )


def test_sorts_and_deduplicates_timestamp_batches_in_one_shuffle(shuffles_to_order):
    arrivals = [
        (datetime(2026, 3, 2, hour), seq - 100 * hour)
        for hour in range(20)
        for seq in range(9)
    ]
    assert shuffles_to_order("timestamp_ntz", arrivals) == 1


def test_orders_integer_batches_without_shuffle(shuffles_to_order):
    assert (
        shuffles_to_order(
            "int",
            [(stage, seq) for stage in (1, 2, 4) for seq in (-(2**63), 9 - 2**63)],
        )
        == 0
    )
