"""Test that one skewed key does not impose the cost of block splitting on the other keys."""

from gridhaul.operators import timeline
from gridhaul.operators.timeline import cut_points, with_running_aggregates
from tests.exports import assert_rows


def test_running_total_splits_only_hot_key_into_blocks(
    spark, rows_per_task, monkeypatch
):
    row_counts = []
    monkeypatch.setattr(
        timeline,
        "cut_points",
        lambda df, size: row_counts.append(df.count()) or cut_points(df, size),
    )
    rows_per_task(100)
    skewed_df = spark.range(3000).selectExpr(
        "id as turn", "if(id % 10 = 0, null, id) as key"
    )
    expected = [
        (turn, turn, 1) if turn % 10 else (turn, None, turn // 10 + 1)
        for turn in range(3000)
    ]
    assert_rows(
        with_running_aggregates(skewed_df, 3000, ["key"], sums={"total": "1L"}),
        expected,
    )
    assert row_counts == [300]
