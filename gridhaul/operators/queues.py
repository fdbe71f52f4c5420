"""First-in, first-out matching of supplies to demands."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridhaul.operators.joins import union_all
from gridhaul.operators.timeline import (
    has_no_hot_keys,
    with_row_number,
    with_running_aggregates,
)
from gridhaul.runtime import saved_counting


def build_queue(
    df: DataFrame, key: Sequence[str], struct_col: str, *fields: str | Column
) -> DataFrame:
    """Build a :func:`match_fifo` input: ``key``, positive ``quantity``, and a struct of ``fields`` as the sort key."""
    return df.where("quantity > 0").select(
        *key, "quantity", F.struct(*fields).alias(struct_col)
    )


def match_fifo(
    supplies: DataFrame, demands: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Allocate supplies to demands in FIFO order per key. Both inputs come from :func:`build_queue`.

    Returns the key, both structs and the matched ``quantity``. Unmatched quantity on either side
    has a null struct for the other side.

    Each row covers an interval of its side's cumulative quantity, and intervals are split at every row boundary.
    The output is thus no larger than the input, no join is needed, and skew is handled as for any running total.
    """
    sides = [supplies.columns[-1], demands.columns[-1]]
    df, row_count = saved_counting(
        union_all([supplies, demands]).withColumn("side", F.isnull(sides[0]))
    )
    if has_no_hot_keys(df, row_count, key):
        window = (
            Window.partitionBy(*key, "side")
            .orderBy(*sides)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        df = df.repartition(*key).withColumn("end", F.sum("quantity").over(window))
        row_count = 0
    else:
        df = with_row_number(df, [*key, "side"], sides, "end", step="quantity")

    # Emit both endpoints of each interval, since there may be no next row starting where it ends.
    endpoints = df.selectExpr(
        "*", "explode(array(end - quantity, end)) as turn"
    ).groupBy(*key, "turn")
    start_template = (
        "max(if({0} is not null and turn < end, struct(end, {0} as row), null)) as _{0}"
    )
    segments = endpoints.agg(*(F.expr(start_template.format(side)) for side in sides))
    segments = with_running_aggregates(
        segments,
        2 * row_count,
        key,
        sums={},
        lasts={side: f"_{side}" for side in sides},
    )
    ends = ", ".join(f"if({side}.end > turn, {side}.end, null)" for side in sides)
    active_exprs = (
        f"if({side}.end > turn, {side}.row, null) as {side}" for side in sides
    )
    return segments.selectExpr(
        *key, *active_exprs, f"least({ends}) - turn as quantity"
    ).where("quantity is not null")
