"""Joins, unions and merges."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhaul.runtime import rows_per_task


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_by_key(df: DataFrame, count_col: str, *key: str) -> DataFrame:
    """Return the number of rows per key in ``count_col``."""
    return df.groupBy(*key).agg(F.expr(f"count(*) as {count_col}"))


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if ``max_rows``, an upper bound on the row count, fits one task. Assumes narrow rows."""
    return F.broadcast(df) if max_rows <= rows_per_task(df.sparkSession) else df


def repartition_for_fanout(df: DataFrame, *key: str) -> DataFrame:
    """Repartition with an explicit partition count, since AQE would size partitions by the data before fan-out."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key
    )


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str = "left",
) -> DataFrame:
    """Join ``lookup`` to ``df``, whose join key may be skewed.

    ``on`` lists the shared join key columns, or maps each key column of ``lookup`` to an expression
    over ``df``. The non-key columns of ``lookup`` are added to ``df``.

    Adaptive query execution (AQE) splits a hot key only if the join has its own shuffle on both sides,
    not one shared with an aggregation or another join on the same key. A join-specific hash is added
    to the join key to force that shuffle. It costs nothing when ``lookup`` is broadcast.
    """
    join_keys = on if isinstance(on, Mapping) else {name: name for name in on}
    value_cols = [name for name in lookup.columns if name not in join_keys]
    aliases = [f"_key{i}" for i in range(len(join_keys))]
    lookup = lookup.selectExpr(
        *(f"{name} as {alias}" for name, alias in zip(join_keys, aliases)), *value_cols
    )
    signature = " ".join(value_cols)
    hashes = [
        f"xxhash64('{signature}', {', '.join(side)})"
        for side in (join_keys.values(), aliases)
    ]
    key_pairs = [hashes, *zip(join_keys.values(), aliases)]
    condition = " and ".join(f"{left} = {right}" for left, right in key_pairs)
    return df.join(lookup, F.expr(condition), how).drop(*aliases)


def get_latest_records(df: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """Return the latest record per key, using partial aggregation to reduce the shuffle."""
    values_sql = ", ".join(name for name in df.columns if name not in key)
    return (
        df.groupBy(*key)
        .agg(F.expr(f"max_by(struct({values_sql}), {order}) as _last"))
        .select(*key, "_last.*")
    )


def merge_changes(
    target: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Apply upserts and deletes from a full-row change feed, ordered by ``turn`` and with a ``deleted`` flag.

    The result keeps ``turn``, which is null for unchanged rows.
    The merge takes a single shuffle, and each task drops locally superseded changes before it.
    """
    window_sql = f"over (partition by {', '.join(key)} order by turn desc nulls last)"
    return (
        union_all([target, changes])
        .selectExpr("*", f"rank() {window_sql} as _rank")
        .where("_rank = 1")
        .selectExpr("*", f"row_number() {window_sql} as _copy")
        .where("turn is null or (_copy = 1 and not deleted)")
        .drop("_rank", "_copy", "deleted")
    )
