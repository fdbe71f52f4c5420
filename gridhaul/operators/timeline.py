"""Running totals, ranks and scans over rows ordered by a ``turn`` column."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DateType, IntegralType

from gridhaul.operators.joins import union_all
from gridhaul.runtime import as_table, checkpoint, rows_per_task, saved_counting


def with_sequence_number(rows: DataFrame, *order: str | Column) -> DataFrame:
    """Add ``turn``, a non-consecutive ID that increases in the given order, and checkpoint to keep it stable."""
    return checkpoint(
        rows.orderBy(*order).withColumn("turn", F.monotonically_increasing_id())
    )


def with_ordering_key(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add a sort key ``turn`` that increases in the given order. Duplicate rows either share it or are dropped.

    Date and integer columns are packed into ``turn`` if their ranges allow, which avoids a sort.
    """
    if packed_expr := _packed(rows, order):
        return rows.selectExpr("*", f"{packed_expr} as turn")
    columns = list(dict.fromkeys([*order, *rows.columns]))
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*columns)
    # Duplicates are adjacent after the sort, so this window needs no extra shuffle.
    window = Window.partitionBy(*columns).orderBy(F.lit(1))
    deduplicated = (
        sorted_rows.withColumn("_copy", F.row_number().over(window))
        .where("_copy = 1")
        .drop("_copy")
    )
    return as_table(deduplicated.withColumn("turn", F.monotonically_increasing_id()))


def _packed(rows: DataFrame, order: Sequence[str]) -> str | None:
    """Return SQL that packs the columns into one order-preserving 63-bit integer, or None if that is not possible."""
    dtypes = {name: rows.schema[name].dataType for name in order}
    if not all(isinstance(dtype, DateType | IntegralType) for dtype in dtypes.values()):
        return None
    int_exprs = [
        f"bigint({f'unix_date({name})' if dtype == DateType() else name})"
        for name, dtype in dtypes.items()
    ]
    stats = rows.selectExpr(
        *(f"array(min({e}), max({e}), count_if({e} is null))" for e in int_exprs)
    ).first()
    packed_expr, cardinality = "0L", 1
    for int_expr, (low, high, null_count) in zip(int_exprs, stats):
        if (
            null_count
            or low is None
            or (cardinality := cardinality * (high - low + 1)) >= 2**63
        ):
            return None
        packed_expr = f"({packed_expr}) * {high - low + 1}L + ({int_expr} - ({low}L))"
    return packed_expr


def hot_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that exceed the per-task row limit, each with its ``count``."""
    return (
        rows.groupBy(*key).count().where(f"count > {rows_per_task(rows.sparkSession)}")
    )


def has_no_hot_keys(rows: DataFrame, size: int, key: Sequence[str]) -> bool:
    """Return whether the ``size`` rows have no hot key, counting per key only if the upper bound is inconclusive."""
    return (
        key_size_bound(rows, size, key) <= rows_per_task(rows.sparkSession)
        or not hot_keys(rows, key).count()
    )


def key_size_bound(rows: DataFrame, at_most: int, key: Sequence[str]) -> int:
    """Return an upper bound on the rows per key: ``at_most`` if that fits one task, otherwise a tighter bound.

    Keys are counted in a few thousand hash buckets to keep the shuffle minimal.
    """
    num_tasks = math.ceil(at_most / rows_per_task(rows.sparkSession))
    if num_tasks <= 1:
        return at_most
    bucket_counts = rows.groupBy(
        F.pmod(F.xxhash64(*key), F.lit(max(1024, 32 * num_tasks)))
    ).count()
    return bucket_counts.agg(F.max("count")).first()[0] or 0


def cut_points(rows: DataFrame, size: int) -> list[int]:
    """Return the approximate ``turn`` quantiles that split ``size`` rows into task-sized ranges."""
    num_ranges = math.ceil(size / rows_per_task(rows.sparkSession))
    probabilities = [i / num_ranges for i in range(1, num_ranges)]
    return sorted(
        {
            int(quantile)
            for quantile in rows.approxQuantile("turn", probabilities, 0.1 / num_ranges)
        }
    )


def split_into_ranges(
    rows: DataFrame, number: str, num_ranges: int
) -> tuple[int, list[tuple[int, int]]]:
    """Return the row count and up to ``num_ranges`` equal-width inclusive ranges covering an integer expression."""
    row_count, low, high = rows.selectExpr(
        "count(*)", f"min({number})", f"max({number})"
    ).first()
    if low is None:
        return row_count, []
    starts = dict.fromkeys(
        low + (high + 1 - low) * i // num_ranges for i in range(num_ranges + 1)
    )
    return row_count, [
        (start, next_start - 1) for start, next_start in pairwise(starts)
    ]


def with_running_aggregates(
    rows: DataFrame,
    at_most: int,
    key: Sequence[str],
    sums: Mapping[str, str],
    lasts: Mapping[str, str] | None = None,
    order: str = "turn",
    inclusive: bool = True,
) -> DataFrame:
    """Add running sums and last non-null values per key, including the current row if ``inclusive``.

    ``at_most`` is an upper bound on the rows per key. ``sums`` and ``lasts`` map new column names to SQL
    expressions. ``order`` starts with ``turn``, optionally followed by tie-breakers.

    Hot keys are split by ``turn`` into blocks that are windowed separately. Each block is seeded
    with a row that carries the aggregates of the preceding blocks.
    """
    lasts = lasts or {}
    columns = rows.columns
    frame_end = "current row" if inclusive else "1 preceding"
    rows = rows.selectExpr(
        "*", *(f"{expr} as {name}" for name, expr in {**sums, **lasts}.items())
    )

    def build_window_exprs(
        partition_by: Sequence[str], order_by: str, end: str
    ) -> list[str]:
        frame = f"rows between unbounded preceding and {end}"
        window_sql = (
            f"over (partition by {', '.join(partition_by)} order by {order_by} {frame})"
        )
        return [
            *(f"sum({name}) {window_sql} as {name}" for name in sums),
            *(f"last({name}, true) {window_sql} as {name}" for name in lasts),
        ]

    hot_key_counts = []
    if at_most > rows_per_task(rows.sparkSession):
        rows, size = saved_counting(rows)
        if key_size_bound(rows, size, key) > rows_per_task(rows.sparkSession):
            hot_key_counts = (
                hot_keys(rows, key).select(F.xxhash64(*key), "count").collect()
            )
    if not hot_key_counts:
        return rows.selectExpr(*columns, *build_window_exprs(key, order, frame_end))

    hashes, counts = zip(*hot_key_counts)
    is_hot = F.xxhash64(*key).isin(*hashes)
    splits = [-math.inf, *cut_points(rows.where(is_hot), sum(counts)), math.inf]
    blocks = Bucketizer(splits=splits, inputCol="turn", outputCol="_block").transform(
        rows.where(is_hot)
    )
    block_totals = blocks.groupBy(*key, "_block").agg(
        *(F.expr(f"sum({name}) as {name}") for name in sums),
        *(
            F.expr(f"max_by({name}, turn) filter (where {name} is not null) as {name}")
            for name in lasts
        ),
    )
    seed_rows = block_totals.selectExpr(
        *key, "_block", *build_window_exprs(key, "_block", "1 preceding")
    )
    return (
        union_all(
            [
                blocks,
                rows.where(~is_hot),
                seed_rows.dropna("all", subset=[*sums, *lasts]),
            ]
        )
        .selectExpr(*columns, *build_window_exprs([*key, "_block"], order, frame_end))
        .where("turn is not null")
    )


def with_row_number(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str | Column],
    name: str,
    step: str = "1L",
) -> DataFrame:
    """Add a 1-based row number per key in the given order, handling skewed keys.

    If ``step`` is given, the column is the running sum of that expression instead.
    """
    rows, size = saved_counting(rows)
    if has_no_hot_keys(rows, size, key):
        window = (
            Window.partitionBy(*key)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return rows.withColumn(name, F.sum(F.expr(step)).over(window))
    with_backup = (
        rows.withColumn("_own_turn", F.col("turn")) if "turn" in rows.columns else rows
    )
    numbered = with_running_aggregates(
        with_sequence_number(with_backup, *key, *order), size, key, sums={name: step}
    )
    return numbered.drop("turn").withColumnRenamed("_own_turn", "turn")


def with_budget_check(
    rows: DataFrame,
    at_most: int,
    key: Sequence[str],
    amount: str,
    budget: str,
    name: str,
    restore_partitioning: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Flag whether each row's positive ``amount`` fits in its key's ``budget`` after earlier accepted rows.

    For amounts 6, 7 and 3 and a budget of 10, the first and last fit. Running sums resolve a key's rows up to
    the first overflow, and any later row that exceeds the budget remaining at that point. Only the rest are
    scanned sequentially. If ``restore_partitioning`` partitions those like ``rows``, the result keeps that
    partitioning.
    """
    columns = rows.columns
    rows = rows.selectExpr("*", f"if({amount} <= {budget}, {amount}, null) as _amount")
    decimal_amount = "cast(_amount as decimal(19))"
    if at_most > rows_per_task(rows.sparkSession):
        # A rejected amount can never fit later, so the number of rows to scan is bounded by the budget alone.
        rows = with_running_aggregates(
            rows, at_most, [*key, "_amount"], sums={"_alike": decimal_amount}
        )
        rows = rows.withColumn(
            "_amount", F.expr(f"if(_alike <= {budget}, _amount, null)")
        )
    rows = with_running_aggregates(rows, at_most, key, sums={"_asked": decimal_amount})
    rows = with_running_aggregates(
        rows, at_most, key, sums={"_taken": f"if(_asked <= {budget}, _amount, 0)"}
    )
    needs_scan = f"(_asked > {budget} and _amount <= {budget} - _taken) is true"
    resolved = rows.where(f"not {needs_scan}").withColumn(
        name, F.expr(f"_amount is not null and _asked <= {budget}")
    )
    inputs = [
        f"to_json(struct({', '.join(key)})) as key",
        "_amount",
        f"{budget} - _taken as room",
    ]
    pending = (
        rows.where(needs_scan).repartition(*key).sortWithinPartitions(*key, "turn")
    )
    scanned = restore_partitioning(
        pending.withColumn(
            name, scan_partitions(_check_budget_batches, inputs, BooleanType())
        )
    )
    return resolved.union(scanned).select(*columns, name)


def _check_budget_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    current_key, remaining = None, 0
    for batch in batches:
        accepted = []
        for key, amount, initial_budget in zip(
            *(get_field_values(batch, field.name) for field in batch.type)
        ):
            if key != current_key:
                current_key, remaining = key, initial_budget
            accepted.append(amount <= remaining)
            remaining -= amount * accepted[-1]
        yield pa.array(accepted, pa.bool_())


def scan_partitions(
    scan_fn: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    inputs: Sequence[str],
    result: DataType,
) -> Column:
    """Return a column computed by running ``scan_fn`` as an Arrow UDF in one pass over each sorted partition.

    ``scan_fn`` receives struct batches of the SQL expressions ``inputs``; no other column leaves the JVM.
    The UDF is marked nondeterministic so that the optimizer does not move it or remove the sort.
    """
    return F.arrow_udf(scan_fn, result).asNondeterministic()(
        F.expr(f"struct({', '.join(inputs)})")
    )


def get_field_values(batch: pa.StructArray, name: str) -> list:
    """Return a field of an Arrow batch as a Python list, converting through NumPy because it is much faster."""
    column = batch.field(name)
    if not pa.types.is_integer(column.type) or not column.null_count:
        return column.to_numpy(zero_copy_only=False).tolist()
    values = column.fill_null(0).to_numpy().astype(object)
    values[column.is_null().to_numpy(zero_copy_only=False)] = None
    return values.tolist()
