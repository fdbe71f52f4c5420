"""Spark session utilities: configuration, shared storage and checkpointing."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

ROWS_PER_TASK_KEY = "spark.gridhaul.rowsPerTask"

# Partition size bounds for wide rows: the minimum worth the task overhead, and the maximum that sorts in memory.
_FEW_WIDE_ROWS, _MANY_WIDE_ROWS = 10_000, 200_000

_DEFAULT_SPARK_CONF = {
    # Iterative jobs plan many similar queries. These settings reduce the per-query overhead of
    # code generation, remote class loading and plan formatting.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs also accumulate checkpoints. Let Spark clean up those that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.unix.domain.socket.enabled": "true",
}

# Paths written by :func:`as_table` in this process, keyed by the DataFrame that reads them.
_working_tables: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a session builder tuned for these jobs. The jobs do not require these settings."""
    return SparkSession.builder.appName(app_name).config(map=_DEFAULT_SPARK_CONF)


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum rows per group for a single task or broadcast. Larger groups are split."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, "1000000"))


def estimate_partition_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the number of partitions for ``row_count`` wide rows.

    Wide rows compress so well that AQE, which sizes partitions by shuffle bytes, creates tasks that spill.
    The minimum is two, because a join would reshuffle a single partition.
    """
    cores = spark.sparkContext.defaultParallelism
    task_waves = math.ceil(row_count / _MANY_WIDE_ROWS / cores)
    return max(2, min(task_waves * cores, math.ceil(row_count / _FEW_WIDE_ROWS)))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only for local sessions, which fall back to a temporary directory.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="gridhaul-")
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/gridhaul-{purpose}-{uuid.uuid4().hex[:12]}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, so the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def as_table(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Materialize ``rows`` as a Parquet table and read it back, optionally in another session.

    Prefer this to :func:`checkpoint` for iterative self-joins. A checkpoint inherits its plan's
    size estimate, which is squared on each iteration, whereas a table reports its actual size.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    table = (reader or rows.sparkSession).read.schema(rows.schema).parquet(path)
    _working_tables[table] = path
    return table


def drop_working_tables(*tables: DataFrame) -> None:
    """Delete tables created by :func:`as_table`, which must no longer be in use. Other DataFrames are ignored."""
    for table in tables:
        if table_dir := _working_tables.pop(table, None):
            sc = table.sparkSession.sparkContext
            path = sc._jvm.org.apache.hadoop.fs.Path(table_dir)
            path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)


def saved_counting(
    rows: DataFrame,
    condition: str = "true",
    save: Callable[[DataFrame], DataFrame] = checkpoint,
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count those matching ``condition`` in the same job."""
    materialized_df, (match_count,) = materialize_with_metrics(
        rows, [f"count_if({condition})"], save
    )
    return materialized_df, match_count


def materialize_with_metrics(
    rows: DataFrame,
    aggregates: Sequence[str],
    save: Callable[[DataFrame], DataFrame] = checkpoint,
) -> tuple[DataFrame, list]:
    """Materialize ``rows`` and compute the given SQL aggregates in the same job."""
    observation = Observation()
    metrics = {f"measure{index}": F.expr(sql) for index, sql in enumerate(aggregates)}
    materialized_df = save(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    values = observation.get
    return materialized_df, [values[name] for name in metrics]


def materialize_tables(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Materialize several tables concurrently with :func:`as_table`."""
    spark = next(iter(tables.values())).sparkSession
    return dict(zip(tables, run_concurrently(spark, as_table, tables.values())))


def run_concurrently[Item, Result](
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark action per item concurrently, so small jobs do not leave cores idle."""
    items = list(items)
    if len(items) < 2:
        return [action(item) for item in items]
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
