"""The request feed: a streaming source of Parquet files in a landing directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gridhaul.operators.timeline import split_into_ranges
from gridhaul.runtime import rows_per_task
from gridhaul.schema import REQUESTS_SCHEMA
from gridhaul.sources.files import Folder

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
# Late requests must not be dropped, so there is no watermark and state is never evicted.
# RocksDB keeps that state on disk, and changelog checkpointing writes only each batch's changes.
_ROCKSDB_STATE_CONF = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_feed(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the files arriving in ``landing_dir`` as a stream of requests."""
    return spark.readStream.schema(REQUESTS_SCHEMA.schema).parquet(str(landing_dir))


def start(
    spark: SparkSession, writer: DataStreamWriter, state_partitions: int | None = None
) -> StreamingQuery:
    """Start a streaming query, using RocksDB unless the session configures another state store.

    ``state_partitions`` is fixed when the query first starts, and AQE does not adjust it.
    It defaults to the session's number of shuffle partitions.
    """
    conf_overrides = (
        {}
        if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None)
        else dict(_ROCKSDB_STATE_CONF)
    )
    if state_partitions:
        conf_overrides["spark.sql.shuffle.partitions"] = str(state_partitions)
    # A query copies the session config on start, so the original values can be restored immediately.
    original_conf = {name: spark.conf.get(name, None) for name in conf_overrides}
    try:
        for name, value in conf_overrides.items():
            spark.conf.set(name, value)
        return writer.start()
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def process_available(
    spark: SparkSession, writer: DataStreamWriter, state_partitions: int | None = None
) -> None:
    """Resume a query from its checkpoint, process all available data, and stop."""
    start(spark, writer.trigger(availableNow=True), state_partitions).awaitTermination()


def backfill(
    archive: DataFrame,
    landing_dir: str,
    job: Callable[[DataFrame], DataStreamWriter],
    num_batches: int,
) -> None:
    """Replay an archived log through a streaming job, as if the job had been running from the start.

    The archive is written to ``landing_dir`` in equal arrival-time ranges, and the job is resumed
    after each batch to mimic scheduled runs. The state partition count is sized for the archive.
    Reruns write only the requests that are not already in ``landing_dir``.
    """
    spark = archive.sparkSession
    if has_files := bool(Folder(spark, landing_dir).names()):
        archive = archive.join(
            spark.read.schema(REQUESTS_SCHEMA.schema)
            .parquet(landing_dir)
            .select("seq"),
            "seq",
            "left_anti",
        )
    arrival_expr = (
        "timestampdiff(second, timestamp_ntz'1970-01-01 00:00:00', received_at)"
    )
    row_count, time_ranges = split_into_ranges(archive, arrival_expr, num_batches)
    state_partitions = max(
        spark.sparkContext.defaultParallelism, row_count // rows_per_task(spark)
    )
    # Run the job once even with no new rows, to create its tables or finish processing an earlier batch.
    for lower, upper in time_ranges or [(0, 0)]:
        if row_count or not has_files:
            archive.where(f"{arrival_expr} between {lower} and {upper}").write.mode(
                "append"
            ).parquet(landing_dir)
        process_available(spark, job(read_feed(spark, landing_dir)), state_partitions)
