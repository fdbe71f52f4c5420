"""Pipeline steps shared across jobs."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from gridhaul.changes.batch import Applied, apply_requests
from gridhaul.sources.store import VersionedStore
from gridhaul.sources.tables import read_network, read_requests


def apply_request_log(
    spark: SparkSession,
    folder: str,
    ops: Iterable[str] | None = None,
    keep: Sequence[str] = (),
) -> Applied:
    """Apply an export's requests for the given operations to its snapshot, in ``seq`` order."""
    return apply_requests(
        read_network(spark, folder), read_requests(spark, folder), ops, keep=keep
    )


def publish_state(
    batch_result: Applied, output: str | None, *table_names: str
) -> Applied:
    """Publish post-batch tables (all changed tables by default) and return a result backed by the written files."""
    store = VersionedStore(batch_result.outcomes.sparkSession, output)
    version = store.publish(
        batch_result.after.tables(*table_names) if table_names else batch_result.changed
    )
    return batch_result.reading(store.tables(version))


def publish_table(
    name: str, df: DataFrame, output: str | None, partition_by: str | None = None
) -> DataFrame:
    """Publish one table and read it back."""
    store = VersionedStore(df.sparkSession, output)
    return store.read(
        name,
        store.publish(
            {name: df}, partition_by={name: partition_by} if partition_by else None
        ),
    )
