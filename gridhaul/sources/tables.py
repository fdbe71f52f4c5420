"""Readers for an export: a directory with one ``NAME.parquet`` per table."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from gridhaul.network import Network
from gridhaul.schema import REQUESTS_SCHEMA, SNAPSHOT_SCHEMAS, TableSchema


class SchemaError(ValueError):
    """A stored table is missing or does not match its declared schema."""


def table_path(base_dir: str, name: str) -> str:
    """Return the path of a table within an export or a published version."""
    return f"{str(base_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a table that has no declared schema, inferring it from the files."""
    return spark.read.parquet(table_path(base_dir, name))


def read_network(spark: SparkSession, base_dir: str) -> Network:
    """Read the network snapshot from ``base_dir``."""
    return Network(
        lambda name: _read_with_schema(spark, base_dir, name, SNAPSHOT_SCHEMAS[name])
    )


def read_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the raw request log from ``base_dir``, including redelivered duplicates."""
    return _read_with_schema(spark, base_dir, "requests", REQUESTS_SCHEMA)


def _read_with_schema(
    spark: SparkSession, base_dir: str, name: str, table: TableSchema
) -> DataFrame:
    """Validate the stored schema, then read the table with the declared one.

    Without validation, Spark would silently fill missing columns with nulls.
    """
    path = table_path(base_dir, name)
    try:
        actual_types = dict(spark.read.parquet(path).dtypes)
    except AnalysisException as error:
        raise SchemaError(f"table {name} is missing or unreadable at {path}") from error
    for field in table.schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            raise SchemaError(f"table {name} has no column {field.name}")
        if actual_types[field.name] != expected_type:
            raise SchemaError(
                f"column {name}.{field.name} is {actual_types[field.name]}, expected {expected_type}"
            )
    return spark.read.schema(table.schema).parquet(path)
