"""A snapshot of the delivery network."""

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from gridhaul.schema import SNAPSHOT_SCHEMAS


class Network:
    """An immutable collection of the eleven snapshot tables, accessed as ``network.vans`` or ``network["vans"]``.

    Tables are loaded lazily on first access, so a job reads only the tables it needs.
    """

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = cache(open_table)

    @classmethod
    def empty(cls, spark: SparkSession) -> "Network":
        """Create a network of empty tables with the snapshot schemas."""

        def create_empty_table(name: str) -> DataFrame:
            fields = SNAPSHOT_SCHEMAS[name].schema
            null_exprs = [
                f"cast(null as {field.dataType.simpleString()}) as {field.name}"
                for field in fields
            ]
            return spark.range(0).selectExpr(*null_exprs).where("false")

        return cls(create_empty_table)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SNAPSHOT_SCHEMAS:
            raise AttributeError(f"the network has no table {name!r}")
        return self[name]

    def replace(self, tables: Mapping[str, DataFrame]) -> "Network":
        """Return a copy of this network with the given tables replaced."""
        return Network(lambda name: tables[name] if name in tables else self[name])

    def tables(self, *names: str) -> dict[str, DataFrame]:
        """Return the requested tables keyed by name, or all eleven if no names are given."""
        return {name: self[name] for name in names or SNAPSHOT_SCHEMAS}
