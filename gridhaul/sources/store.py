"""Versioned output with atomic commits: readers see all tables of a version or none of them.

Layout under the root directory::

    data/<version>-<attempt>/<table>.parquet
    commits/<version>.json

Each attempt writes to its own directory, and the commit file that references it is written last.
Nothing is overwritten or deleted: a failed attempt is never referenced by a commit.
"""

import json
import logging
import uuid
from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridhaul.network import Network
from gridhaul.operators.joins import union_all
from gridhaul.runtime import run_concurrently, new_scratch_path
from gridhaul.sources.files import Folder
from gridhaul.sources.tables import table_path

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Version:
    """Version metadata stored in a commit file."""

    number: int
    attempt: str
    schemas: dict[str, dict]
    partition_by: dict[str, str]
    label: str | None


class VersionedStore:
    """Numbered versions of a set of tables, supporting a single writer and multiple readers.

    If ``root`` is omitted, the store uses a new path under the session's checkpoint directory and logs it.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark, "output")
        if not root:
            _log.warning("no output folder was given; publishing to %s", self.root)
        self._commits = Folder(spark, f"{self.root}/commits")
        self._known: dict[int, Version] = {}

    def numbers(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        return sorted(int(name.removesuffix(".json")) for name in self._commits.names())

    def current(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        return max(self.numbers(), default=0)

    def version(self, number: int | None = None) -> Version:
        """Return the metadata of a committed version, defaulting to the latest."""
        number = number or self.current()
        if number not in self._known:
            if not self._commits.has(_commit_filename(number)):
                raise FileNotFoundError(
                    f"{self.root} has no complete version {number or 'yet'}"
                )
            self._known[number] = Version(
                **json.loads(self._commits.read(_commit_filename(number)))
            )
        return self._known[number]

    def folder(self, version: Version) -> str:
        """Return a version's data directory. It uses the export layout, so any job can read it."""
        return f"{self.root}/data/{version.number:08d}-{version.attempt}"

    def stage(
        self,
        tables: Mapping[str, DataFrame],
        number: int | None = None,
        partition_by: Mapping[str, str] | None = None,
        label: str | None = None,
    ) -> Version:
        """Write a version's tables without committing them. Defaults to the next version number."""
        version = Version(
            number=number or self.current() + 1,
            attempt=uuid.uuid4().hex[:12],
            schemas={name: df.schema.jsonValue() for name, df in tables.items()},
            partition_by=dict(partition_by or {}),
            label=label,
        )

        def write_table(name: str) -> None:
            partition_column = version.partition_by.get(name)
            # Rebalance so that small partitions produce one file and large ones are split across tasks.
            df = (
                tables[name].hint("rebalance", partition_column)
                if partition_column
                else tables[name]
            )
            df.write.parquet(
                table_path(self.folder(version), name), partitionBy=partition_column
            )

        run_concurrently(self.spark, write_table, tables)
        return version

    def commit(self, version: Version) -> None:
        """Make a staged version visible to readers. Fails if its number is already committed."""
        self._commits.create(
            _commit_filename(version.number), json.dumps(asdict(version))
        )

    def publish(self, tables: Mapping[str, DataFrame], **options) -> Version:
        """Stage and commit a version. ``options`` are passed to :meth:`stage`."""
        version = self.stage(tables, **options)
        self.commit(version)
        return version

    def read(self, name: str, version: Version | None = None) -> DataFrame:
        """Read one table from a version, defaulting to the latest."""
        return self.read_all(name, [version or self.version()])

    def tables(self, version: Version | None = None) -> dict[str, DataFrame]:
        """Read all tables from a version, defaulting to the latest."""
        version = version or self.version()
        return {name: self.read(name, version) for name in version.schemas}

    def network(self, initial_network: Network) -> Network:
        """Return the current network state, using ``initial_network`` for tables not in the latest version."""
        return (
            initial_network.replace(self.tables())
            if self.current()
            else initial_network
        )

    def appended(self, name: str, start_version: int = 1) -> DataFrame:
        """Read the rows appended to a table, such as a ledger, from ``start_version`` onward."""
        versions = [
            self.version(number) for number in self.numbers() if number >= start_version
        ]
        versions = [version for version in versions if name in version.schemas]
        if not versions:
            raise FileNotFoundError(
                f"{self.root} has no complete version with a table {name}"
            )
        if name in versions[-1].partition_by:
            return union_all(self.read(name, version) for version in versions)
        return self.read_all(name, versions)

    def read_all(self, name: str, versions: list[Version]) -> DataFrame:
        """Read an unpartitioned table across one or more versions."""
        schema = StructType.fromJson(versions[-1].schemas[name])
        paths = [table_path(self.folder(version), name) for version in versions]
        return self.spark.read.schema(schema).parquet(*paths).selectExpr(*schema.names)


def _commit_filename(number: int) -> str:
    return f"{number:08d}.json"
