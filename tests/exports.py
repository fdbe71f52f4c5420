"""Test helpers for reading and writing exports without Spark, and for comparing results."""

from collections import Counter
from datetime import datetime, timedelta
from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from gridhaul.schema import REQUESTS_SCHEMA, SNAPSHOT_SCHEMAS
from tests.sequential import ARGUMENTS, ReferenceModel

TABLES = {**SNAPSHOT_SCHEMAS, "requests": REQUESTS_SCHEMA}
MONDAY = datetime(2026, 3, 2)


class Export:
    def __init__(self, path):
        self.folder = str(path)

    @classmethod
    def write(cls, path, **tables):
        """Write an export from rows given as dicts or as tuples in column order. Omitted tables are empty."""
        for name in TABLES:
            write_table(Path(path, f"{name}.parquet"), name, tables.get(name, []))
        return cls(path)

    @cached_property
    def tables(self):
        return {
            name: pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
            for name in TABLES
        }

    @property
    def requests(self):
        return self.tables["requests"]

    def model(self):
        return ReferenceModel(self.tables)

    def replayed(self, ops=None, order=("seq",)):
        """Replay the log and return the reference model and the requests with their outcomes."""
        model = self.model()
        return model, model.run(self.requests, ops, order)

    def sql(self, statement):
        with duckdb.connect() as connection:
            for name in TABLES:
                connection.execute(
                    f"create view {name} as from '{self.folder}/{name}.parquet'"
                )
            result = connection.sql(statement)
            return [dict(zip(result.columns, row)) for row in result.fetchall()]


def as_dicts(name, rows):
    return [
        (
            row
            if isinstance(row, dict)
            else dict(zip(TABLES[name].columns, row, strict=True))
        )
        for row in rows
    ]


def write_table(path, name, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            as_dicts(name, rows), to_arrow_schema(TABLES[name].schema)
        ),
        path,
    )


def make_requests(*calls):
    """Build requests from ``(op, *args)`` tuples, numbered from 1 and one minute apart."""
    requests = []
    for seq, (op, *values) in enumerate(calls, start=1):
        timestamp = MONDAY + timedelta(minutes=seq)
        arguments = dict(
            zip(ARGUMENTS.get(op, "").replace("*", "").split(), values, strict=True)
        )
        metadata = {
            "seq": seq,
            "op": op,
            "issued_at": timestamp,
            "received_at": timestamp,
        }
        requests.append(dict.fromkeys(REQUESTS_SCHEMA.columns) | metadata | arguments)
    return requests


def collect_dicts(df):
    return [row.asDict() for row in df.collect()]


def assert_rows(df, expected_rows):
    """Assert that ``df`` matches ``expected_rows`` in any order. Columns they omit must be null."""
    columns = df.columns

    def normalize_row(row):
        values = [row.get(name) for name in columns] if isinstance(row, dict) else row
        return tuple(
            frozenset(value) - {None} if isinstance(value, list) else value
            for value in values
        )

    actual = Counter(map(normalize_row, df.collect()))
    expected = Counter(map(normalize_row, expected_rows))
    assert (list(actual - expected)[:5], list(expected - actual)[:5]) == (
        [],
        [],
    ), f"unexpected and missing {columns}"


def assert_tables(tables, model, names=SNAPSHOT_SCHEMAS):
    for name in names:
        assert tables[name].dtypes == [
            (field.name, field.dataType.simpleString())
            for field in SNAPSHOT_SCHEMAS[name].schema
        ]
        assert_rows(tables[name], model.rows(name))
