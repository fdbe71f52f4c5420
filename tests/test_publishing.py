"""Tests for snapshot loading, request ingestion and versioned output."""

from collections import Counter
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gridhaul.plain_sql import load_sql
from gridhaul.plans import publishing
from gridhaul.reports.standard import VIEWS
from gridhaul.schema import SNAPSHOT_SCHEMAS
from gridhaul.sources.store import VersionedStore
from gridhaul.sources.tables import SchemaError, read_network
from tests.exports import assert_rows
from tests.generated import OVERLONG_TEXT
from tests.sequential import validate_request, non_null_set, unique


def test_load_counts_every_relation_and_registers_views(spark, medium):
    tables = medium.tables
    workers = medium.tables["workers"]
    expected_counts = {name: len(tables[name]) for name in SNAPSHOT_SCHEMAS}
    expected_counts["business_owners"] = sum(
        user["is_owner"] for user in tables["users"]
    )
    array_columns = {
        "work_for": "work_for",
        "trains": "trainers",
        "worker_certifications": "certifications",
    }
    for name, column in array_columns.items():
        expected_counts[name] = sum(
            len(non_null_set(worker[column])) for worker in workers
        )
    counts = publishing.network_load(spark, medium.folder).collect()
    assert {
        row.relation: row.rows_loaded + row.rows_quarantined for row in counts
    } == expected_counts
    assert all(spark.table(row.relation).count() == row.rows_loaded for row in counts)
    assert all(spark.catalog.tableExists(view) for view in VIEWS)
    assert_rows(
        spark.sql("select * from display_driver_view"),
        medium.sql(load_sql("reports/driver_report")),
    )


def test_load_registers_fuel_required_sql_function(spark, write_export):
    publishing.network_load(
        spark, write_export(locations=[("a", 0, 0, None), ("b", 3, 4, None)]).folder
    )
    legs = spark.sql(
        "select label, fuel_required('a', label), fuel_required(label, '?') from locations"
    )
    assert_rows(legs, [("a", 0, None), ("b", 6, None)])


def test_load_validates_each_relation_independently(spark, write_export, output):
    export = write_export(
        users=[
            ("fits", "𝓀" * 100, None, None, None, True),
            ("wordy", "k" * 101, None, "a" * 501, None, True),
        ],
        workers=[("w", ["s", "s", None, OVERLONG_TEXT], None, [OVERLONG_TEXT])],
    )
    counts = publishing.network_load(spark, export.folder, output)
    assert counts.count() == 15
    assert_rows(
        counts.where("rows_loaded + rows_quarantined > 0"),
        [
            ("users", 1, 1),
            ("business_owners", 2, 0),
            ("workers", 1, 0),
            ("work_for", 1, 1),
            ("worker_certifications", 1, 0),
        ],
    )
    assert_rows(spark.sql("select username from display_owner_view"), [("fits",)])
    quarantine = VersionedStore(spark, output).read("quarantine")
    assert_rows(
        quarantine.select(
            "relation",
            "offending_columns",
            F.get_json_object("row_values", "$.username"),
        ),
        [("users", "first_name,address", "wordy"), ("work_for", "id", "w")],
    )


@pytest.mark.parametrize(
    ("columns", "message"),
    [
        (None, "table products is missing"),
        ({"barcode": ["1"], "weight": [1]}, "products has no column iname"),
        (
            {"barcode": [1], "iname": ["salt"], "weight": [1]},
            "products.barcode is bigint, expected string",
        ),
    ],
)
def test_schema_mismatch_raises_descriptive_error(spark, tmp_path, columns, message):
    if columns:
        pq.write_table(pa.table(columns), tmp_path / "products.parquet")
    with pytest.raises(SchemaError, match=message):
        read_network(spark, str(tmp_path)).tables("products")


def test_intake_deduplicates_requests_and_is_idempotent(
    spark, export, write_export, output
):
    seq_counts = Counter(req["seq"] for req in export.requests)
    expected = []
    for req in unique(export.requests):
        status, argument = validate_request(req)
        is_late = req["received_at"] - req["issued_at"] > timedelta(minutes=15)
        metadata = {
            "copies": seq_counts[req["seq"]],
            "status": status,
            "bad_argument": argument,
            "is_late": is_late,
        }
        expected.append(req | metadata)

    publishing.request_intake(
        spark, write_export(requests=export.requests[::2]).folder, output
    )
    for _ in range(2):
        assert_rows(publishing.request_intake(spark, export.folder, output), expected)
    store = VersionedStore(spark, output)
    assert store.numbers() == [1, 2]
    assert_rows(
        store.appended("valid").drop("copies"),
        [row for row in expected if row["status"] == "valid"],
    )
    assert_rows(
        store.appended("quarantine").drop("copies"),
        [row for row in expected if row["status"] != "valid"],
    )
    assert Path(store.folder(store.version()), "valid.parquet", "op=drive_van").is_dir()


@pytest.mark.parametrize("source", ["tangled", "blank"])
def test_published_reports_replace_previous_version(
    spark, small, output, source, request
):
    export = request.getfixturevalue(source)
    expected = []
    publishing.publish_reports(spark, small.folder, output)
    profile = publishing.publish_reports(spark, export.folder, output)
    reports = VersionedStore(spark, output).tables()
    assert len(reports) == 7
    for name, report in reports.items():
        rows = export.sql(load_sql(f"reports/{name}"))
        assert_rows(report, rows)
        for column in report.columns:
            values = [row[column] for row in rows]
            expected.append(
                (
                    name,
                    column,
                    len(values),
                    values.count(None),
                    len(non_null_set(values)),
                )
            )
    assert_rows(profile, expected)


def test_publish_is_atomic_on_write_failure(spark, output):
    store = VersionedStore(spark, output)
    with pytest.raises(FileNotFoundError, match="no complete version"):
        store.read("a")
    store.publish({"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(Exception, match="made-up failure"):
        store.publish(
            {
                "a": spark.range(2),
                "b": spark.range(2).where("raise_error('made-up failure') is null"),
            }
        )
    assert {
        name: df.count() for name, df in VersionedStore(spark, output).tables().items()
    } == {"a": 1, "b": 1}


def test_conflicting_commit_to_same_version_fails(spark, output):
    store = VersionedStore(spark, output)
    first = store.stage({"a": spark.range(1)})
    second = store.stage({"a": spark.range(2)})
    store.commit(second)
    with pytest.raises(FileExistsError):
        store.commit(first)
    assert store.read("a").count() == 2
