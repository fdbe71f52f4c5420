"""Snapshot repair matches a reference implementation that iteratively removes orphan rows until none remain."""

from gridhaul.plans import publishing
from gridhaul.reports.audits import FOREIGN_KEYS
from gridhaul.schema import SNAPSHOT_SCHEMAS
from gridhaul.sources.store import VersionedStore
from tests.exports import assert_rows, assert_tables
from tests.sequential import non_null_set

OPTIONAL_REFERENCES = {"manager", "driven_by", "work_for", "trainers"}


def broken_values(model, table, row):
    violations = {}
    for _, column, parent_table in (fk for fk in FOREIGN_KEYS if fk[0] == table):
        parents, value = getattr(model, parent_table), (
            (row["id"], row["tag"]) if column == "tag" else row[column]
        )
        values = non_null_set(value if isinstance(value, list) else [value])
        valid = {
            key
            for key in values & parents.keys()
            if table != "fund" or parents[key].get("is_owner", True)
        }
        if invalid := values - valid:
            violations[column] = invalid
    return violations


def test_orphan_removal_cascades_to_dependent_rows(spark, export, output):
    original = export.model()
    model = export.model()
    row_count = None
    while row_count != (
        row_count := sum(len(model.rows(table)) for table in SNAPSHOT_SCHEMAS)
    ):
        for table in SNAPSHOT_SCHEMAS:
            rows = getattr(model, table).items()
            setattr(
                model,
                table,
                {
                    key: row
                    for key, row in rows
                    if broken_values(model, table, row).keys() <= OPTIONAL_REFERENCES
                },
            )

    report = []
    quarantine = {table: [] for table, _, _ in FOREIGN_KEYS}
    for table in quarantine:
        for key, row in getattr(original, table).items():
            if violations := broken_values(model, table, row):
                retained_row = getattr(model, table).get(key)
                columns = ",".join(sorted(violations))
                row_key = "|".join(
                    str(row[key_column]) for key_column in SNAPSHOT_SCHEMAS[table].key
                )
                cascaded = not broken_values(original, table, row)
                report.append(
                    (
                        table,
                        row_key,
                        "cleared" if retained_row else "quarantined",
                        columns,
                        cascaded,
                    )
                )
                if not retained_row:
                    quarantine[table].append(row | {"broken_columns": columns})
                    continue
                for column, invalid in violations.items():
                    retained_row[column] = (
                        list(set(row[column]) - invalid)
                        if isinstance(row[column], list)
                        else None
                    )

    assert_rows(publishing.snapshot_repair(spark, export.folder, output), report)
    tables = VersionedStore(spark, output).tables()
    assert_tables(tables, model)
    for table, rows in quarantine.items():
        assert_rows(tables[f"quarantined_{table}"], rows)
