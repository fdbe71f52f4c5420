"""Repair foreign key violations in a bulk-loaded snapshot.

A broken optional reference is cleared. A broken required reference quarantines its row, which cascades
to the references to that row. The required foreign keys are acyclic, so each table is checked once.
"""

from dataclasses import dataclass
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhaul.functions.text import row_key
from gridhaul.network import Network
from gridhaul.operators.joins import union_all
from gridhaul.reports.audits import FOREIGN_KEYS, find_broken_references
from gridhaul.runtime import materialize_tables
from gridhaul.schema import SNAPSHOT_SCHEMAS

_LIST_COLUMNS = ("work_for", "trainers")
_OPTIONAL_REFERENCES = ("manager", "driven_by", *_LIST_COLUMNS)


class RepairError(RuntimeError):
    """A repaired snapshot still has a broken reference."""


@dataclass(frozen=True)
class Repair:
    """The result of repairing a network.

    Attributes:
        before: The network as it was loaded.
        faults: For each table with foreign keys, the primary key of every violating row, its
            ``broken_columns``, whether it is ``quarantined``, whether all its violations ``cascaded``
            from other rows, and the ``broken`` values of its optional columns.
    """

    before: Network
    faults: dict[str, DataFrame]

    def repaired(self, table_name: str) -> DataFrame:
        """Return a table with its quarantined rows removed and its broken optional references cleared."""
        if table_name not in self.faults:
            return self.before[table_name]

        def repaired_column_sql(column: str) -> str:
            broken_values = f"filter(broken, fault -> fault.column = '{column}').value"
            if column in _LIST_COLUMNS:
                valid_entries = f"filter({column}, entry -> array_contains({broken_values}, entry) is not true)"
                return f"if(broken is null, {column}, {valid_entries})"
            return (
                f"if(size({broken_values}) > 0, null, {column})"
                if column in _OPTIONAL_REFERENCES
                else column
            )

        df = (
            self.before[table_name]
            .join(self.faults[table_name], SNAPSHOT_SCHEMAS[table_name].key, "left")
            .where("quarantined is not true")
        )
        return df.selectExpr(
            *(
                f"{repaired_column_sql(column)} as {column}"
                for column in SNAPSHOT_SCHEMAS[table_name].columns
            )
        )

    def quarantined(self, table_name: str) -> DataFrame:
        """Return a table's quarantined rows with their original values and their ``broken_columns``."""
        df = self.before[table_name].join(
            self.faults[table_name].where("quarantined"),
            SNAPSHOT_SCHEMAS[table_name].key,
        )
        return df.select(*SNAPSHOT_SCHEMAS[table_name].columns, "broken_columns")

    def report(self) -> DataFrame:
        """Return one row for each source row that was quarantined or modified."""
        return union_all(
            violations.selectExpr(
                f"'{table_name}' as table_name",
                f"{row_key(SNAPSHOT_SCHEMAS[table_name].key)} as row_key",
                "if(quarantined, 'quarantined', 'cleared') as action",
                *("broken_columns", "cascaded"),
            )
            for table_name, violations in self.faults.items()
        )


def repair(network: Network) -> Repair:
    """Find all foreign key violations, including those that cascade transitively from quarantined rows."""
    required_fks = {
        name: [
            fk
            for fk in FOREIGN_KEYS
            if fk[0] == name and fk[1] not in _OPTIONAL_REFERENCES
        ]
        for name in SNAPSHOT_SCHEMAS
    }
    sorter = TopologicalSorter(
        {
            name: [parent_table for _, _, parent_table in fks]
            for name, fks in required_fks.items()
        }
    )
    sorter.prepare()
    orphans = {}

    def find_violations(table_name: str, column: str, parent_table: str) -> DataFrame:
        primary_key = SNAPSHOT_SCHEMAS[table_name].key
        violations = {
            "false": find_broken_references(network, table_name, column, parent_table)
        }
        if parent_table in orphans:
            valid_parents = network[parent_table].join(
                orphans[parent_table], SNAPSHOT_SCHEMAS[parent_table].key, "left_anti"
            )
            violations["true"] = find_broken_references(
                network, table_name, column, parent_table, valid_parents
            )
        violation_exprs = (f"'{column}' as column", f"string({column}) as value")
        return union_all(
            df.selectExpr(*primary_key, *violation_exprs, f"{cascaded} as cascaded")
            for cascaded, df in violations.items()
        )

    while sorter.is_active():
        ready_tables = sorter.get_ready()
        if new_orphans := {
            name: union_all(find_violations(*fk) for fk in required_fks[name])
            for name in ready_tables
            if required_fks[name]
        }:
            orphans |= materialize_tables(new_orphans)
        sorter.done(*ready_tables)

    def aggregate_violations(table_name: str) -> DataFrame:
        optional_violations = (
            find_violations(*fk)
            for fk in FOREIGN_KEYS
            if fk[0] == table_name and fk[1] in _OPTIONAL_REFERENCES
        )
        is_optional = f"column in {_OPTIONAL_REFERENCES}"
        return (
            union_all([orphans[table_name], *optional_violations])
            .groupBy(*SNAPSHOT_SCHEMAS[table_name].key)
            .agg(
                F.expr(
                    "array_join(sort_array(collect_set(column)), ',') as broken_columns"
                ),
                F.expr(f"bool_or(not {is_optional}) as quarantined"),
                F.expr("bool_and(cascaded) as cascaded"),
                F.expr(
                    f"collect_set(struct(column, value)) filter (where {is_optional}) as broken"
                ),
            )
        )

    return Repair(
        network,
        materialize_tables({name: aggregate_violations(name) for name in orphans}),
    )
