"""Data ingestion and publishing jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridhaul.changes.intake import validate_requests
from gridhaul.changes.repair import RepairError, repair
from gridhaul.operators.joins import union_all
from gridhaul.reports import fleet, standard
from gridhaul.reports.audits import audit_references
from gridhaul.reports.profiles import profile_columns
from gridhaul.runtime import checkpoint
from gridhaul.schema import SNAPSHOT_SCHEMAS
from gridhaul.sources.relations import (
    get_valid_network,
    get_valid_relations,
    find_length_violations,
)
from gridhaul.sources.store import VersionedStore
from gridhaul.sources.tables import read_network, read_requests


def network_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Register a snapshot's fifteen relations and seven reports as SQL views, and return row counts per relation.

    Rows that exceed a string length limit are excluded from all views and published to the ``quarantine`` table.
    Also registers the SQL function ``fuel_required(departure, arrival)``.
    """
    network = read_network(spark, folder)
    valid_relations = get_valid_relations(network)
    store = VersionedStore(spark, output)
    quarantine = store.read(
        "quarantine", store.publish({"quarantine": find_length_violations(network)})
    )
    for name, df in valid_relations.items():
        df.createOrReplaceTempView(name)
    standard.register_reports(get_valid_network(network))
    fleet.register_fuel_required(spark)
    load_statuses = [
        spark.range(1).select(
            F.explode(F.lit(list(valid_relations))).alias("relation")
        ),
        *(
            df.selectExpr(f"'{name}' as relation", "true as loaded")
            for name, df in valid_relations.items()
        ),
        quarantine.selectExpr("relation", "false as loaded"),
    ]
    return (
        union_all(load_statuses)
        .groupBy("relation")
        .agg(
            F.expr("count_if(loaded) as rows_loaded"),
            F.expr("count_if(not loaded) as rows_quarantined"),
        )
    )


def snapshot_repair(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish a snapshot with referential integrity restored, and list the quarantined or modified rows.

    Each table's quarantined rows are published alongside it as ``quarantined_<table>``. The version
    is committed only if the staged tables pass a referential integrity audit.
    """
    repair_result = repair(read_network(spark, folder))
    store = VersionedStore(spark, output)
    quarantine = {
        f"quarantined_{name}": repair_result.quarantined(name)
        for name in repair_result.faults
    }
    version = store.stage(
        {name: repair_result.repaired(name) for name in SNAPSHOT_SCHEMAS} | quarantine
    )
    if violation_count := audit_references(
        repair_result.before.replace(store.tables(version))
    ).count():
        raise RepairError(f"{violation_count} references are still broken")
    store.commit(version)
    return repair_result.report()


def request_intake(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Deduplicate and validate the raw request log, and return the status of each request.

    Valid requests are appended to the ``valid`` table, partitioned by operation, and the rest
    to ``quarantine``. Requests already in either table are not appended again.
    """
    store = VersionedStore(spark, output)
    validated = new_rows = checkpoint(validate_requests(read_requests(spark, folder)))
    if store.current():
        ingested_seqs = union_all(
            store.appended(name).select("seq") for name in ("valid", "quarantine")
        )
        new_rows = checkpoint(validated.join(ingested_seqs, "seq", "left_anti"))
    if not store.current() or not new_rows.isEmpty():
        valid = new_rows.where("status = 'valid'").drop("status", "bad_argument")
        store.publish(
            {"valid": valid, "quarantine": new_rows.where("status <> 'valid'")},
            partition_by={"valid": "op"},
        )
    return validated.select("seq", "op", "copies", "status", "bad_argument", "is_late")


def publish_reports(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish all seven reports from one snapshot, and profile the columns of the written files.

    A rerun replaces all seven atomically: readers switch from the old version to the new one.
    """
    store = VersionedStore(spark, output)
    return profile_columns(
        store.tables(
            store.publish(standard.build_all_reports(read_network(spark, folder)))
        )
    )
