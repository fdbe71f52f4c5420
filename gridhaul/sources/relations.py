"""Normalize the snapshot into fifteen flat relations with no flag or array columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhaul.functions.lists import explode_worker_list
from gridhaul.network import Network
from gridhaul.operators.joins import union_all
from gridhaul.schema import NAME, SNAPSHOT_SCHEMAS, TITLE

_LENGTH_LIMITS = {
    **{name: table.limits for name, table in SNAPSHOT_SCHEMAS.items()},
    "business_owners": {"username": NAME.limit},
    "work_for": {"username": NAME.limit, "id": NAME.limit},
    "trains": {"trainer": NAME.limit, "trainee": NAME.limit},
    "worker_certifications": {"username": NAME.limit, "certification": TITLE.limit},
}


def normalize_relations(network: Network) -> dict[str, DataFrame]:
    """Return the eleven tables with the owner flag and worker arrays split into separate relations."""
    workers = network.workers
    return {
        **network.tables(),
        "users": network.users.drop("is_owner"),
        "workers": workers.select("username"),
        "business_owners": network.users.where("is_owner").select("username"),
        "work_for": explode_worker_list(workers, "work_for", "id"),
        "trains": explode_worker_list(workers, "trainers", "trainer").selectExpr(
            "trainer", "username as trainee"
        ),
        "worker_certifications": explode_worker_list(
            workers, "certifications", "certification"
        ),
    }


def get_valid_relations(network: Network) -> dict[str, DataFrame]:
    """Filter each relation to rows within the length limits. Drops do not cascade, and nothing is truncated."""
    return {
        name: df.where(_valid_length_predicate(name))
        for name, df in normalize_relations(network).items()
    }


def get_valid_network(network: Network) -> Network:
    """Return the rows of :func:`get_valid_relations` as a snapshot, for use in reports."""
    tables = {
        name: df.where(_valid_length_predicate(name))
        for name, df in network.tables().items()
    }
    limits = {
        "work_for": NAME.limit,
        "trainers": NAME.limit,
        "certifications": TITLE.limit,
    }
    arrays = {
        name: F.expr(f"filter({name}, entry -> length(entry) <= {limit})")
        for name, limit in limits.items()
    }
    return network.replace({**tables, "workers": tables["workers"].withColumns(arrays)})


def find_length_violations(network: Network) -> DataFrame:
    """Return the ``relation``, ``offending_columns`` and JSON ``row_values`` of each row over a length limit."""
    violation_dfs = []
    for name, df in normalize_relations(network).items():
        checks_sql = ", ".join(
            f"if({predicate}, '{column}', null)"
            for column, predicate in _length_violation_predicates(name).items()
        )
        violation_dfs.append(
            df.where(f"not {_valid_length_predicate(name)}").selectExpr(
                f"'{name}' as relation",
                f"concat_ws(',', {checks_sql}) as offending_columns",
                "to_json(struct(*)) as row_values",
            )
        )
    return union_all(violation_dfs)


def _length_violation_predicates(relation: str) -> dict[str, str]:
    return {
        column: f"length({column}) > {limit}"
        for column, limit in _LENGTH_LIMITS[relation].items()
    }


def _valid_length_predicate(relation: str) -> str:
    return f"(({' or '.join(_length_violation_predicates(relation).values())}) is not true)"
