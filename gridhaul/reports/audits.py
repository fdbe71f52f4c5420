"""Data quality audits for bulk-loaded data, which bypasses rule validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhaul.functions.lists import explode_worker_list
from gridhaul.functions.text import loose_form, row_key
from gridhaul.network import Network
from gridhaul.operators.joins import count_by_key, skew_join, union_all
from gridhaul.schema import LINE_KEY, SNAPSHOT_SCHEMAS, VAN_KEY

# Each entry is (table, foreign key column, referenced table).
FOREIGN_KEYS = (
    ("employees", "username", "users"),
    ("drivers", "username", "employees"),
    ("workers", "username", "employees"),
    ("workers", "work_for", "delivery_services"),
    ("workers", "trainers", "workers"),
    ("businesses", "location", "locations"),
    ("delivery_services", "home_base", "locations"),
    ("delivery_services", "manager", "workers"),
    ("vans", "id", "delivery_services"),
    ("vans", "driven_by", "drivers"),
    ("vans", "located_at", "locations"),
    ("contain", "tag", "vans"),
    ("contain", "barcode", "products"),
    ("fund", "username", "users"),
    ("fund", "business", "businesses"),
)

# Tables that requests reference. Each request column has the same name as the table's key.
_REQUEST_REFERENCED_TABLES = (
    "users",
    "delivery_services",
    "products",
    "businesses",
    "locations",
)


def audit_references(network: Network) -> DataFrame:
    """Return foreign key violations, one per source row, column and invalid value."""
    return union_all(
        find_broken_references(network, table, column, target_table).selectExpr(
            f"'{table}' as table_name",
            f"'{column}' as column_name",
            f"{row_key(SNAPSHOT_SCHEMAS[table].key)} as row_key",
            f"string({column}) as bad_value",
        )
        for table, column, target_table in FOREIGN_KEYS
    )


def find_broken_references(
    network: Network,
    table: str,
    column: str,
    target_table: str,
    target_df: DataFrame | None = None,
) -> DataFrame:
    """Find rows whose column value or array element has no match in ``target_df`` (default: the full target table)."""
    source_df = (
        explode_worker_list(network.workers, column, column)
        if column in ("work_for", "trainers")
        else network[table]
    )
    target_df = target_df or network[target_table]
    *key_prefix, last_key_column = SNAPSHOT_SCHEMAS[target_table].key
    target_keys = target_df.where(
        "is_owner" if (table, target_table) == ("fund", "users") else "true"
    )
    target_keys = target_keys.selectExpr(*key_prefix, f"{last_key_column} as {column}")
    return source_df.where(f"{column} is not null").join(
        target_keys, [*key_prefix, column], "left_anti"
    )


def audit_rules(network: Network) -> DataFrame:
    """Return all violations of role, uniqueness, range, capacity and parking constraints."""
    owners = network.users.where("is_owner")
    driver_services = network.vans.select("driven_by", "id").distinct()
    parked_counts = count_by_key(
        network.vans.selectExpr("located_at as label"), "parked", "label"
    )
    occupancy = network.locations.join(parked_counts, "label", "left")
    load_totals = network.contain.groupBy(*VAN_KEY).agg(
        F.sum("quantity").alias("aboard")
    )
    van_loads = network.vans.join(load_totals, VAN_KEY, "left")
    violations = {
        "owner_is_employee": owners.join(network.employees, "username").select(
            "username"
        ),
        "driver_is_worker": network.drivers.join(network.workers, "username").select(
            "username"
        ),
        "tax_id_shared": _find_duplicate_rows(network.employees, "tax_id").select(
            "username"
        ),
        "license_shared": _find_duplicate_rows(network.drivers, "license_id").select(
            "username"
        ),
        "double_manager": _find_duplicate_values(network.delivery_services, "manager"),
        "driver_two_services": _find_duplicate_values(driver_services, "driven_by"),
        "coords_shared": _find_duplicate_rows(
            network.locations, "x_coord", "y_coord"
        ).select("label"),
        "overfull_location": occupancy.where("coalesce(parked, 0) > space").select(
            "label"
        ),
        "bad_rating": network.businesses.where("rating not between 1 and 5").select(
            "long_name"
        ),
        "over_capacity": van_loads.where("coalesce(aboard, 0) > capacity").select(
            *VAN_KEY
        ),
        "bad_quantity": network.contain.where("quantity <= 0").select(*LINE_KEY),
    }
    return union_all(
        keys.selectExpr(f"'{rule}' as rule", f"{row_key(keys.columns)} as row_key")
        for rule, keys in violations.items()
    )


def loose_key_matches(network: Network, requests: DataFrame) -> DataFrame:
    """Find request keys that match a stored key only when case and accents are ignored."""
    table_by_column = {
        SNAPSHOT_SCHEMAS[table].key[0]: table for table in _REQUEST_REFERENCED_TABLES
    }
    stored_keys = union_all(
        network[table].selectExpr(f"'{column}' as column_name", f"{column} as value")
        for column, table in table_by_column.items()
    )
    request_keys = (
        requests.select("seq", *table_by_column)
        .distinct()
        .unpivot([], list(table_by_column), "column_name", "value")
    )
    unmatched_keys = count_by_key(
        request_keys.dropna(), "requests", "column_name", "value"
    ).join(stored_keys, ["column_name", "value"], "left_anti")
    normalized_key = loose_form(F.col("value")).alias("loose")
    normalized_lookup = (
        stored_keys.select("*", normalized_key)
        .groupBy("column_name", "loose")
        .agg(F.min("value").alias("matched_key"), F.count("*").alias("num_matches"))
    )
    return skew_join(
        unmatched_keys.select("*", normalized_key),
        normalized_lookup,
        ["column_name", "loose"],
        "inner",
    ).selectExpr(
        "column_name", "value as given_value", "matched_key", "num_matches", "requests"
    )


def _find_duplicate_values(df: DataFrame, *columns: str) -> DataFrame:
    """Return the non-null values that occur more than once."""
    return (
        df.dropna(subset=columns)
        .groupBy(*columns)
        .count()
        .where("count > 1")
        .drop("count")
    )


def _find_duplicate_rows(df: DataFrame, *columns: str) -> DataFrame:
    return skew_join(df, _find_duplicate_values(df, *columns), columns, "left_semi")
