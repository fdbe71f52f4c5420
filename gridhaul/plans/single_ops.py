"""One batch job per operation.

Each job applies its operation's requests from the log in ``seq`` order, publishes the changed tables
as a single version, and returns one receipt per request. Rejection codes are defined in
:mod:`gridhaul.changes.operations`.
"""

from pyspark.sql import DataFrame, SparkSession

from gridhaul.changes.receipts import build_receipts
from gridhaul.plans.steps import apply_request_log
from gridhaul.sources.store import VersionedStore


def _run_operation(
    op: str, spark: SparkSession, folder: str, output: str | None
) -> DataFrame:
    batch_result = apply_request_log(spark, folder, [op])
    VersionedStore(spark, output).publish(batch_result.changed)
    return build_receipts(batch_result)


def add_owner(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Register business owners, enforcing unique usernames."""
    return _run_operation("add_owner", spark, folder, output)


def add_employee(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Register employees, enforcing unique usernames and tax IDs."""
    return _run_operation("add_employee", spark, folder, output)


def add_driver_role(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Assign the driver role to employees, enforcing unique license IDs."""
    return _run_operation("add_driver_role", spark, folder, output)


def add_worker_role(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Assign the warehouse worker role to employees who do not already have a role."""
    return _run_operation("add_worker_role", spark, folder, output)


def remove_driver_role(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Remove the driver role from drivers with no assigned vans, keeping their employee records."""
    return _run_operation("remove_driver_role", spark, folder, output)


def add_location(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Add locations, enforcing unique labels and coordinates."""
    return _run_operation("add_location", spark, folder, output)


def add_business(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Register businesses that have a unique name, an existing location and a rating from 1 to 5."""
    return _run_operation("add_business", spark, folder, output)


def start_funding(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Link owners to the businesses they invest in, enforcing unique owner-business pairs."""
    return _run_operation("start_funding", spark, folder, output)


def add_service(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Create delivery services with an existing home base and a manager who manages no other service."""
    return _run_operation("add_service", spark, folder, output)


def hire_employee(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Hire workers into a service, unless they manage another one."""
    return _run_operation("hire_employee", spark, folder, output)


def fire_employee(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Remove workers from a service, unless they manage it."""
    return _run_operation("fire_employee", spark, folder, output)


def manage_service(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Appoint workers as service managers, provided they work only for that service."""
    return _run_operation("manage_service", spark, folder, output)


def add_product(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Add products to the catalog, enforcing unique barcodes."""
    return _run_operation("add_product", spark, folder, output)


def remove_product(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Delete products that no van carries."""
    return _run_operation("remove_product", spark, folder, output)


def add_van(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Add vans at their home base, each with a driver who does not drive for another service."""
    return _run_operation("add_van", spark, folder, output)


def takeover_van(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Reassign vans to other drivers, limiting each driver to one service."""
    return _run_operation("takeover_van", spark, folder, output)


def remove_van(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Delete empty vans."""
    return _run_operation("remove_van", spark, folder, output)


def load_van(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Load vans at their home base, subject to capacity limits."""
    return _run_operation("load_van", spark, folder, output)


def refuel_van(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Refuel vans located at their home base."""
    return _run_operation("refuel_van", spark, folder, output)


def drive_van(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Move vans and update driver trip counts, requiring available parking and enough fuel to return to base."""
    return _run_operation("drive_van", spark, folder, output)


def purchase_product(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Sell from vans to businesses at the same location, updating stock, sales and spending together."""
    return _run_operation("purchase_product", spark, folder, output)
