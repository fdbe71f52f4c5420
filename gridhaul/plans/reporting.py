"""Read-only reporting jobs over the snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridhaul.operators.joins import count_by_key
from gridhaul.reports import audits, candidates, fleet, standard
from gridhaul.sources.tables import read_network, read_requests


def owner_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each owner's funded business count, rating range and debt."""
    return standard.owner_report(read_network(spark, folder))


def employee_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each employee's salary, tenure, license details and manager status."""
    return standard.employee_report(read_network(spark, folder))


def driver_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each driver's license, trip count and van count."""
    return standard.driver_report(read_network(spark, folder))


def location_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the occupants, van list and remaining parking capacity of each location with vans."""
    return standard.location_report(read_network(spark, folder))


def product_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the available quantity and price range per product and location."""
    return standard.product_report(read_network(spark, folder))


def service_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each service's revenue, distinct product count, and cargo value and weight."""
    return standard.service_report(read_network(spark, folder))


def worker_training_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each worker's trainers, trainee count and certification count."""
    return standard.worker_training_report(read_network(spark, folder))


def service_view_lookup(
    spark: SparkSession, folder: str, service_id: str | None = None
) -> DataFrame:
    """Query the service SQL view for one service, defaulting to the one with the most vans."""
    network = read_network(spark, folder)
    standard.register_reports(network, "display_service_view")
    if service_id is None:
        van_counts = network.delivery_services.join(
            count_by_key(network.vans, "vans", "id"), "id", "left"
        )
        largest_service = (
            van_counts.orderBy(F.desc_nulls_last("vans"), "id").select("id").first()
        )
        service_id = largest_service.id if largest_service else None
    return spark.sql(
        "select * from display_service_view where id = :id", args={"id": service_id}
    )


def fuel_required(spark: SparkSession, folder: str) -> DataFrame:
    """Calculate the fuel each requested trip needs to reach its destination and return to base."""
    return fleet.trip_costs(read_network(spark, folder), read_requests(spark, folder))


def parking_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return parking occupancy per location, counting each van once."""
    return fleet.parking_report(read_network(spark, folder))


def parking_list(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per van, numbered in tag order within each location."""
    return fleet.parking_list(read_network(spark, folder))


def stranded_vans(spark: SparkSession, folder: str) -> DataFrame:
    """Find vans that cannot return to base, along with their cargo value."""
    return fleet.stranded_vans(read_network(spark, folder))


def purchase_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the products available to each business and the van with the lowest price for each."""
    return fleet.purchase_offers(read_network(spark, folder))


def removal_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Find the products, vans and drivers eligible for removal."""
    return candidates.removal_candidates(read_network(spark, folder))


def manager_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the workers eligible for promotion in each service, most experienced first."""
    return candidates.manager_candidates(read_network(spark, folder))


def audit_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find foreign key violations in the snapshot."""
    return audits.audit_references(read_network(spark, folder))


def audit_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Find snapshot rows that violate role, uniqueness, range, capacity or parking constraints."""
    return audits.audit_rules(read_network(spark, folder))


def loose_key_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Find request keys that match a stored key only when case and accents are ignored."""
    return audits.loose_key_matches(
        read_network(spark, folder), read_requests(spark, folder)
    )
