"""Eligibility reports for removals and promotions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhaul.functions.lists import entries
from gridhaul.network import Network
from gridhaul.operators.joins import count_by_key, skew_join, union_all
from gridhaul.operators.timeline import with_row_number
from gridhaul.schema import VAN_KEY


def removal_candidates(network: Network) -> DataFrame:
    """Find products not on any van, empty vans, and drivers with no loaded vans.

    ``vans_first`` is the number of vans that must be removed before the driver can be.
    """
    unused_products = network.products.join(
        network.contain.select("barcode").distinct(), "barcode", "left_anti"
    )
    vans = network.vans.join(
        count_by_key(network.contain, "lines", *VAN_KEY), VAN_KEY, "left"
    )
    van_counts = vans.groupBy(F.col("driven_by").alias("username")).agg(
        F.count("*").alias("vans_first"), F.count("lines").alias("loaded")
    )
    removable_drivers = network.drivers.join(van_counts, "username", "left").where(
        "coalesce(loaded, 0) = 0"
    )
    return union_all(
        [
            unused_products.selectExpr("'product' as kind", "barcode as name"),
            vans.where("lines is null").selectExpr(
                "'van' as kind", "id as name", "tag"
            ),
            removable_drivers.selectExpr(
                "'driver' as kind", "username as name", "vans_first"
            ),
        ]
    ).fillna(0, "vans_first")


def manager_candidates(network: Network) -> DataFrame:
    """Rank the workers employed exclusively by each service, most experienced first, excluding its manager."""
    services = network.delivery_services
    single_service_workers = network.workers.where(
        f"size({entries('work_for')}) = 1"
    ).selectExpr(
        "username",
        "array_max(work_for) as id",
        f"bigint(size({entries('certifications')})) as num_certifications",
    )
    enriched_workers = single_service_workers.join(
        network.employees.select("username", "experience"), "username", "left"
    ).join(
        count_by_key(services.selectExpr("manager as username"), "managed", "username"),
        "username",
        "left",
    )
    candidates = (
        skew_join(enriched_workers, services.select("id", "manager"), ["id"], "inner")
        .where("not manager <=> username")
        .selectExpr(
            "id",
            "username",
            "experience",
            "num_certifications",
            "managed is not null as manages_other",
        )
    )
    return with_row_number(
        candidates,
        ["id"],
        [F.desc_nulls_last("experience"), "username"],
        "candidate_rank",
    )
