"""The seven standard reports.

Each report aggregates its one-to-many relations separately before joining them. This avoids join
fan-out and reduces the data for a very large service or location before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhaul.functions.lists import entries, explode_worker_list
from gridhaul.network import Network
from gridhaul.operators.joins import count_by_key, skew_join, union_all
from gridhaul.schema import VAN_KEY

_TAGS_PER_CHUNK = 4096


def owner_report(network: Network) -> DataFrame:
    """Summarize each owner's funded businesses: business count, location count, rating range and debt.

    A business's full spending counts toward the debt of each co-owner.
    """
    funding_summary = (
        skew_join(network.fund, network.businesses, {"long_name": "business"})
        .groupBy("username")
        .agg(
            F.count("*").alias("num_businesses"),
            F.count_distinct("location").alias("num_locations"),
            F.max("rating").alias("highs"),
            F.min("rating").alias("lows"),
            F.sum("spent").alias("debt"),
        )
    )
    owners = network.users.where("is_owner").select(
        "username", "first_name", "last_name", "address"
    )
    return owners.join(funding_summary, "username", "left").fillna(0)


def employee_report(network: Network) -> DataFrame:
    """Return each employee's salary, tenure and license details; managers appear once per service they manage."""
    employees = network.employees.join(network.drivers, "username", "left").selectExpr(
        *("username", "tax_id", "salary", "hired", "experience"),
        "coalesce(license_id, 'n/a') as license_id",
        "coalesce(string(successful_trips), 'n/a') as successful_trips",
    )
    # Use two joins: a single outer join could not split the skewed key of a manager with many services.
    manager_usernames = network.delivery_services.selectExpr("manager as username")
    managers = skew_join(
        manager_usernames, employees, ["username"], "inner"
    ).selectExpr("*", "'yes' as manager_status")
    non_managers = employees.join(
        manager_usernames.distinct(), "username", "left_anti"
    ).selectExpr("*", "'no' as manager_status")
    return managers.unionByName(non_managers)


def driver_report(network: Network) -> DataFrame:
    """Return each driver's license, trip count and van count."""
    van_counts = count_by_key(
        network.vans.selectExpr("driven_by as username"), "num_vans", "username"
    )
    return (
        network.drivers.drop("license_type")
        .join(van_counts, "username", "left")
        .fillna(0, "num_vans")
    )


def location_report(network: Network) -> DataFrame:
    """Return each location with vans, once per occupant, with its vans in tag order and remaining capacity.

    A van is counted and listed once for every business-service pair grouped under the
    occupant's name. :func:`gridhaul.reports.fleet.parking_report` counts each van once.

    The list is sorted in chunks by tag range, so for a location with many vans only the formatted
    entries, which the output row needs anyway, are collected in a single task.
    """
    sorted_vans_sql = "transform(sort_array(collect_list(struct(tag, id))), van -> concat(van.id, van.tag))"
    van_lists = (
        network.vans.groupBy(
            F.col("located_at").alias("label"),
            F.expr(f"tag div {_TAGS_PER_CHUNK} as piece"),
        )
        .agg(F.expr(f"{sorted_vans_sql} as vans"))
        .groupBy("label")
        .agg(
            F.expr(
                "flatten(sort_array(collect_list(struct(piece, vans))).vans) as vans"
            )
        )
    )
    repeated_vans_sql = "if(repeats = 1, vans, flatten(transform(vans, van -> array_repeat(van, int(repeats)))))"
    return skew_join(
        _get_location_occupants(network),
        network.locations.join(van_lists, "label"),
        ["label"],
        "inner",
    ).selectExpr(
        *("label", "long_name", "x_coord", "y_coord", "space"),
        "size(vans) * repeats as num_vans",
        f"concat_ws(',', {repeated_vans_sql}) as van_ids",
        "space - size(vans) * repeats as remaining_capacity",
    )


def _get_location_occupants(network: Network) -> DataFrame:
    """Return the business names at each location, falling back to service names and then to null.

    ``repeats`` is the number of business-service pairs grouped under that name.
    """
    occupants = union_all(
        [
            network.businesses.selectExpr(
                "location as label", "long_name", "'business' as kind"
            ),
            network.delivery_services.selectExpr(
                "home_base as label", "long_name", "'service' as kind"
            ),
            network.locations.selectExpr("label", "'nobody' as kind"),
        ]
    )
    occupant_counts = occupants.groupBy("label").agg(
        F.expr("count_if(kind = 'business') as businesses"),
        F.expr("count_if(kind = 'service') as services"),
    )
    return (
        skew_join(
            count_by_key(occupants, "namesakes", *occupants.columns),
            occupant_counts,
            ["label"],
            "inner",
        )
        .where(
            "kind = case when businesses > 0 then 'business' when services > 0 then 'service' else 'nobody' end"
        )
        .selectExpr(
            "label",
            "long_name",
            "if(kind = 'business', greatest(services, 1), namesakes) as repeats",
        )
    )


def product_report(network: Network) -> DataFrame:
    """Return the available quantity and price range, grouped and sorted by product name and location."""
    return aggregate_availability(get_offered_lines(network, network.vans)).orderBy(
        "product_name", "location"
    )


def get_offered_lines(network: Network, vans: DataFrame) -> DataFrame:
    """Return the payload lines of known products on the given vans, with ``product_name`` and ``location``."""
    return network.contain.join(
        vans.selectExpr(*VAN_KEY, "located_at as location"), VAN_KEY
    ).join(network.products.selectExpr("barcode", "iname as product_name"), "barcode")


def aggregate_availability(payload_lines: DataFrame) -> DataFrame:
    """Aggregate payload lines from :func:`get_offered_lines` into an unsorted product report."""
    return payload_lines.groupBy("product_name", "location").agg(
        F.sum("quantity").alias("amount_available"),
        F.min("price").alias("low_price"),
        F.max("price").alias("high_price"),
    )


def service_report(network: Network) -> DataFrame:
    """Return each delivery service's revenue, distinct product count, and cargo value and weight."""
    revenue = network.vans.groupBy("id").agg(F.sum("sales").alias("revenue"))
    cargo_totals = (
        network.contain.join(network.vans, VAN_KEY, "left_semi")
        .join(network.products, "barcode", "left")
        .groupBy("id")
        .agg(
            F.count_distinct("barcode").alias("products_carried"),
            F.expr("sum(price * quantity) as cost_carried"),
            F.expr("sum(weight * quantity) as weight_carried"),
        )
    )
    return (
        network.delivery_services.join(revenue, "id", "left")
        .join(cargo_totals, "id", "left")
        .fillna(0)
    )


def worker_training_report(network: Network) -> DataFrame:
    """Return one row per worker and trainer, with the worker's trainee and certification counts."""
    trainers = explode_worker_list(network.workers, "trainers", "trainer").selectExpr(
        "trainer as username"
    )
    return (
        network.workers.join(network.users, "username")
        .join(count_by_key(trainers, "num_trainees", "username"), "username", "left")
        .selectExpr(
            *("username", "first_name", "last_name"),
            f"explode_outer({entries('trainers')}) as trainer",
            "coalesce(num_trainees, 0) as num_trainees",
            f"bigint(size({entries('certifications')})) as num_certifications",
        )
    )


VIEWS = {
    "display_owner_view": owner_report,
    "display_employee_view": employee_report,
    "display_driver_view": driver_report,
    "display_location_view": location_report,
    "display_product_view": product_report,
    "display_service_view": service_report,
    "display_worker_training_view": worker_training_report,
}


def build_all_reports(network: Network) -> dict[str, DataFrame]:
    """Build all seven reports, keyed by report name."""
    return {report_fn.__name__: report_fn(network) for report_fn in VIEWS.values()}


def register_reports(network: Network, *view_names: str) -> None:
    """Register reports (all by default) as temporary views under both their view and function names."""
    for view_name in view_names or VIEWS:
        df = VIEWS[view_name](network)
        df.createOrReplaceTempView(view_name)
        df.createOrReplaceTempView(VIEWS[view_name].__name__)
