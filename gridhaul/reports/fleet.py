"""Operational reports on vans: trip costs, parking, stranded vans and product availability."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridhaul.functions.geometry import leg_fuel, point
from gridhaul.network import Network
from gridhaul.operators.joins import skew_join, union_all
from gridhaul.operators.timeline import with_row_number
from gridhaul.schema import VAN_KEY


def with_coordinates(
    df: DataFrame, network: Network, label_column: str, prefix: str, how: str = "left"
) -> DataFrame:
    """Add the coordinates of the location in ``label_column`` as ``<prefix>_x`` and ``<prefix>_y``."""
    x_column, y_column = point(prefix)
    coordinates = network.locations.selectExpr(
        "label", f"x_coord as {x_column}", f"y_coord as {y_column}"
    )
    return skew_join(df, coordinates, {"label": label_column}, how)


def with_home_base(df: DataFrame, network: Network) -> DataFrame:
    """Add the ``home_base`` of service ``id``, or null if the service is unknown."""
    return skew_join(df, network.delivery_services.select("id", "home_base"), ["id"])


def get_van_positions(network: Network) -> DataFrame:
    """Return each van with ``home_base``, ``here`` and ``home`` coordinates, and return fuel cost ``fuel_home``."""
    vans = with_coordinates(
        with_home_base(network.vans, network), network, "located_at", "here"
    )
    return with_coordinates(vans, network, "home_base", "home").selectExpr(
        "*",
        f"{leg_fuel('located_at', point('here'), 'home_base', point('home'))} as fuel_home",
    )


def fuel_required(network: Network, trips: DataFrame) -> DataFrame:
    """Add each trip's ``fuel`` cost from ``departure`` to ``arrival``, or null if a location is unknown."""
    return _with_fuel_cost(network, trips).drop(*point("end"))


def _with_fuel_cost(network: Network, trips: DataFrame) -> DataFrame:
    trips_with_coords = with_coordinates(
        with_coordinates(trips, network, "departure", "start"),
        network,
        "arrival",
        "end",
    )
    fuel_sql = leg_fuel("departure", point("start"), "arrival", point("end"))
    return trips_with_coords.withColumn("fuel", F.expr(fuel_sql)).drop(*point("start"))


def register_fuel_required(spark: SparkSession) -> None:
    """Register the SQL function ``fuel_required(departure, arrival)``, which reads the ``locations`` view.

    Spark rewrites its subqueries as joins, so it can be applied to a whole table of trips.
    """
    start, end = (
        tuple(
            f"(select max({axis}_coord) from locations where label = {label})"
            for axis in "xy"
        )
        for label in ("departure", "arrival")
    )
    spark.sql(
        "create or replace temporary function fuel_required(departure string, arrival string) returns bigint"
        f" return {leg_fuel('departure', start, 'arrival', end)}"
    )


def trip_costs(network: Network, requests: DataFrame) -> DataFrame:
    """Calculate each drive request's fuel cost from the van's location to the destination, then back to base."""
    drive_requests = (
        requests.where("op = 'drive_van'")
        .selectExpr("seq", *VAN_KEY, "label as arrival")
        .distinct()
    )
    trips = skew_join(
        drive_requests,
        network.vans.selectExpr(*VAN_KEY, "located_at as departure"),
        VAN_KEY,
    )
    trips = with_coordinates(
        with_home_base(_with_fuel_cost(network, trips), network),
        network,
        "home_base",
        "home",
    )
    return_fuel_sql = leg_fuel("arrival", point("end"), "home_base", point("home"))
    costs = trips.selectExpr(
        "seq",
        "departure",
        "arrival",
        "fuel as fuel_out",
        f"{return_fuel_sql} as fuel_home",
    )
    return costs.selectExpr("*", "fuel_out + fuel_home as fuel_needed")


def parking_report(network: Network) -> DataFrame:
    """Return each location's actual parking occupancy, and how many vans based there are present or away."""
    vans = with_home_base(network.vans, network)
    metrics = union_all(
        [
            vans.selectExpr(
                "located_at as label",
                "1 as num_vans",
                "int(located_at = home_base) as home_vans",
            ),
            vans.where("located_at <> home_base").selectExpr(
                "home_base as label", "1 as due_back"
            ),
            network.businesses.selectExpr("location as label", "1 as num_businesses"),
            network.delivery_services.selectExpr(
                "home_base as label", "1 as num_services"
            ),
        ]
    )
    count_columns = metrics.columns[1:]
    return (
        network.locations.select("label", "space")
        .join(
            metrics.groupBy("label").agg(
                *(F.sum(name).alias(name) for name in count_columns)
            ),
            "label",
            "left",
        )
        .fillna(0, count_columns)
        .selectExpr("*", "space - num_vans as remaining_capacity")
    )


def parking_list(network: Network) -> DataFrame:
    """Number the vans at each location in tag order, flagging those that exceed its parking capacity.

    This is the location report's van list with one row per van, so it scales to locations of any size.
    """
    vans = skew_join(
        network.vans.selectExpr(*VAN_KEY, "located_at as label"),
        network.locations,
        ["label"],
        "inner",
    )
    return with_row_number(
        vans.select("label", "space", *VAN_KEY), ["label"], ["tag", "id"], "position"
    ).selectExpr(
        "label", "position", *VAN_KEY, "(position > space) is true as over_space"
    )


def stranded_vans(network: Network) -> DataFrame:
    """Find vans that lack the fuel or a known route to return to base, along with their cargo value."""
    payload_values = network.contain.groupBy(*VAN_KEY).agg(
        F.expr("sum(quantity * price) as payload_value")
    )
    return (
        get_van_positions(network)
        .where(
            "not located_at <=> home_base and (fuel_home is null or fuel < fuel_home)"
        )
        .join(payload_values, VAN_KEY, "left")
        .selectExpr(
            *(*VAN_KEY, "located_at", "fuel", "fuel_home"),
            "fuel_home - fuel as shortfall",
            "coalesce(payload_value, 0) as payload_value",
        )
    )


def purchase_offers(network: Network) -> DataFrame:
    """Return the available stock and cheapest offer per business and product, from vans at the same location.

    Offers are pre-aggregated by location and product to avoid joining businesses to individual vans.
    """
    offers = (
        network.contain.where("quantity > 0")
        .join(network.vans.selectExpr(*VAN_KEY, "located_at as location"), VAN_KEY)
        .groupBy("location", "barcode")
        .agg(
            F.count("*").alias("num_vans"),
            F.sum("quantity").alias("available"),
            F.min(F.struct("price", "id", "tag", "quantity")).alias("best"),
        )
    )
    return network.businesses.join(offers, "location").select(
        "long_name",
        "barcode",
        "num_vans",
        "available",
        "best.id",
        "best.tag",
        "best.price",
        "best.quantity",
    )
