"""Find the locations each van can reach and the nearest van to each buyer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhaul.network import Network
from gridhaul.operators.joins import count_by_key, skew_join
from gridhaul.operators.spatial import join_nearest_offer, sum_reachable_weights
from gridhaul.reports.fleet import get_van_positions
from gridhaul.runtime import checkpoint
from gridhaul.schema import VAN_KEY


def get_parking_availability(network: Network) -> DataFrame:
    """Return each location's ``label``, ``x``, ``y`` and number of ``free`` parking spaces (null if unlimited)."""
    parked_counts = count_by_key(
        network.vans.selectExpr("located_at as label"), "parked", "label"
    )
    return network.locations.join(parked_counts, "label", "left").selectExpr(
        "label", "x_coord as x", "y_coord as y", "space - coalesce(parked, 0) as free"
    )


def van_reach(network: Network) -> DataFrame:
    """Count the locations and businesses each van can currently reach, and report the longest such leg."""
    business_counts = count_by_key(
        network.businesses.selectExpr("location as label"), "businesses", "label"
    )
    destinations = checkpoint(
        get_parking_availability(network)
        .where("free is null or free > 0")
        .join(business_counts, "label", "left")
        .selectExpr(
            "label",
            "x",
            "y",
            "1L as destinations",
            "coalesce(businesses, 0) as businesses",
        )
    )
    vans = checkpoint(get_van_positions(network))
    weight_cols = ["destinations", "businesses"]
    reachable_totals = sum_reachable_weights(vans, destinations, weight_cols)
    vans = skew_join(
        vans,
        reachable_totals,
        [name for name in reachable_totals.columns if name in vans.columns],
    )

    # The spatial search uses coordinates, not labels. It wrongly includes the van's own location, and it
    # charges 1 for the leg from the home base to itself, so it misses a base that takes all the fuel to reach.
    for name, label_col, condition in (
        ("own", "located_at", "fuel > greatest(fuel_home, 1)"),
        ("base", "home_base", "fuel = fuel_home and fuel > 0"),
    ):
        vans = skew_join(
            vans,
            destinations.selectExpr(
                "label", f"struct({', '.join(weight_cols)}) as {name}"
            ),
            {"label": label_col},
        )
        vans = vans.withColumn(
            name, F.expr(f"if(fuel_home is not null and {condition}, {name}, null)")
        )
    total_exprs = [
        f"nvl({name}, 0) - nvl(own.{name}, 0) + nvl(base.{name}, 0) as num_{name}"
        for name in weight_cols
    ]
    return vans.selectExpr(
        *VAN_KEY, *total_exprs, "if(base is null, longest_leg, fuel) as longest_leg"
    ).withColumn("longest_leg", F.expr("if(num_destinations > 0, longest_leg, null)"))


def nearest_stocked_van(network: Network, requests: DataFrame) -> DataFrame:
    """Match each purchase request to the nearest van with enough stock, breaking ties by lowest price."""
    locations = network.locations.selectExpr("label", "x_coord as x", "y_coord as y")
    purchases = requests.where("op = 'purchase_product' and quantity > 0").selectExpr(
        "seq", "long_name", "barcode", "quantity as need"
    )
    buyers = network.businesses.selectExpr("long_name", "location as label").join(
        locations, "label"
    )
    demand = (
        skew_join(purchases, buyers, ["long_name"], "inner")
        .drop("long_name")
        .distinct()
    )
    offers = (
        network.vans.selectExpr(*VAN_KEY, "located_at as label")
        .join(locations, "label")
        .join(network.contain.where("quantity > 0"), VAN_KEY)
        .selectExpr(
            "barcode",
            "label",
            "x",
            "y",
            "quantity as have",
            "struct(price, id, tag) as offer",
        )
    )
    return join_nearest_offer(demand, offers, "barcode").select(
        "seq", "offer.id", "offer.tag", "leg_fuel", "offer.price"
    )
