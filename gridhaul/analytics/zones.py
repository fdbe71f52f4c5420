"""Cluster locations into delivery zones connected by legs with a low fuel cost."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhaul.network import Network
from gridhaul.operators.graph import connected_components
from gridhaul.operators.joins import skew_join
from gridhaul.runtime import checkpoint


def delivery_zones(network: Network, max_leg_fuel: int = 10) -> DataFrame:
    """Return each location's zone and its number of neighbours within a fuel cost of ``max_leg_fuel``.

    Locations are first aggregated to distinct grid points, which bounds the number of points within
    one leg. The grid is split into cells small enough that all points in a cell are neighbours, and
    zones are the connected components of those cells.
    """
    if max_leg_fuel < 1:
        raise ValueError("a leg between two locations costs at least 1")
    cell_size = 1 + math.isqrt((max_leg_fuel**2 - 1) // 2)

    def to_cell_index(coordinate: str) -> str:
        return f"({coordinate} - pmod({coordinate}, {cell_size})) div {cell_size}"

    coord_cols = ["x_coord", "y_coord"]
    points = (
        network.locations.groupBy(*coord_cols)
        .agg(F.count("*").alias("locations"), F.min("label").alias("first_label"))
        .selectExpr(
            "*",
            f"concat({to_cell_index('x_coord')}, ' ', {to_cell_index('y_coord')}) as cell",
        )
    )
    candidates = points.selectExpr(
        *(f"{to_cell_index(f'{axis}_coord')} as cell_{axis}" for axis in "xy"),
        "struct(x_coord as x, y_coord as y, locations, cell) as other",
    )
    probes = points
    for axis in "xy":
        min_cell, max_cell = (
            to_cell_index(f"{axis}_coord {sign} {max_leg_fuel - 1}") for sign in "-+"
        )
        probes = probes.selectExpr(
            "*", f"explode(sequence({min_cell}, {max_cell})) as cell_{axis}"
        )
    neighbourhoods = checkpoint(
        probes.join(candidates, ["cell_x", "cell_y"])
        .where(
            f"pow(x_coord - other.x, 2) + pow(y_coord - other.y, 2) < {max_leg_fuel**2}"
        )
        .groupBy(*points.columns, F.col("other.cell").alias("other_cell"))
        .agg(F.sum("other.locations").alias("nearby"))
        .groupBy(*points.columns)
        .agg(
            F.expr("sum(nearby) - 1 as num_neighbours"),
            F.collect_list("other_cell").alias("other_cells"),
        )
    )

    components = connected_components(
        neighbourhoods.selectExpr("cell as a", "explode(other_cells) as b")
    )
    clustered_points = checkpoint(
        skew_join(
            neighbourhoods.drop("other_cells"), components, {"node": "cell"}
        ).withColumn("component", F.coalesce("component", "cell"))
    )
    zones = clustered_points.groupBy("component").agg(
        F.min("first_label").alias("zone_id"), F.sum("locations").alias("zone_size")
    )
    return skew_join(
        network.locations, skew_join(clustered_points, zones, ["component"]), coord_cols
    ).select("label", "zone_id", "zone_size", "num_neighbours")
