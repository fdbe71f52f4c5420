"""Find connected components of owners and businesses in the funding graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhaul.network import Network
from gridhaul.operators.graph import connected_components
from gridhaul.operators.joins import skew_join
from gridhaul.runtime import checkpoint


def ownership_groups(network: Network) -> DataFrame:
    """Return one row per ownership group, keyed by its minimum username, counting each investment and debt once.

    The owners of a business are linked to the one with the minimum username rather than pairwise,
    so the graph has one edge per stake regardless of how many owners a business has.
    """
    stakes = network.fund.join(network.users.where("is_owner"), "username", "left_semi")
    businesses = (
        stakes.groupBy("business")
        .agg(F.min("username").alias("first_owner"))
        .join(
            network.businesses.selectExpr("long_name as business", "spent"), "business"
        )
    )
    stakes = checkpoint(skew_join(stakes, businesses, ["business"], "inner"))
    components = connected_components(
        stakes.selectExpr("username as a", "first_owner as b")
    )
    return (
        skew_join(stakes, components, {"node": "username"})
        .groupBy(F.coalesce("component", "username").alias("component"))
        .agg(
            F.min("username").alias("group_id"),
            F.count_distinct("username").alias("num_owners"),
            F.expr("count_if(username = first_owner) as num_businesses"),
            F.expr("coalesce(sum(invested), 0) as invested"),
            F.expr("sum(if(username = first_owner, spent, 0)) as debt"),
        )
        .drop("component")
    )
