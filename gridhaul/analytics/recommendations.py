"""Recommend products to businesses based on the purchase requests of similar businesses."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridhaul.network import Network
from gridhaul.operators.joins import count_by_key, skew_join
from gridhaul.operators.timeline import with_row_number
from gridhaul.runtime import checkpoint

# Pseudocount added to each peer group's size, because shares in small groups are mostly noise.
_PEER_GROUP_PRIOR = 10


def product_recommendations(
    network: Network, requests: DataFrame, cutoff_date: date, top_n: int = 5
) -> DataFrame:
    """Rank the ``top_n`` products for each business, excluding those it requested before ``cutoff_date``.

    A business belongs to several peer groups (the ``circle`` column): the customers of each service
    it has sent a request to, and the whole network. A product's score is the highest smoothed share
    of members that requested it in any of those groups.

    This avoids cross joining businesses with each other or with the catalog. If a business has
    requested k products, its best new ones are among the top k + ``top_n`` of each peer group, so
    the ranking is exact even though only those candidates are scored.
    """
    interactions = checkpoint(
        requests.where("op = 'purchase_product'")
        .where(F.to_date("issued_at") < F.lit(cutoff_date))
        .selectExpr(
            "long_name",
            "barcode",
            "explode(array('network', concat('service ', id))) as circle",
        )
        .dropna()
        .distinct()
        .join(network.businesses, "long_name", "left_semi")
        .join(network.products, "barcode", "left_semi")
    )
    seen_products = interactions.where("circle = 'network'")
    members = interactions.select("long_name", "circle").distinct()
    ranked_products = with_row_number(
        count_by_key(interactions, "askers", "circle", "barcode"),
        ["circle"],
        [F.desc("askers"), "barcode"],
        "place",
    )
    group_sizes = count_by_key(members, "members", "circle").join(
        count_by_key(ranked_products, "products", "circle"), "circle"
    )

    member_stats = skew_join(
        skew_join(
            members, count_by_key(seen_products, "known", "long_name"), ["long_name"]
        ),
        group_sizes,
        ["circle"],
    )
    candidate_ranks = member_stats.selectExpr(
        "long_name",
        "circle",
        "members",
        f"explode(sequence(1, least(known + {top_n}, products))) as place",
    )
    scored = (
        skew_join(candidate_ranks, ranked_products, ["circle", "place"], "inner")
        .groupBy("long_name", "barcode")
        .agg(F.expr(f"max(askers / (members + {_PEER_GROUP_PRIOR})) as score"))
        .join(seen_products, ["long_name", "barcode"], "left_anti")
    )
    # Spark also applies the rank filter before the shuffle, so only a few rows per business are shuffled.
    rank = F.row_number().over(
        Window.partitionBy("long_name").orderBy(F.desc("score"), "barcode")
    )
    return (
        scored.withColumn("rank", rank)
        .where(f"rank <= {top_n}")
        .selectExpr("long_name", "bigint(rank) as suggestion_rank", "barcode", "score")
    )
