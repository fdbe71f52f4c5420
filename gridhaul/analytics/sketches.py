"""Approximate aggregations using mergeable sketches, whose size stays bounded even for hot keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridhaul.network import Network
from gridhaul.schema import VAN_KEY

# 2**14 registers give distinct counts a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def get_payload_lines(network: Network) -> DataFrame:
    """Return the payload lines whose van and service both exist."""
    vans = network.vans.join(network.delivery_services, "id", "left_semi")
    return network.contain.join(vans, VAN_KEY, "left_semi")


def approx_products_carried(network: Network) -> DataFrame:
    """Count payload lines and estimate distinct products per service. The network total has a null ``id``."""
    lines = get_payload_lines(network).select("id", "barcode")
    # Add a null-product row per service so that services with no payload still appear in the result.
    placeholders = network.delivery_services.select("id")
    service_totals = (
        lines.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("id")
        .agg(F.count("barcode").alias("num_lines"), _distinct_sketch("barcode"))
    )
    network_total = service_totals.agg(
        F.sum("num_lines").alias("num_lines"), F.hll_union_agg("sketch").alias("sketch")
    )
    return (
        service_totals.unionByName(network_total, allowMissingColumns=True)
        .select(
            "id", "num_lines", F.hll_sketch_estimate("sketch").alias("products_carried")
        )
        .fillna(0)
    )


def daily_buyer_sketches(requests: DataFrame) -> DataFrame:
    """Build an HLL ``sketch`` of the businesses that made purchase requests, per service and day."""
    return (
        requests.where(
            "op = 'purchase_product' and id is not null and long_name is not null"
        )
        .groupBy("id", F.to_date("issued_at").alias("request_date"))
        .agg(_distinct_sketch("long_name"))
    )


def rolling_buyers(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct ``buyers`` over the trailing ``window_days`` ending on the date of each daily sketch."""
    return (
        sketches.selectExpr("*", f"explode(sequence(0, {window_days - 1})) as age")
        .groupBy("id", F.expr("date_add(request_date, age) as request_date"))
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"),
            F.min("age").alias("age"),
        )
        .where("age = 0")
        .drop("age")
    )


def approx_price_quantiles(network: Network) -> DataFrame:
    """Estimate the p10, p50 and p90 prices per product name, which are robust to placeholder prices."""
    return (
        network.contain.join(network.products, "barcode")
        .groupBy(F.col("iname").alias("product_name"))
        .agg(
            F.count("*").alias("num_lines"),
            F.percentile_approx("price", [0.1, 0.5, 0.9], _QUANTILE_ACCURACY).alias(
                "prices"
            ),
        )
        .selectExpr(
            "product_name",
            "num_lines",
            "prices[0] as p10",
            "prices[1] as p50",
            "prices[2] as p90",
        )
    )


def approx_frequent_products(
    requests: DataFrame, inverse_support: int = 2000
) -> DataFrame:
    """Return the products in at least 1 / ``inverse_support`` of purchase requests, with estimated counts.

    A frequent-items sketch with m entries has an error below 3.5 / m of the total. It is sized to
    keep the error under 25% of the threshold, and the reporting cutoff is 75% of the threshold, so
    no product above the threshold is missed and none below half of it is reported.
    """
    purchases = requests.where(
        "op = 'purchase_product' and barcode is not null"
    ).select("seq", "barcode")
    return (
        purchases.distinct()
        .selectExpr(
            f"approx_top_k(barcode, {2 * inverse_support}, {14 * inverse_support}) as top",
            "count(*) as total_requests",
        )
        .selectExpr("inline(top) as (barcode, requests)", "total_requests")
        .where(f"requests * {4 * inverse_support} >= total_requests * 3")
    )


def _distinct_sketch(column: str) -> Column:
    """Build an HLL sketch of ``column``. Values are hashed first because the sketch ignores empty strings."""
    return F.expr(
        f"hll_sketch_agg(if({column} is null, null, xxhash64({column})), {_HLL_BITS}) as sketch"
    )
