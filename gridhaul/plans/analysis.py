"""Network analytics and planning jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gridhaul.analytics import (
    competition,
    depots,
    dispatch,
    forecast,
    ownership,
    pricing,
    proximity,
    recommendations,
    sketches,
    tours,
    training,
    zones,
)
from gridhaul.plans.steps import publish_table
from gridhaul.sources.tables import read_network, read_requests

# By default, models are trained on requests before this date.
DEFAULT_CUTOFF = date(2026, 3, 23)


def training_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each worker's downstream training lineage and flag workers in a training cycle."""
    return training.training_lineage(read_network(spark, folder))


def training_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Find each worker's nearest root trainer and the number of hops from that trainer."""
    return training.training_depth(read_network(spark, folder))


def ownership_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group owners and businesses connected by funding, and report each group's investment and debt."""
    return ownership.ownership_groups(read_network(spark, folder))


def delivery_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster locations into zones connected by legs of at most 10 fuel."""
    return zones.delivery_zones(read_network(spark, folder))


def van_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Count the locations and businesses that each van can currently reach."""
    return proximity.van_reach(read_network(spark, folder))


def nearest_stocked_van(spark: SparkSession, folder: str) -> DataFrame:
    """Find the nearest van that can fill each purchase request."""
    return proximity.nearest_stocked_van(
        read_network(spark, folder), read_requests(spark, folder)
    )


def van_tour_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Plan a nearest-neighbour tour of each van's requested destinations within its fuel limit."""
    return tours.van_tour_plan(
        read_network(spark, folder), read_requests(spark, folder)
    )


def dispatch_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Plan the loads, refuels, drives and sales that fill the requested demand at a low fuel cost."""
    return dispatch.dispatch_plan(
        read_network(spark, folder), read_requests(spark, folder)
    )


def dispatch_shortfall(spark: SparkSession, folder: str) -> DataFrame:
    """Report the requested packages that the dispatch plan cannot deliver, per business and product."""
    network = read_network(spark, folder)
    requests = read_requests(spark, folder)
    return dispatch.unfilled_demand(
        network, requests, dispatch.dispatch_plan(network, requests)
    )


def approx_products_carried(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct product count per service and for the whole network."""
    return sketches.approx_products_carried(read_network(spark, folder))


def approx_weekly_buyers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish daily buyer sketches per service, and estimate rolling weekly buyers from the sketches alone."""
    daily_sketches = sketches.daily_buyer_sketches(read_requests(spark, folder))
    return sketches.rolling_buyers(
        publish_table("daily_buyers", daily_sketches, output)
    )


def approx_frequent_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most requested products with approximate counts."""
    return sketches.approx_frequent_products(read_requests(spark, folder))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the lower, middle and upper price quantiles per product name."""
    return sketches.approx_price_quantiles(read_network(spark, folder))


def similar_services(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of services that carry similar sets of products."""
    return competition.similar_services(read_network(spark, folder))


def price_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Return predicted and actual prices for the vans in the holdout set."""
    return pricing.estimate_holdout_prices(read_network(spark, folder))


def depot_siting(spark: SparkSession, folder: str) -> DataFrame:
    """Choose sixteen depot sites close to the businesses and assign each business to a site."""
    return depots.depot_siting(read_network(spark, folder))


def demand_forecast(
    spark: SparkSession, folder: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast each service's daily purchase requests for the week starting on the cutoff."""
    return forecast.demand_forecast(
        read_network(spark, folder), read_requests(spark, folder), cutoff
    )


def product_recommendations(
    spark: SparkSession, folder: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend five products to each business that it had not requested before the cutoff."""
    requests = read_requests(spark, folder)
    return recommendations.product_recommendations(
        read_network(spark, folder), requests, cutoff
    )
