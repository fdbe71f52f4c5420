"""Forecast the daily purchase requests of each service."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhaul.network import Network
from gridhaul.runtime import checkpoint

# Pseudocount added to each weekday, which keeps weekly seasonality flat on sparse data.
_WEEKDAY_PRIOR = 10
# Requests arrive in tours of about seven. A service's own history gets 50% weight at about two tours.
_LEVEL_PRIOR = 15


def demand_forecast(
    network: Network, requests: DataFrame, start_date: date, weeks: int = 3
) -> DataFrame:
    """Return each service's daily ``forecast`` and ``actual`` demand so far for the week from ``start_date``.

    The model is fitted on the given number of ``weeks`` before that date. Most services make too
    few tours to estimate their own level or seasonality. Each service's mean weekly demand is
    therefore shrunk towards the median across services, more strongly at low volumes, and then
    distributed over the days using network-wide day-of-week seasonality.
    """
    day_offset = F.datediff(F.to_date("issued_at"), F.lit(start_date))
    demand = checkpoint(
        requests.where("op = 'purchase_product'")
        .where(day_offset.between(-7 * weeks, 6))
        .groupBy("id", day_offset.alias("day"))
        .agg(F.count_distinct("seq").alias("actual"))
        .join(network.delivery_services, "id", "left_semi")
    )
    history = demand.where("day < 0")
    weekly_means = history.groupBy("id").agg((F.sum("actual") / weeks).alias("weekly"))
    levels = (
        network.delivery_services.select("id")
        .join(weekly_means, "id", "left")
        .fillna(0)
    )
    median_level = levels.agg(F.median("weekly")).first()[0] or 0.0
    history_weight = (F.col("weekly") + median_level) * weeks
    smoothed_level = (
        F.col("weekly") * history_weight + median_level * _LEVEL_PRIOR
    ) / (history_weight + _LEVEL_PRIOR)

    weekday_counts = dict(
        history.groupBy(F.pmod("day", 7)).agg(F.sum("actual")).collect()
    )
    smoothed_counts = [
        weekday_counts.get(weekday, 0) + _WEEKDAY_PRIOR for weekday in range(7)
    ]
    weekday_shares = F.lit([count / sum(smoothed_counts) for count in smoothed_counts])
    return (
        levels.select("*", F.posexplode(weekday_shares).alias("day", "share"))
        .join(demand, ["id", "day"], "left")
        .select(
            "id",
            F.date_add(F.lit(start_date), "day").alias("forecast_date"),
            F.expr("nvl(actual, 0) as actual"),
            (smoothed_level * F.col("share")).alias("forecast"),
        )
    )
