"""Estimate the price of a product on a van before the first load sets it.

The model multiplies a product's base price by the service's markup. Both are medians, so they are
robust to placeholder prices. Log prices are quantized to integer steps, leaving only a few
thousand distinct values. This bounds the memory needed for an exact median regardless of row
count and makes the result independent of how the data is partitioned.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhaul.network import Network
from gridhaul.operators.joins import skew_join
from gridhaul.runtime import checkpoint
from gridhaul.schema import LINE_KEY

_STEPS_PER_LOG = 500
# Shrinkage prior: a markup estimated from this many lines gets 50% weight.
_MARKUP_PRIOR = 2
# A product with no observed price falls back to the median by name, then by weight.
_FEATURE_COLUMNS = ("barcode", "iname", "weight")


@dataclass(frozen=True)
class PriceModel:
    """Base prices and service markups learned from payload lines."""

    products: DataFrame
    markups: DataFrame
    net_prices: DataFrame

    @classmethod
    def fit(cls, lines: DataFrame, products: DataFrame) -> "PriceModel":
        """Fit the model on the lines with a positive price."""
        log_prices = lines.where("price > 0").selectExpr(
            "id", "barcode", f"rint(ln(price) * {_STEPS_PER_LOG}) as level"
        )
        base_prices = log_prices.groupBy("barcode").agg(
            F.median("level").alias("going"), F.count("*").alias("lines")
        )
        markups = checkpoint(
            skew_join(log_prices, base_prices.where("lines > 2"), ["barcode"], "inner")
            .groupBy("id")
            .agg(
                F.expr(
                    f"rint(median(level - going) * count(*) / (count(*) + {_MARKUP_PRIOR})) as markup"
                )
            )
        )
        enriched = skew_join(
            skew_join(log_prices, markups, ["id"]), products, ["barcode"]
        )
        return cls(
            products,
            markups,
            checkpoint(
                enriched.selectExpr(
                    *_FEATURE_COLUMNS, "level - nvl(markup, 0) as level"
                )
            ),
        )

    def predict(self, lines: DataFrame) -> DataFrame:
        """Add ``estimated_price`` to rows with ``id`` and ``barcode``, including values unseen in training."""
        enriched = skew_join(
            skew_join(lines, self.markups, ["id"]), self.products, ["barcode"]
        )
        for feature in _FEATURE_COLUMNS:
            enriched = skew_join(
                enriched,
                self.net_prices.groupBy(feature).agg(
                    F.median("level").alias(f"by_{feature}")
                ),
                [feature],
            )
        global_median = self.net_prices.agg(F.median("level")).scalar()
        log_price = F.coalesce(
            *(f"by_{feature}" for feature in _FEATURE_COLUMNS), global_median, F.lit(0)
        ) + F.expr("nvl(markup, 0)")
        return enriched.select(
            *lines.columns, F.exp(log_price / _STEPS_PER_LOG).alias("estimated_price")
        )


def estimate_holdout_prices(network: Network, holdout_modulus: int = 5) -> DataFrame:
    """Return estimated and actual prices for the vans whose tag is a multiple of ``holdout_modulus``.

    The model is fitted on all other vans, so the result shows how well it generalizes to unseen vans.
    """
    lines = network.contain.where("price > 0").select(*LINE_KEY, "price")
    is_holdout = F.col("tag") % holdout_modulus == 0
    return PriceModel.fit(lines.where(~is_holdout), network.products).predict(
        lines.where(is_holdout)
    )
