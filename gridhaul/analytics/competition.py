"""Identify competing services by product overlap."""

from pyspark.sql import DataFrame

from gridhaul.analytics.sketches import get_payload_lines
from gridhaul.network import Network
from gridhaul.operators.similarity import find_similar_sets


def similar_services(network: Network, threshold: float = 0.5) -> DataFrame:
    """Return all service pairs whose product sets have a Jaccard similarity of at least ``threshold``."""
    return find_similar_sets(
        get_payload_lines(network).selectExpr("id", "barcode as item"), threshold
    )
