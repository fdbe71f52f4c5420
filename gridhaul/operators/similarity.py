"""Exact set similarity join."""

from fractions import Fraction

from pyspark.sql import DataFrame

from gridhaul.operators.joins import count_by_key, skew_join
from gridhaul.operators.timeline import with_row_number
from gridhaul.runtime import checkpoint


def find_similar_sets(members: DataFrame, threshold: float) -> DataFrame:
    """Return all pairs of sets with Jaccard ``similarity`` of at least ``threshold``, and their ``shared`` item count.

    ``members`` has one or more rows per set ``id`` and ``item``.

    Candidates come from prefix filtering (Xiao, Wang, Lin and Yu, "Efficient similarity joins for
    near duplicate detection", 2008). With each set sorted by ascending item frequency, the prefixes
    of two similar sets must overlap. An item that occurs in nearly every set sorts last and so
    generates no candidates, and no similar pair is missed.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    numerator, denominator = (
        Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
    )

    def meets_threshold_sql(overlap: str, size_a: str, size_b: str) -> str:
        return f"({overlap}) * {numerator + denominator} >= ({size_a} + {size_b}) * {numerator}"

    members = checkpoint(members.select("id", "item").distinct())
    enriched = skew_join(
        members, count_by_key(members, "frequency", "item"), ["item"]
    ).where("frequency > 1")
    enriched = skew_join(enriched, count_by_key(members, "size", "id"), ["id"])
    # An item's rank by descending frequency is an upper bound on the overlap from that item onward.
    ranked_items = with_row_number(
        enriched, ["id"], [enriched["frequency"].desc(), "item"], "remaining"
    )

    def select_prefix_items(side: str, prefix_condition: str) -> DataFrame:
        columns = (
            f"{column} as {side}_{column}" for column in ("id", "size", "remaining")
        )
        return ranked_items.where(prefix_condition).selectExpr("item", *columns)

    pair_cols = ["small_id", "small_size", "large_id", "large_size"]
    candidates = (
        select_prefix_items("small", meets_threshold_sql("remaining", "size", "size"))
        .join(
            select_prefix_items(
                "large", f"remaining * {denominator} >= size * {numerator}"
            ),
            "item",
        )
        .where(
            "small_size < large_size or small_size = large_size and small_id < large_id"
        )
        .where(
            meets_threshold_sql(
                "least(small_remaining, large_remaining)", "small_size", "large_size"
            )
        )
        .select(*pair_cols)
        .distinct()
    )
    shared_items = candidates.join(
        members.withColumnRenamed("id", "small_id"), "small_id"
    ).join(members.withColumnRenamed("id", "large_id"), ["large_id", "item"])
    return (
        count_by_key(shared_items, "shared", *pair_cols)
        .where(meets_threshold_sql("shared", "small_size", "large_size"))
        .selectExpr(
            "least(small_id, large_id) as id_a",
            "greatest(small_id, large_id) as id_b",
            "shared",
            "shared / (small_size + large_size - shared) as similarity",
        )
    )
