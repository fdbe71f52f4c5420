"""Upsample and downsample documents so that each source contributes its target share of training words."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridhaul.llm.columns import (
    WORD_PATTERN,
    join_as_struct,
    null_to_empty,
    temp_column_name,
)
from gridhaul.operators.joins import broadcast_if_small
from gridhaul.operators.timeline import with_row_number
from gridhaul.runtime import as_table, saved_counting


@dataclass(frozen=True)
class Mixture:
    """A sampling plan with one sampling rate per source.

    A document gets ``floor(rate)`` copies, plus one if a hash of its id is below the fractional part of
    the rate. Sampling is deterministic: rows with the same id (including null) and source get the same count.
    A null source is treated like any other source. Sources missing from the plan get no copies.

    Attributes:
        sources: One row per ``source``, with ``source_size``, ``target``, ``rate`` and ``seed``.
    """

    sources: DataFrame

    def allot(self, docs: DataFrame) -> DataFrame:
        """Add each row's number of ``copies``, along with its source's ``source_size`` and ``target``."""
        joined, plan_col = _join_sources(docs, self.sources)
        plan = F.col(plan_col)
        new_cols = {
            "source_size": plan["source_size"],
            "target": plan["target"],
            "copies": _num_copies(plan, plan["seed"]),
        }
        return joined.withColumns(new_cols).drop(plan_col)

    def emit(self, docs: DataFrame) -> DataFrame:
        """Explode each row into its sampled copies, numbered from 1 in ``copy``."""
        joined, plan_col = _join_sources(docs, self.sources)
        copies = _num_copies(F.col(plan_col), F.col(plan_col)["seed"])
        copy_col = temp_column_name(joined)
        exploded = joined.where(copies > 0).withColumn(
            copy_col, F.explode(F.sequence(F.lit(1), copies))
        )
        return exploded.withColumn("copy", F.col(copy_col)).drop(plan_col, copy_col)


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source`` and ``size`` in words (0 for null text), materialized to scan the text once."""
    size = F.regexp_count(null_to_empty("text"), F.lit(WORD_PATTERN)).cast("long")
    return as_table(
        docs.select("doc_id", F.col("source").cast("string"), size.alias("size"))
    )


def assign_round_robin_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, assigning ``cycle`` round-robin to the sorted sources (nulls last)."""
    sources = docs.select("source", F.lit(0).alias("everything")).distinct()
    numbered = with_row_number(
        sources, ["everything"], [F.asc_nulls_last("source")], "number"
    )
    weights = F.array(*(F.lit(float(weight)) for weight in cycle))
    return numbered.select(
        "source",
        weights[((F.col("number") - 1) % len(cycle)).cast("int")].alias("weight"),
    )


def plan_mixture(
    sizes: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    seeds: Sequence[int] = range(16),
) -> Mixture:
    """Build a sampling plan that allocates the word budget across sources by weight.

    Args:
        sizes: Output of :func:`compute_document_sizes`, or the equivalent in another unit, such as tokens.
        weights: ``source`` and ``weight``. Sources with no positive weight or no words are not sampled.
        budget: Size of the mixture, as a multiple of the corpus size.
        max_epochs: Maximum sampling rate per source. Any excess is redistributed to the others by weight.
        seeds: Candidate seeds. Each source uses the one whose sample size is closest to its target. This
            matters for small sources, where a single long document could otherwise skew the share.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted, struct_col = _join_sources(
        totals, weights.groupBy("source").agg(F.max("weight").alias("weight"))
    )
    weighted = weighted.withColumn(
        "weight", F.greatest(F.col(struct_col)["weight"], F.lit(0.0))
    ).drop(struct_col)
    sources, num_sources = saved_counting(weighted, save=as_table)

    max_size = F.col("source_size").cast("double") * max_epochs
    rates = sources.withColumn(
        "target",
        F.least(
            max_size,
            F.col("weight") * _solve_words_per_weight(sources, max_size, budget),
        ),
    )
    rates = rates.withColumn(
        "rate", F.expr("coalesce(try_divide(target, source_size), 0)")
    )

    joined, struct_col = _join_sources(sizes, broadcast_if_small(rates, num_sources))
    plan = F.col(struct_col)
    seed_errors = (
        F.struct(
            F.abs(
                F.sum(F.col("size") * _num_copies(plan, F.lit(seed)))
                - F.max(plan["target"])
            ).alias("miss"),
            F.lit(seed).alias("seed"),
        )
        for seed in seeds
    )
    group_cols = (
        plan[field].alias(field)
        for field in ("source", "source_size", "target", "rate")
    )
    best_seeds = joined.groupBy(*group_cols).agg(
        F.array_min(F.array(*seed_errors))["seed"].alias("seed")
    )
    return Mixture(broadcast_if_small(as_table(best_seeds), num_sources))


def _solve_words_per_weight(
    sources: DataFrame, max_size: Column, budget: float
) -> float:
    """Solve for words per unit of weight by iteratively redistributing the excess from capped sources."""
    words_per_weight = 0.0
    while True:
        is_capped = max_size <= F.col("weight") * words_per_weight
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_size).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (updated := (budget * total_words - capped_words) / uncapped_weight)
            <= words_per_weight
        ):
            return words_per_weight
        words_per_weight = updated


def _join_sources(df: DataFrame, sources: DataFrame) -> tuple[DataFrame, str]:
    return join_as_struct(df, sources, {"source": F.col("source").cast("string")})


def _num_copies(plan: Column, seed: Column) -> Column:
    uniform = F.shiftrightunsigned(F.xxhash64(seed, "doc_id"), 11) / float(1 << 53)
    base_copies = F.floor(plan["rate"])
    return F.coalesce(
        base_copies + (uniform < plan["rate"] - base_copies).cast("long"), F.lit(0)
    )
