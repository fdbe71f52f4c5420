"""Decompose :mod:`gridhaul.llm.ppm` code lengths into additive terms, for models too large for one machine.

A byte costs ``UNKNOWN_BITS`` under an empty language model. Each known context of its n-gram adds a term
for starting in that context and escaping to the parent. If the byte was observed in that context, a second
term cancels the escape and replaces the byte's count in the parent with its count in the context.
Each term has its own lookup key, so the terms can be sharded at any boundary.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhaul.operators.joins import skew_join
from gridhaul.runtime import as_table, drop_working_tables

UNKNOWN_BITS = 8
# Terms are quantized to multiples of 2 ** -32, so sums below 2 ** 21 bits are exact in any order and preserve ties.
_STEPS_PER_BIT = 1 << 32
# A key's most significant byte is twice the context length, plus one if the key includes the coded byte.
_KIND_SHIFT = 56


def build_term_table(counts: DataFrame, order: int) -> DataFrame:
    """Convert ``lang``, ``gram`` and ``count`` rows into a materialized table of ``lang``, ``key`` and ``bits``."""
    levels = as_table(
        counts.withColumn("length", F.explode(F.sequence(F.lit(0), F.lit(order))))
        .groupBy(
            "lang", "length", F.expr(_last_bytes("gram", "length + 1")).alias("gram")
        )
        .agg(F.sum("count").alias("count"))
    )
    parent_keys = {"lang": "lang", "length": "length - 1"}
    grams = as_table(
        skew_join(
            levels,
            levels.withColumnRenamed("count", "in_parent"),
            parent_keys | {"gram": _last_bytes("gram", "length")},
        )
        .fillna({"in_parent": 1})
        .withColumn("context", F.shiftright("gram", 8))
    )
    context_stats = grams.groupBy("lang", "length", "context").agg(
        F.expr("sum(count + 1) as weight"),
        F.expr("count(*) as escapes"),
        F.expr("sum(in_parent) as excluded"),
    )
    parent_weights = context_stats.selectExpr(
        "lang", "length", "context", "weight as parent_weight"
    )
    contexts = as_table(
        skew_join(
            context_stats,
            parent_weights,
            parent_keys
            | {"context": _last_bytes("context", "greatest(length - 1, 0)")},
        )
        .fillna({"parent_weight": 1 << UNKNOWN_BITS})
        .withColumn("escaping", F.expr("log2((parent_weight - excluded) / escapes)"))
    )
    observed = skew_join(
        grams,
        contexts.select("lang", "length", "context", "escaping"),
        ["lang", "length", "context"],
    )
    context_terms = _select_terms(
        contexts, "2 * length", "context", "log2(weight / parent_weight) + escaping"
    )
    terms = as_table(
        context_terms.union(
            _select_terms(
                observed, "2 * length + 1", "gram", "log2(in_parent / count) - escaping"
            )
        )
    )
    drop_working_tables(levels, grams, contexts)
    return terms


def summed_terms(
    keys: np.ndarray, bits: np.ndarray, order: int, grams: np.ndarray
) -> np.ndarray:
    """Sum the code length terms matching each n-gram. The terms must be for one language and sorted by key."""
    sums = np.zeros(len(grams))
    for length in range(order + 1):
        suffixes = grams & ((1 << 8 * (length + 1)) - 1)
        for kind, value in enumerate((suffixes >> 8, suffixes), 2 * length):
            lookup_keys = kind << _KIND_SHIFT | value
            idx = np.minimum(np.searchsorted(keys, lookup_keys), len(keys) - 1)
            sums += np.where(keys[idx] == lookup_keys, bits[idx], 0)
    return sums


def _select_terms(df: DataFrame, kind: str, value: str, bits: str) -> DataFrame:
    key_expr = f"shiftleft(bigint({kind}), {_KIND_SHIFT}) | {value}"
    return df.selectExpr(
        "lang",
        f"{key_expr} as key",
        f"rint(({bits}) * {_STEPS_PER_BIT}) / {_STEPS_PER_BIT} as bits",
    )


def _last_bytes(value: str, count: str) -> str:
    return f"({value} & (shiftleft(1L, 8 * ({count})) - 1))"
