"""Build a training mix from raw documents, removing toxic text, repeated lines, near duplicates and benchmark leaks.

Each stage takes the Spark session, the output of the previous stage, and the corpus directory,
which also contains the ``labels`` and ``benchmark`` tables. Stages inherit edge-case handling from
their operators in :mod:`gridhaul.llm` and pass extra columns through.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridhaul.llm.columns import temp_column_name
from gridhaul.llm.decontamination import decontaminate
from gridhaul.llm.line_dedup import drop_repeated_lines
from gridhaul.llm.mixing import (
    assign_round_robin_weights,
    compute_document_sizes,
    plan_mixture,
)
from gridhaul.llm.queries import SOURCE_WEIGHTS
from gridhaul.llm.simhash import drop_near_duplicates
from gridhaul.llm.toxicity import train_toxicity
from gridhaul.runtime import as_table
from gridhaul.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the corpus labels. Null and empty texts are kept."""
    model = train_toxicity(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return model.drop_toxic(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines across documents, keeping each line only in the first document that contains it.

    No rows are dropped, and ``n_chars`` is recomputed when the text changes.
    """
    row_col = temp_column_name(docs)
    deduplicated = drop_repeated_lines(
        docs.select("doc_id", "text", F.struct("*").alias(row_col))
    )
    updated_row = F.col(row_col).withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField(
            "n_chars",
            F.when(F.col("n_dropped") > 0, length).otherwise(F.col(row_col)["n_chars"]),
        )
    return deduplicated.select(updated_row.alias(row_col)).select(f"{row_col}.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster. All texts without words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting zero to three copies of each, numbered in ``copy``."""
    sizes = compute_document_sizes(docs)
    return plan_mixture(sizes, assign_round_robin_weights(sizes, SOURCE_WEIGHTS)).emit(
        docs
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = as_table(stage(spark, docs, sf_dir))
    return docs
