"""Deduplicate lines across documents to remove boilerplate such as menus, notices and footers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridhaul.llm.columns import (
    WHITESPACE,
    ascii_lower,
    join_as_struct,
    select_with_document_key,
    document_key,
    let,
    null_to_empty,
    with_struct_fields,
)
from gridhaul.operators.joins import skew_join
from gridhaul.runtime import as_table


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = 2, min_length: int = 10
) -> DataFrame:
    """Remove cross-document duplicate lines from ``text``, adding ``n_lines`` (original count) and ``n_dropped``.

    Lines are compared after trimming whitespace and lowercasing A to Z. A line with at least ``min_length``
    characters that occurs under at least ``min_documents`` distinct ids is kept only for the smallest id.
    Repeats within a document or across duplicate rows count once.

    Every row is returned, even if all its lines are removed. Null or empty text counts as one empty line
    and is left unchanged. Null ids are treated as a single id that sorts last.

    Lines are shuffled as 128-bit hashes and positions. Texts are shuffled once, to join the positions to drop.
    """
    line_hashes = as_table(_hash_lines(docs, min_length))
    duplicate_lines = (
        line_hashes.groupBy("high", "low")
        .agg(
            F.count_distinct(F.struct("doc_id")).alias("documents"),
            F.min("doc_id").alias("owner"),
        )
        .where(F.col("documents") >= min_documents)
        .drop("documents")
    )
    positions_to_drop = (
        skew_join(line_hashes, duplicate_lines, ["high", "low"], "inner")
        .where("not doc_id <=> owner")
        .groupBy(*document_key())
        .agg(F.collect_set("position").alias("positions"))
    )
    joined, match_col = join_as_struct(docs, positions_to_drop, document_key())
    deduplicated = let(
        _split_lines(),
        lambda lines: _reassemble_text(lines, F.col(match_col)["positions"]),
    )
    return with_struct_fields(
        joined, deduplicated, "text", "n_lines", "n_dropped"
    ).drop(match_col)


def _split_lines() -> Column:
    return F.split(null_to_empty("text"), "\n")


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    return (
        select_with_document_key(docs, _split_lines().alias("lines"))
        .select(*document_key(), F.posexplode_outer("lines").alias("position", "line"))
        .withColumn("line", F.btrim("line", F.lit(WHITESPACE)))
        .where(F.length("line") >= min_length)
        .withColumn("line", ascii_lower(F.col("line")))
        .selectExpr(
            *document_key(),
            "position",
            "xxhash64(line) as high",
            "xxhash64(1, line) as low"
        )
    )


def _reassemble_text(lines: Column, positions_to_drop: Column) -> Column:
    positions_to_keep = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), positions_to_drop
    )
    text = F.array_join(
        F.transform(positions_to_keep, lambda position: lines[position]), "\n"
    )
    return F.struct(
        F.when(positions_to_drop.isNull(), F.col("text")).otherwise(text).alias("text"),
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.array_size(positions_to_drop), F.lit(0))
        .cast("long")
        .alias("n_dropped"),
    )
