"""Column expressions and join helpers shared by the corpus operators."""

import string
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridhaul.operators.joins import broadcast_if_small
from gridhaul.runtime import as_table, saved_counting

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace nulls with empty strings."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z only, using the much faster ``lower`` for pure ASCII text."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``. Inlined in a lambda, it would run once per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def document_key() -> dict[str, Column]:
    """Return the composite key that identifies a document, even when ids are null or duplicated."""
    return {"doc_id": F.col("doc_id"), "text_hash": F.xxhash64(null_to_empty("text"))}


def select_with_document_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the :func:`document_key` columns, followed by ``columns``."""
    return docs.select(
        *(expr.alias(name) for name, expr in document_key().items()), *columns
    )


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    name = "_work"
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column, *fields: str) -> DataFrame:
    """Evaluate a struct once and add the given fields as columns."""
    struct_col = temp_column_name(df)
    return (
        df.withColumn(struct_col, struct)
        .withColumns({field: F.col(struct_col)[field] for field in fields})
        .drop(struct_col)
    )


def join_as_struct(
    left: DataFrame, right: DataFrame, on: Mapping[str, Column], how: str = "left"
) -> tuple[DataFrame, str]:
    """Join ``right`` as a single struct column, and return the result and that column's name.

    ``on`` maps join keys in ``right`` to expressions over ``left``. The join is null-safe and never
    shares a shuffle with an aggregation, so adaptive query execution can split skewed partitions.
    """
    struct_col = temp_column_name(left)
    packed = right.select(F.struct(*right.columns).alias(struct_col))
    return (
        left.join(
            packed,
            [expr.eqNullSafe(F.col(struct_col)[key]) for key, expr in on.items()],
            how,
        ),
        struct_col,
    )


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_docs`` on :func:`document_key`. Small key sets are broadcast to avoid shuffling text."""
    keys, key_count = saved_counting(
        excluded_docs.select(*document_key()), save=as_table
    )
    return join_as_struct(
        docs, broadcast_if_small(keys, key_count), document_key(), "left_anti"
    )[0]
