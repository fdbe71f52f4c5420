"""Data profiling metrics for verifying the completeness of stored tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhaul.operators.joins import union_all


def profile_table(df: DataFrame) -> DataFrame:
    """Return one row with ``num_rows``, ``null_cells`` and ``text_chars`` (total code points in string columns)."""
    null_count_sql = " + ".join(f"int({name} is null)" for name in df.columns)
    length_exprs = [
        f"coalesce(length({name}), 0L)"
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    return df.selectExpr(
        "count(*) as num_rows",
        f"coalesce(sum({null_count_sql}), 0) as null_cells",
        f"coalesce(sum({' + '.join(length_exprs) or 0}), 0) as text_chars",
    )


def profile_columns(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Return exact row, null and distinct value counts per report and column."""
    spark = next(iter(reports.values())).sparkSession
    unpivoted_dfs, column_literals = [], []
    for report_name, df in reports.items():
        stack_args = ", ".join(f"'{name}', string({name})" for name in df.columns)
        stack_sql = f"stack({len(df.columns)}, {stack_args}) as (column_name, value)"
        unpivoted_dfs.append(
            df.selectExpr(f"'{report_name}' as report", stack_sql, "1 as cell")
        )
        column_literals += [f"('{report_name}', '{name}')" for name in df.columns]
    # Add a placeholder row per column so that empty reports still appear in the result.
    placeholders = spark.sql(
        f"select * from values {', '.join(column_literals)} as columns(report, column_name)"
    )
    return (
        union_all([*unpivoted_dfs, placeholders])
        .groupBy("report", "column_name")
        .agg(
            F.count("cell").alias("num_rows"),
            F.expr("count(cell) - count(value) as num_nulls"),
            F.count_distinct("value").alias("num_distinct"),
        )
    )
