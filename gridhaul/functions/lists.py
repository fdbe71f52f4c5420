"""Helpers for the array columns of ``workers``, each treated as a set of its non-null elements."""

from pyspark.sql import DataFrame


def entries(column: str) -> str:
    """Return SQL for the distinct non-null elements of an array, treating a null array as empty."""
    return f"array_except(coalesce({column}, array()), array(cast(null as string)))"


def explode_worker_list(workers: DataFrame, column: str, alias: str) -> DataFrame:
    """Explode a worker's array into one row of ``username`` and ``alias`` per distinct non-null element."""
    return workers.selectExpr("username", f"explode({entries(column)}) as {alias}")
