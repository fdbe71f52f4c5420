"""Create requests and run the validation checks that do not depend on network state."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridhaul.changes.operations import (
    Operation,
    case_by_operation,
    first_matching_case,
    is_one_of,
    get_operations,
)
from gridhaul.schema import REQUESTS_SCHEMA

IS_LATE = "received_at > issued_at + interval 15 minutes"


def requests_from_calls(spark: SparkSession, calls: Iterable[tuple]) -> DataFrame:
    """Create a requests DataFrame from a small number of handwritten ``(op, *arguments)`` tuples."""
    rows = []
    for seq, (op, *values) in enumerate(calls, start=1):
        (operation,) = get_operations([op])
        if len(values) != len(operation.arguments):
            raise ValueError(f"{op} takes {', '.join(operation.arguments)}")
        rows.append({"seq": seq, "op": op, **dict(zip(operation.arguments, values))})
    return spark.createDataFrame(rows, REQUESTS_SCHEMA.schema)


def is_valid(operations: Sequence[Operation]) -> str:
    """Build a SQL predicate that checks required arguments are present and no argument exceeds its length limit."""
    return f"{_first_missing_argument(operations)} is null and {_first_overlong_argument(operations)} is null"


def validate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate and validate the raw log, adding ``copies``, ``status``, ``bad_argument`` and ``is_late``."""
    operations = get_operations(None)
    status = first_matching_case(
        {
            "unknown_op": f"not {is_one_of(operations)}",
            "missing_argument": "missing is not null",
            "too_long": "too_long is not null",
        },
        otherwise="'valid'",
    )
    return (
        requests.groupBy(*requests.columns)
        .agg(F.expr("count(*) as copies"))
        .selectExpr(
            "*",
            f"{_first_missing_argument(operations)} as missing",
            f"{_first_overlong_argument(operations)} as too_long",
        )
        .selectExpr(
            *requests.columns,
            "copies",
            f"{status} as status",
            "coalesce(missing, too_long) as bad_argument",
            f"{IS_LATE} as is_late",
        )
    )


def _first_missing_argument(operations: Sequence[Operation]) -> str:
    def build_null_checks(operation: Operation) -> dict[str, str]:
        return {
            name: f"{name} is null"
            for name in operation.arguments
            if name not in operation.optional
        }

    return case_by_operation(
        {
            operation.name: first_matching_case(build_null_checks(operation))
            for operation in operations
        }
    )


def _first_overlong_argument(operations: Sequence[Operation]) -> str:
    def build_length_checks(operation: Operation) -> dict[str, str]:
        limits = {name: operation.limit(name) for name in operation.arguments}
        return {
            name: f"length({name}) > {limit}" for name, limit in limits.items() if limit
        }

    return case_by_operation(
        {
            operation.name: first_matching_case(build_length_checks(operation))
            for operation in operations
        }
    )
