"""Prepare requests for evaluation: deduplicate, validate and enrich them with snapshot facts."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

from pyspark.sql import DataFrame

from gridhaul.changes.facts import (
    LINE,
    HAS_VAN_KEY,
    RequestFamily,
    with_snapshot_values,
    with_snapshot_values_by_van,
)
from gridhaul.changes.intake import is_valid
from gridhaul.changes.operations import Operation, get_argument_columns, is_one_of
from gridhaul.network import Network
from gridhaul.operators.joins import broadcast_if_small, count_by_key, union_all
from gridhaul.operators.timeline import hot_keys
from gridhaul.runtime import (
    run_concurrently,
    estimate_partition_count,
    rows_per_task,
    saved_counting,
    materialize_with_metrics,
)
from gridhaul.schema import VAN_KEY


@dataclass(frozen=True)
class Lane:
    """The prepared requests of either the van operations or all other operations.

    The ``unit`` column groups requests that are evaluated together: all requests for one van, or
    otherwise a single request. ``busy_units`` lists the hot keys, if any: units that exceed the
    per-task row limit. ``largest_unit`` is an upper bound on the number of requests per unit.
    If ``gathered`` is true, each unit is colocated in a single partition.
    """

    operations: Sequence[Operation]
    requests: DataFrame
    size: int
    busy_units: DataFrame | None = None
    largest_unit: int = 1
    gathered: bool = False

    @property
    def on_vans(self) -> bool:
        return self.operations[0].on_van


def prepare(
    network: Network,
    requests: DataFrame,
    operations: Sequence[Operation],
    keep: Sequence[str],
) -> list[Lane]:
    """Split requests that have a ``turn`` into lanes and materialize them, so the snapshot is joined only once."""

    def build_lane(lane_operations: Sequence[Operation]) -> Lane:
        if lane_operations[0].on_van:
            return _build_van_lane(network, requests, lane_operations, ["turn", *keep])
        prepared = enrich_with_facts(
            network, requests, lane_operations, ["turn", *keep]
        )
        return Lane(
            lane_operations, *saved_counting(prepared.selectExpr("*", "turn as unit"))
        )

    return run_concurrently(
        requests.sparkSession, build_lane, group_operations(operations, "on_van")
    )


def _build_van_lane(
    network: Network,
    requests: DataFrame,
    operations: Sequence[Operation],
    keep: Sequence[str],
) -> Lane:
    """Partition requests by van in one shuffle, falling back to skew-tolerant joins if a van has too many rows."""
    spark = requests.sparkSession
    unit_expr = "if(valid, xxhash64(id, tag), turn) as unit"
    sources = [requests.where(is_one_of(operations))]
    if any(LINE in operation.consults for operation in operations):
        sources.append(network.contain)
    van_counts = count_by_key(
        union_all(df.select(*VAN_KEY) for df in sources), "mentions", *VAN_KEY
    )
    metrics = ["nvl(sum(mentions), 0)", f"nvl(max(if({HAS_VAN_KEY}, mentions, 1)), 0)"]
    van_counts, (total_rows, max_unit_rows) = materialize_with_metrics(
        van_counts, metrics
    )
    if max_unit_rows <= rows_per_task(spark):
        families = _split_by_family(requests, operations, keep)
        prepared = with_snapshot_values_by_van(
            families,
            network,
            van_counts.select(*VAN_KEY),
            estimate_partition_count(spark, total_rows),
        )
        return Lane(
            operations,
            *saved_counting(prepared.selectExpr("*", unit_expr)),
            largest_unit=max_unit_rows,
            gathered=True,
        )
    prepared, row_count = saved_counting(
        enrich_with_facts(network, requests, operations, keep).selectExpr(
            "*", unit_expr
        )
    )
    hot_units, hot_count = saved_counting(hot_keys(prepared, ["unit"]))
    return Lane(
        operations,
        prepared,
        row_count,
        broadcast_if_small(hot_units, hot_count) if hot_count else None,
        max_unit_rows,
    )


def enrich_with_facts(
    network: Network,
    requests: DataFrame,
    operations: Sequence[Operation],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate the requests of the given operations, and add ``valid`` and the facts that they read."""
    families = [
        (df.distinct(), facts)
        for df, facts in _split_by_family(requests, operations, keep)
    ]
    return with_snapshot_values(families, network)


def _split_by_family(
    requests: DataFrame, operations: Sequence[Operation], keep: Sequence[str]
) -> list[RequestFamily]:
    families = []
    for family in group_operations(operations, "family"):
        columns = dict.fromkeys(["seq", "op", *keep, *get_argument_columns(family)])
        family_requests = requests.where(is_one_of(family)).selectExpr(
            *columns, f"{is_valid(family)} as valid"
        )
        families.append(
            (
                family_requests,
                [fact for operation in family for fact in operation.consults],
            )
        )
    return families


def group_operations(
    operations: Sequence[Operation], attribute: str
) -> list[list[Operation]]:
    """Group operations by the value of the given attribute."""
    group_key = attrgetter(attribute)
    return [
        list(group)
        for _, group in groupby(sorted(operations, key=group_key), group_key)
    ]
