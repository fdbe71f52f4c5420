"""Two heuristics that reduce the number of passes over the journal. Neither can change the result.

Without them, a chain of requests that contend for the same resource is resolved one request per
pass. Both heuristics process such a chain in a single scan, within a partition of bounded size,
and rely on the next pass to confirm or correct their estimates.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType

from gridhaul.changes.facts import PARKED, Fact
from gridhaul.changes.journal import READINGS_TYPE, UNREACHABLE, matches_topics
from gridhaul.changes.operations import Operation
from gridhaul.operators.timeline import scan_partitions, get_field_values

# Start from the optimistic assumption that every van can park, which reveals when each would depart.
INITIAL_READINGS = (
    f"cast(map('{PARKED.name}', struct(-{UNREACHABLE}, null)) as {READINGS_TYPE})"
)


def find_double_claims(
    operations: Sequence[Operation], contested: Sequence[Fact]
) -> dict[Operation, list[str]]:
    """Map each non-van operation that checks and claims multiple contested resources to their topics."""
    claims = {}
    for operation in operations:
        read_topics = {fact.topic for fact in operation.consults if fact in contested}
        claimed_topics = [
            posting.topic for posting in operation.posts if posting.topic in read_topics
        ]
        if len(claimed_topics) > 1 and not operation.on_van:
            claims[operation] = claimed_topics
    return claims


def drop_conflicting_claims(journal: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Drop the postings of requests whose claims conflict with an earlier retained request in the partition.

    Given (u1, t1), (u2, t1) and (u2, t2), this retains the first and the last. The readings of a
    conflicting request are invalidated to force its re-evaluation.
    """
    claims_expr = f"collect_list(if(fact is null and {matches_topics(topics)}, account, null)) over (partition by turn)"
    invalidation_exprs = {
        "amount": f"if(late, {UNREACHABLE}, amount)",
        "threshold": "if(late, null, threshold)",
    }
    return (
        journal.repartitionByRange("turn")
        .selectExpr("*", f"{claims_expr} as claims")
        .sortWithinPartitions("turn")
        .withColumn(
            "late",
            scan_partitions(
                _mark_conflicting_claims, ["turn", "claims"], BooleanType()
            ),
        )
        .where("not late or fact is not null")
        .selectExpr(
            *(
                f"{invalidation_exprs.get(name, name)} as {name}"
                for name in journal.columns
            )
        )
    )


def apply_parking_limits(totals: DataFrame) -> DataFrame:
    """Subtract from the running parking totals the vans that those totals reject for lack of space.

    Newly admitted vans are not counted yet, because their departure turns are still unknown.
    """
    input_exprs = [
        f"if({matches_topics([PARKED.topic])}, account, null) as lot",
        "unit as van",
        "fact is null and amount < 0 as leaves",
        "if(amount < threshold, try_subtract(threshold, posted_amount), null) as room",
    ]
    return totals.sortWithinPartitions(
        "account", "turn", F.asc_nulls_last("fact")
    ).withColumn(
        "posted_amount",
        F.col("posted_amount")
        - scan_partitions(_count_rejected_arrivals, input_exprs, LongType()),
    )


def _mark_conflicting_claims(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    claimed_accounts = set()
    current_turn = None
    has_conflict = False
    for batch in batches:
        conflict_flags = []
        for turn, claims in zip(
            get_field_values(batch, "turn"), get_field_values(batch, "claims")
        ):
            if turn != current_turn:
                current_turn = turn
                has_conflict = not claimed_accounts.isdisjoint(claims)
                claimed_accounts.update(() if has_conflict else claims)
            conflict_flags.append(has_conflict)
        yield pa.array(conflict_flags, pa.bool_())


def _count_rejected_arrivals(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """For each entry, count the vans in its parking total that were rejected for lack of space."""
    current_lot, rejected_vans = None, set()
    for batch in batches:
        counts = []
        for lot, van, is_departure, free_spaces in zip(
            *(get_field_values(batch, field.name) for field in batch.type)
        ):
            if lot != current_lot:
                current_lot, rejected_vans = lot, set()
            counts.append(len(rejected_vans))
            if is_departure:
                rejected_vans.discard(van)
            elif (
                lot is not None
                and free_spaces is not None
                and free_spaces + len(rejected_vans) <= 0
            ):
                rejected_vans.add(van)
        yield pa.array(counts, pa.int64())
