"""The journal that propagates changes between the requests of a batch.

It is a narrow table with one ``account`` per fact and key, such as the number of vans parked at one
location, and two kinds of entries:

* a *posting* (``fact`` is null) is a write by a request that is currently considered accepted;
* a *reading* is the aggregate of all earlier turns' postings, as seen by a request that reads the fact.

Tallies are stored in ``amount`` as a delta from the snapshot; ``threshold`` is the amount at which
the request's outcome would change. Records are stored in ``record`` as JSON, with '' as a tombstone.
``on_van`` identifies which of the two lanes an entry comes from.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridhaul.changes.facts import Fact, Posting, Record, Tally
from gridhaul.changes.operations import Operation, case_by_operation
from gridhaul.operators.joins import union_all
from gridhaul.operators.timeline import key_size_bound, with_running_aggregates
from gridhaul.runtime import estimate_partition_count

READINGS_TYPE = "map<string, struct<amount: bigint, record: string>>"
TOPIC = "substring_index(account, '|', -1)"
# Sentinel far beyond the magnitude of any real tally, positive or negative.
UNREACHABLE = 2**60


def contested_facts(operations: Sequence[Operation]) -> list[Fact]:
    """Return the facts that these operations both read and write."""
    written_topics = {
        posting.topic for operation in operations for posting in operation.posts
    }
    read_facts = dict.fromkeys(
        fact for operation in operations for fact in operation.consults
    )
    return [fact for fact in read_facts if fact.topic in written_topics]


def users(
    operations: Sequence[Operation], contested: Sequence[Fact]
) -> list[Operation]:
    """Return the operations that read or write a contested fact."""
    topics = {fact.topic for fact in contested}
    return [
        op
        for op in operations
        if any(access.topic in topics for access in (*op.consults, *op.posts))
    ]


def entries(operations: Sequence[Operation], contested: Sequence[Fact]) -> Column:
    """Return a generator column that explodes a request into its readings and, if accepted, its postings."""
    topics = {fact.topic for fact in contested}
    entries_by_op = {}
    for operation in operations:
        readings = [
            _reading_sql(fact) for fact in operation.consults if fact in contested
        ]
        postings = [
            _posting_sql(operation, posting)
            for posting in operation.posts
            if posting.topic in topics
        ]
        entries_sql = ", ".join(
            f"if({condition}, {entry}, null)"
            for condition, entry in readings + postings
        )
        entries_by_op[operation.name] = f"array({entries_sql})"
    return F.expr(
        f"inline(filter({case_by_operation(entries_by_op)}, entry -> valid and entry.account is not null))"
    )


def find_active_accounts(
    requests: DataFrame, operations: Sequence[Operation], topics: set[str]
) -> DataFrame:
    """Return each ``account`` in the topics through which these requests may affect or observe others.

    A tally matters only if a request reads it, and a record only if a request may write it. Both
    keys depend only on the arguments and the snapshot, so they are known before any evaluation.
    """

    def accounts_sql(operation: Operation) -> str:
        tally_reads = [
            fact
            for fact in operation.consults
            if isinstance(fact, Tally) and fact.topic in topics
        ]
        record_writes = [
            posting
            for posting in operation.posts
            if posting.record and posting.topic in topics
        ]
        account_exprs = [
            *(f"if({fact.needed}, {account(fact)}, null)" for fact in tally_reads),
            *map(account, record_writes),
        ]
        return f"cast(array({', '.join(account_exprs)}) as array<string>)"

    accounts_expr = case_by_operation(
        {operation.name: accounts_sql(operation) for operation in operations}
    )
    return (
        requests.where("valid")
        .selectExpr(f"explode({accounts_expr}) as account")
        .dropna()
    )


def with_running_totals(journal: DataFrame, max_rows: int) -> DataFrame:
    """Add ``posted_amount`` and ``posted_record``: the state of each entry's account as of its turn."""
    return with_running_aggregates(
        journal,
        key_size_bound(journal, max_rows, ["account"]),
        ["account"],
        sums={"posted_amount": "if(fact is null, amount, 0L)"},
        lasts={"posted_record": "if(fact is null, record, null)"},
        order="turn, fact nulls last",
    )


def refresh_readings(totals: DataFrame) -> DataFrame:
    """Update each reading to its running total, and flag those that may change an outcome as ``stale``."""
    amount_differs = "coalesce((amount >= threshold) <> (posted_amount >= threshold), amount <> posted_amount)"
    return totals.selectExpr(
        *("turn", "unit", "on_van", "account", "fact", "threshold"),
        "if(fact is null, amount, posted_amount) as amount",
        "if(fact is null, record, posted_record) as record",
        f"fact is not null and ({amount_differs} or not record <=> posted_record) as stale",
    )


def with_readings(
    requests: DataFrame, max_rows: int, journal: DataFrame, colocate_units: bool
) -> DataFrame:
    """Add a sparse map of the ``readings`` that differ from the snapshot to each of up to ``max_rows`` requests.

    Readings and requests are combined in a single shuffle. With ``colocate_units``, all requests of
    a unit end up in the same partition.
    """
    readings = journal.where(
        "fact is not null and (amount <> 0 or record is not null)"
    ).selectExpr("unit", "turn", "struct(fact, struct(amount, record)) as reading")
    return (
        union_all([requests, readings])
        .repartition(
            estimate_partition_count(requests.sparkSession, max_rows),
            *(["unit"] if colocate_units else ["unit", "turn"]),
        )
        .selectExpr(
            "*",
            "map_from_entries(collect_list(reading) over (partition by unit, turn)) as readings",
        )
        .where("reading is null")
        .drop("reading")
    )


def resolve_fact_values(
    schema: StructType, contested: Sequence[Fact]
) -> dict[str, Column]:
    """Return, for each contested fact in the schema, its snapshot value with the ``readings`` applied."""

    def value_sql(fact: Fact) -> str:
        if isinstance(fact, Tally):
            return f"{fact.name} + {read_amount_sql(fact)}"
        record = read_record_sql(fact)
        parsed = f"from_json({record}, '{schema[fact.name].dataType.simpleString()}')"
        return f"case when {record} is null then {fact.name} when {record} <> '' then {parsed} end"

    return {
        fact.name: F.expr(value_sql(fact))
        for fact in contested
        if fact.name in schema.names
    }


def matches_topics(topics: Sequence[str]) -> str:
    """Return a SQL predicate that checks whether an entry's account belongs to one of the topics."""
    return f"{TOPIC} in ({', '.join(map(repr, topics))})"


def account(of: Fact | Posting) -> str:
    """Return SQL for a string that uniquely identifies a topic and key, or null if any key part is null.

    The part lengths are included so that ("ab", "c") and ("a", "bc") do not collide.
    """
    key_parts = [f"cast({part} as string)" for part in of.key]
    lengths = [f"'|', cast(length({part}) as string)" for part in key_parts[:-1]]
    return f"concat({', '.join([*key_parts, *lengths, repr('|' + of.topic)])})"


def read_amount_sql(fact: Fact) -> str:
    """Return SQL for the delta between the tally that a request read and its snapshot value."""
    return f"coalesce(readings['{fact.name}'].amount, 0L)"


def read_record_sql(fact: Fact) -> str:
    """Return SQL for the posted record that a request read, or null if it read the snapshot value."""
    return f"readings['{fact.name}'].record"


def _reading_sql(fact: Fact) -> tuple[str, str]:
    """Return SQL for the condition under which a request reads the fact, and for the journal entry."""
    name_literal = f"'{fact.name}'"
    if isinstance(fact, Record):
        # A permanent record that already exists in the snapshot cannot change.
        condition = (
            f"{fact.name} is null or {read_record_sql(fact)} is not null"
            if fact.permanent
            else "true"
        )
        return condition, _entry_sql(
            account(fact), fact=name_literal, record=read_record_sql(fact)
        )
    threshold = "cast(null as bigint)"
    if fact.threshold:
        threshold = (
            f"try_subtract({fact.threshold}, {fact.name} - {read_amount_sql(fact)})"
        )
    if fact.decisive:
        threshold = f"if({fact.decisive}, {threshold}, {UNREACHABLE})"
    return fact.needed, _entry_sql(
        account(fact),
        fact=name_literal,
        threshold=threshold,
        amount=read_amount_sql(fact),
    )


def _posting_sql(operation: Operation, posting: Posting) -> tuple[str, str]:
    """Return SQL for the condition under which a request emits the posting, and for the journal entry."""
    passes_checks = (
        operation.passes(ignoring=[posting.despite])
        if posting.despite
        else "outcome = 'accepted'"
    )
    condition = f"{passes_checks} and {posting.when}"
    if posting.record:
        return condition, _entry_sql(account(posting), record=posting.record)
    return condition, _entry_sql(account(posting), amount=f"{posting.amount}L")


def _entry_sql(
    account: str,
    fact: str = "cast(null as string)",
    threshold: str = "cast(null as bigint)",
    amount: str = "0L",
    record: str = "cast(null as string)",
) -> str:
    return (
        f"named_struct('account', {account}, 'fact', {fact}, 'threshold', {threshold},"
        f" 'amount', {amount}, 'record', {record})"
    )
