"""Speed up convergence for long dependency chains, where each request's outcome determines the next.

Each pass over the journal resolves only one step of such a chain. This module groups units that share
accounts with a stale unit into connected components, then replays each component sequentially within
a task, with components running in parallel. Large components are split into chunks, each initialized
from the journal.

The replay is operation-agnostic. It receives each request's readings, guards and postings from SQL and
returns the readings adjusted for the replayed outcomes. These are speculative until the next pass
verifies them.
"""

import json
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gridhaul.changes import journal
from gridhaul.changes.facts import CARRIERS, Fact, Guard, Posting, Record
from gridhaul.changes.lanes import Lane
from gridhaul.changes.operations import Operation, case_by_operation
from gridhaul.changes.van_state import STATE_REFUSALS, Fleet, Request, input_exprs
from gridhaul.operators.graph import connected_components
from gridhaul.operators.joins import skew_join, union_all
from gridhaul.operators.timeline import with_row_number
from gridhaul.runtime import checkpoint, rows_per_task

_READING_SCHEMA = pa.schema(
    {
        "unit": pa.int64(),
        "turn": pa.int64(),
        "fact": pa.string(),
        "amount": pa.int64(),
        "record": pa.string(),
    }
)
_READ_FIELDS = "fact: string, account: string, amount: long, record: string, count: long, value: string, wanted: string"
_GUARD_FIELDS = "code: string, more: string, less: string, margin: long"
_POSTING_FIELDS = "account: string, amount: long, record: string, holder: string, despite: string, per_line: boolean"


def find_stale_components(
    lanes: Sequence[Lane], topics: set[str], stale: DataFrame
) -> DataFrame:
    """Return each ``unit`` that accounts in ``topics`` may connect to a ``stale`` unit, with its ``component``."""

    def account_access_exprs(operation: Operation) -> Iterator[str]:
        for access in (*operation.consults, *operation.posts):
            if access.topic in topics:
                condition = "true" if isinstance(access, Posting) else access.may_change
                yield f"if({condition}, xxhash64({journal.account(access)}), null), {isinstance(access, Posting)}"

    accesses = union_all(
        lane.requests.where("valid").selectExpr(
            "unit",
            f"inline({_struct_array_sql({op: account_access_exprs(op) for op in lane.operations}, 'account: long, posts: boolean')})",
        )
        for lane in lanes
    )
    accesses = checkpoint(accesses.where("account <> xxhash64(null)").distinct())
    read_write_accounts = (
        accesses.groupBy("account")
        .agg(F.expr("min(posts) < max(posts) as both"))
        .where("both")
    )
    components = connected_components(
        skew_join(accesses, read_write_accounts, ["account"], "left_semi").toDF(
            "a", "b", "posts"
        )
    )
    components = checkpoint(components.withColumnRenamed("node", "unit"))
    stale_units = stale.select("unit").distinct().join(components, "unit", "left")
    isolated_units = stale_units.where("component is null").selectExpr(
        "unit", "unit as component"
    )
    return union_all(
        [
            skew_join(
                components,
                stale_units.select("component").distinct(),
                ["component"],
                "left_semi",
            ),
            isolated_units,
        ]
    )


def build_replay_steps(
    evaluated: DataFrame,
    operations: Sequence[Operation],
    contended_facts: Sequence[Fact],
) -> DataFrame:
    """Build the replay inputs from requests just evaluated against the journal's readings."""
    topics = {fact.topic for fact in contended_facts}
    guards = {
        op: [
            _guard_sql(code, guard)
            for code, rule_guards in op.guards.items()
            for guard in rule_guards
        ]
        for op in operations
    }
    postings = {
        op: [_post(posting) for posting in op.posts if posting.topic in topics]
        for op in operations
    }
    reads = {
        op: [
            _read_sql(fact)
            for fact in op.consults
            if fact in contended_facts or fact in op.guarded
        ]
        for op in operations
    }
    prechecks = {
        op.name: op.passes(ignoring={*op.guards, *STATE_REFUSALS}) for op in operations
    }
    columns = [
        *("unit", "turn", f"{case_by_operation(prechecks)} as cleared"),
        f"{_struct_array_sql(reads, _READ_FIELDS)} as reads",
        f"{_struct_array_sql(guards, _GUARD_FIELDS)} as guards",
        f"{_struct_array_sql(postings, _POSTING_FIELDS)} as posts",
    ]
    if operations[0].on_van:
        first_leg = next(
            (op.derives["leg"] for op in operations if "leg" in op.derives),
            "bigint(null)",
        )
        columns += [
            f"struct({', '.join(input_exprs(evaluated))}) as van",
            f"{first_leg} as first_leg",
        ]
    return evaluated.selectExpr(*columns)


def replay_components(
    steps: DataFrame, components: DataFrame, entries: DataFrame
) -> DataFrame:
    """Replay each component against the journal ``entries`` and return the corrected readings."""
    postings = entries.where("fact is null").join(components, "unit", "left_semi")
    postings = postings.groupBy("turn").agg(
        F.expr("collect_list(struct(account, amount, record)) as posted")
    )
    # Python deserializes nested rows many times faster from JSON than from Arrow.
    request_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias(
        "request"
    )
    requests = (
        steps.join(components, "unit")
        .join(postings, "turn", "left")
        .select("component", "turn", request_json)
    )
    return (
        with_row_number(requests, ["component"], ["turn"], "place")
        .withColumn(
            "stretch", F.expr(f"(place - 1) div {rows_per_task(steps.sparkSession)}")
        )
        .repartition("component", "stretch")
        .sortWithinPartitions("component", "turn")
        .mapInArrow(_replay_batches, from_arrow_schema(_READING_SCHEMA))
    )


def _struct_array_sql(
    structs_by_op: Mapping[Operation, Iterable[str]], fields: str
) -> str:
    """Build a SQL expression that selects an array of structs by operation."""
    struct_type = f"struct<{fields}>"
    elements_by_op = {
        op.name: ", ".join(f"cast(struct({expr}) as {struct_type})" for expr in exprs)
        for op, exprs in structs_by_op.items()
    }
    return case_by_operation(
        {
            name: f"cast(array({elements}) as array<{struct_type}>)"
            for name, elements in elements_by_op.items()
        }
    )


def _read_sql(fact: Fact) -> str:
    value = f"if({fact.count} > 0, '{{}}', '')"
    expected = "null"
    if isinstance(fact, Record) and fact.naming:
        value = f"nvl(to_json({fact.name}), '')"
        expected = f"to_json(struct({fact.naming}))"
    field_exprs = (
        journal.account(fact),
        journal.read_amount_sql(fact),
        journal.read_record_sql(fact),
        fact.count,
        value,
        expected,
    )
    return ", ".join([_sql_literal(fact.name), *field_exprs])


def _guard_sql(code: str, guard: Guard) -> str:
    fact_names = (_sql_literal(fact and fact.name) for fact in (guard.more, guard.less))
    return ", ".join(
        [_sql_literal(code), *fact_names, f"if({guard.when}, {guard.margin}, null)"]
    )


def _post(posting: Posting) -> str:
    """Build the SQL for a posting's struct fields.

    Whether a payload line is inserted or deleted depends on van state, so that condition is deferred to the replay.
    """
    per_line = posting.topic == CARRIERS.topic
    condition = "true" if per_line else posting.when
    holder = (
        f"to_json(struct('{posting.topic}', {', '.join(posting.holder)}))"
        if posting.holder
        else "null"
    )
    account, holder = (
        f"if({condition}, {expr}, null)" for expr in (journal.account(posting), holder)
    )
    return f"{account}, {posting.amount}, {posting.record or 'null'}, {holder}, {_sql_literal(posting.despite)}, {per_line}"


def _sql_literal(text: str | None) -> str:
    return repr(text) if text else "null"


class _ReplayState:
    """Tracks how account values diverge from the journal while a chunk is replayed."""

    def __init__(self, is_first: bool):
        self.is_first = is_first
        self.shifts = Counter()
        self.journal_records, self.records = {}, {}
        self.held = {}
        self.fleet = Fleet()

    def step(self, request: dict) -> Iterator[tuple]:
        """Yield a request's corrected readings, then evaluate it and update the replay state."""
        counts = {None: 0}
        for read in request["reads"]:
            amount, record, counts[read["fact"]] = self._corrected(read)
            if amount or record is not None:
                yield request["unit"], request["turn"], read["fact"], amount, record
        rejection_codes = {
            guard["code"]
            for guard in request["guards"]
            if guard["margin"] is not None
            and counts[guard["more"]] - counts[guard["less"]] >= guard["margin"]
        }
        checks_passed = request["cleared"]
        line_count_changed = False
        if request.get("van"):
            # In the first chunk, a van is at its snapshot location until it moves.
            leg_override = {"leg": request["first_leg"]} if self.is_first else {}
            van_request = Request(
                **request["van"]
                | leg_override
                | {"cleared": checks_passed and not rejection_codes}
            )
            van = self.fleet.van_of(van_request)
            previous_line_count, (_, checks_passed) = van.line_count, van.step(
                van_request
            )
            line_count_changed = van.line_count != previous_line_count

        for posting in request["posted"] or ():
            self.shifts[posting["account"]] -= posting["amount"]
            self.journal_records[posting["account"]] = posting["record"]
        # Apply decrements first, so a holder is removed from its old account before being added to the new one.
        for posting in sorted(request["posts"], key=itemgetter("amount")):
            if posting["holder"] and posting["amount"] < 0:
                self.held.setdefault(posting["holder"], posting["account"])
            if (
                checks_passed
                and rejection_codes <= {posting["despite"]}
                and (line_count_changed or not posting["per_line"])
            ):
                self._post(posting)

    def _corrected(self, read: dict) -> tuple[int, str | None, int]:
        """Return a reading's amount, record and count, adjusted for the current replay state."""
        account = read["account"]
        if account is None:
            return read["amount"], read["record"], read["count"]
        # A record not written by a request in this chunk was set before the chunk or by another component.
        if self.journal_records.get(account, NotImplemented) != read["record"]:
            self.journal_records[account], self.records[account] = read["record"], (
                read["record"],
                read["value"],
            )
        record, value = self.records.get(account, (None, ""))
        if record != read["record"]:
            return 0, record, value == read["wanted"] if read["wanted"] else value != ""
        return (
            read["amount"] + self.shifts[account],
            record,
            read["count"] + self.shifts[account],
        )

    def _post(self, posting: dict) -> None:
        account = posting["account"]
        holder = posting["holder"]
        if holder and posting["amount"] < 0:
            account, self.held[holder] = self.held[holder], None
        elif holder:
            self.held[holder] = account
        self.shifts[account] += posting["amount"]
        if posting["record"] is not None:
            self.records[account] = posting["record"], posting["record"]
            self.journal_records.setdefault(account, None)


def _replay_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current_chunk = state = None
    for batch in batches:
        readings = []
        for component, chunk_index, request_json in zip(
            *batch.select(["component", "stretch", "request"]).to_pydict().values()
        ):
            if (component, chunk_index) != current_chunk:
                current_chunk = (component, chunk_index)
                state = _ReplayState(is_first=chunk_index == 0)
            readings.extend(state.step(json.loads(request_json)))
        yield pa.RecordBatch.from_struct_array(
            pa.array(readings, pa.struct(_READING_SCHEMA))
        )
