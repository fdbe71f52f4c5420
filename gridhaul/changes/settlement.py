"""Resolve the outcome of every request in a batch.

Requests are evaluated in parallel, with the same result as serial execution:

1. Evaluate each request against the snapshot's facts.
2. Post the effects of accepted requests to the journal. A window partitioned by account gives
   each request the changes made by earlier requests.
3. Re-evaluate the requests that read stale facts, and repeat from step 2.

A request depends only on earlier ones, so each pass corrects at least the earliest wrong outcome,
and the serial result is the only state with no stale reads. A dependency chain, in which each
corrected outcome invalidates the next, would need one pass per link. Three optimizations avoid this.
A van's requests are evaluated together as one ``unit``. :mod:`gridhaul.changes.lookahead` resolves
contention for a parking lot or a name early. Once convergence slows,
:mod:`gridhaul.changes.chains` replays the remaining dependency chains in full.
"""

import logging
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhaul.changes import chains, journal, lookahead, van_state, van_totals
from gridhaul.changes.facts import PARKED, Fact, Record, Tally
from gridhaul.changes.lanes import Lane
from gridhaul.changes.ledger import Ledger
from gridhaul.changes.operations import derived_columns, is_one_of, outcome
from gridhaul.operators.joins import broadcast_if_small, union_all
from gridhaul.operators.sieve import Sieve
from gridhaul.runtime import (
    as_table,
    checkpoint,
    run_concurrently,
    estimate_partition_count,
    drop_working_tables,
    rows_per_task,
    saved_counting,
    materialize_with_metrics,
)

_log = logging.getLogger(__name__)

# Patch a large journal instead of rewriting it once the fraction of stale requests falls below this.
_PATCH_THRESHOLD = 0.01
# Large patches can themselves be patched, up to this many layers.
_MAX_LAYERS = 3
# Revisions are stored separately and compacted into the base decisions once this many accumulate.
_MAX_REVISIONS = 10
# Replay dependency chains once two passes leave more than this fraction of stale reads, or after this many passes.
_SLOW_PROGRESS_THRESHOLD = 0.25
_PLAIN_PASSES = 7
# Above this many requests, the longest chain caused by random conflicts grows by about one link as the batch doubles.
_SMALL_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class _UnitSelection:
    """A filter on a lane's units.

    Selects up to ``count`` units listed in ``rows``, or those matching ``sieve``, which allows a few
    false positives. If neither is set, selects the whole lane.
    """

    rows: DataFrame | None
    count: int
    sieve: Sieve | None = None

    def within(self, df: DataFrame) -> DataFrame:
        if self.sieve:
            return self.sieve.within(df)
        return (
            df.join(broadcast_if_small(self.rows, self.count), "unit", "left_semi")
            if self.rows
            else df
        )

    def outside(self, df: DataFrame) -> DataFrame:
        if self.sieve:
            return self.sieve.outside(df)
        return (
            df.join(broadcast_if_small(self.rows, self.count), "unit", "left_anti")
            if self.rows
            else df.limit(0)
        )


def settle_requests(
    lanes: Sequence[Lane], save: Callable[[DataFrame], DataFrame] = checkpoint
) -> Ledger:
    """Return a ledger of every request with its ``outcome`` and the records it read, materialized with ``save``."""
    spark = lanes[0].requests.sparkSession
    size = sum(lane.size for lane in lanes)
    contested_facts = journal.contested_facts(
        [operation for lane in lanes for operation in lane.operations]
    )
    deciders = [
        _Decider(lane, contested_facts, _live_accounts(lane, lanes, contested_facts))
        for lane in lanes
    ]
    if journal_deciders := [decider for decider in deciders if decider.journal_users]:
        journal_state = _Book(
            run_concurrently(spark, _Decider.decide_first, journal_deciders),
            contested_facts,
            size,
        )
        if _can_settle_in_one_pass(journal_deciders, contested_facts):
            for decider in journal_deciders:
                decider.decide_finally(journal_state.entries)
        else:
            while units := journal_state.stale_units():
                if journal_state.needs_a_walk():
                    units, old_entries, readings = _replay_dependency_chains(
                        journal_deciders, contested_facts, journal_state
                    )
                else:
                    old_entries = readings = journal_state.entries_of(units)
                reevaluate = partial(
                    _Decider.decide_again, entries=readings, stale=units
                )
                affected_deciders = [
                    decider
                    for decider in journal_deciders
                    if decider.lane.on_vans in units
                ]
                journal_state.replace(
                    units,
                    old_entries,
                    union_all(run_concurrently(spark, reevaluate, affected_deciders)),
                )
            journal_state.close()
    decisions = run_concurrently(
        spark, lambda decider: save(decider.decisions()), deciders
    )
    return Ledger([(lane.operations, df) for lane, df in zip(lanes, decisions)], size)


def _live_accounts(
    lane: Lane, lanes: Sequence[Lane], contested_facts: Sequence[Fact]
) -> Sieve | None:
    """Build a filter for the accounts on which a large van lane needs journal entries.

    Most of its requests involve products that are never added or removed, and parking lots with no limit.
    """
    lane_topics = {
        access.topic
        for operation in lane.operations
        for access in (*operation.consults, *operation.posts)
    }
    topics = lane_topics & {fact.topic for fact in contested_facts}
    if not (lane.on_vans and topics) or lane.size <= rows_per_task(
        lane.requests.sparkSession
    ):
        return None
    return Sieve.of(
        union_all(
            journal.find_active_accounts(source.requests, source.operations, topics)
            for source in lanes
        ),
        "account",
    )


def _can_settle_in_one_pass(
    deciders: Sequence["_Decider"], contested_facts: Sequence[Fact]
) -> bool:
    """Return whether the batch can skip iteration, which is possible when only one record is contested.

    If a single operation conflicts with itself, the earliest request accepted against the snapshot is
    correct, and later ones only repeat its effect. Otherwise, no posting may depend on the record.
    """
    if len(contested_facts) > 1 or not isinstance(contested_facts[0], Record):
        return False
    operations = [
        operation for decider in deciders for operation in decider.journal_users
    ]
    postings = [
        posting
        for op in operations
        for posting in op.posts
        if posting.topic == contested_facts[0].topic
    ]
    return len(operations) == 1 or all(posting.despite for posting in postings)


def _replay_dependency_chains(
    deciders: Sequence["_Decider"],
    contested_facts: Sequence[Fact],
    journal_state: "_Book",
) -> tuple[dict[bool, _UnitSelection], DataFrame, DataFrame]:
    """Return the units connected to stale units, their entries, and the readings for re-evaluating them.

    Entries up to the earliest stale request are exact and are retained, so speculation cannot undo progress.
    """
    stale_readings, lanes = journal_state.stale_readings, [
        decider.lane for decider in deciders
    ]
    topics = journal_state.unsettled_topics()
    candidate_units = journal_state.neighbourhood(topics)
    lanes = [
        replace(lane, requests=candidate_units.within(lane.requests)) for lane in lanes
    ]
    components, count = saved_counting(
        chains.find_stale_components(lanes, topics, stale_readings)
    )
    connected_units = _UnitSelection(components.select("unit"), count)
    units = {lane.on_vans: connected_units for lane in lanes}
    entries = journal_state.entries_of(units)
    steps = union_all(
        chains.build_replay_steps(
            decider.judged_again(entries, connected_units),
            decider.lane.operations,
            contested_facts,
        )
        for decider in deciders
    )
    is_exact = F.col("turn") <= stale_readings.agg(F.min("turn")).first()[0]
    speculative_readings = checkpoint(
        chains.replay_components(
            steps, broadcast_if_small(components, count), entries
        ).where(~is_exact)
    )
    return units, entries, union_all([entries.where(is_exact), speculative_readings])


class _Book:
    """Maintains the journal across passes for a batch of ``size`` requests.

    ``_open`` holds the entries of the accounts recomputed in the last pass. All other entries stay in
    the ``_closed`` layers: the last fully written journal, followed by any large patches to it.
    For each layer, ``_patched`` holds the accounts superseded in that layer and all earlier ones.
    """

    def __init__(
        self, entries: Sequence[DataFrame], contested_facts: Sequence[Fact], size: int
    ):
        self._guesses_parking = PARKED in contested_facts
        self._size = self._stale = size
        self._task_size = rows_per_task(entries[0].sparkSession)
        self._open = self._reread(union_all(entries), size)
        self._closed = []
        self._patched = []
        self._patch_size = 0
        self._written = []
        self._stale_counts = []
        self._lately_stale = []
        self._topics = set()
        self._is_slow = False

    @property
    def entries(self) -> DataFrame:
        return self._selected(lambda df: df)

    @property
    def stale_readings(self) -> DataFrame:
        return self._open.where("stale")

    def stale_units(self) -> dict[bool, _UnitSelection]:
        """Run the pass and return the units to re-evaluate, keyed by each affected lane's ``on_vans``."""
        metric_exprs = [
            f"count_if(stale and on_van = {on_vans})" for on_vans in (False, True)
        ]
        metric_exprs.append(
            f"concat_ws(' ', collect_set(if(stale, {journal.TOPIC}, null)))"
        )
        self._open, (*counts, topics) = materialize_with_metrics(
            self._open, metric_exprs, as_table
        )
        drop_working_tables(
            *(table for table in self._written if table not in self._closed)
        )
        self._written = [*self._closed, self._open]
        self._stale = sum(counts)
        _log.info(
            "a pass over %d requests left %d outdated readings", self._size, self._stale
        )
        self._stale_counts.append(self._stale)
        self._lately_stale = [*self._lately_stale[-2:], topics.split()]
        return {
            on_vans: self._units(on_vans, count)
            for on_vans, count in zip((False, True), counts)
            if count
        }

    def entries_of(self, units: Mapping[bool, _UnitSelection]) -> DataFrame:
        """Return the current journal entries for the given units."""
        entries = self._selected(
            lambda df: union_all(
                selection.within(df.where(f"on_van = {on_vans}"))
                for on_vans, selection in units.items()
            )
        )
        return checkpoint(entries) if self._can_patch else entries

    def needs_a_walk(self) -> bool:
        """Return whether to replay the dependency chains now.

        A replay starts from exact totals, so parking speculation is disabled one pass earlier.
        """
        if self._is_early and not self._closed:
            return False
        counts = self._stale_counts
        self._is_slow |= len(counts) >= _PLAIN_PASSES or (
            len(counts) > 2 and counts[-1] > counts[-3] * _SLOW_PROGRESS_THRESHOLD
        )
        was_speculative = self._guesses_parking
        self._guesses_parking &= not self._is_slow
        return self._is_slow and not was_speculative

    def unsettled_topics(self) -> set[str]:
        """Return the topics seen stale since convergence slowed, or only the currently stale ones for an early replay."""
        if self._is_early:
            return set(self._lately_stale[-1])
        self._topics.update(*self._lately_stale)
        return self._topics

    def neighbourhood(self, topics: set[str]) -> _UnitSelection:
        """Return the candidate units for a replay. An early replay is limited to readers of patched accounts."""
        if not self._is_early:
            return _UnitSelection(None, self._size)
        patches = union_all([self._open, *self._closed[1:]])
        readers = patches.where(
            f"fact is not null and {journal.matches_topics(sorted(topics))}"
        )
        return _UnitSelection(*saved_counting(readers.select("unit").distinct()))

    def replace(
        self, units: Mapping[bool, _UnitSelection], old: DataFrame, new: DataFrame
    ) -> None:
        """Replace the ``old`` entries of the given units with ``new`` ones."""

        def replace_entries(entries: DataFrame, replacements: DataFrame) -> DataFrame:
            entries_by_lane = {
                on_vans: entries.where(f"on_van = {on_vans}")
                for on_vans in (False, True)
            }
            unchanged_dfs = (
                units[on_vans].outside(df) if on_vans in units else df
                for on_vans, df in entries_by_lane.items()
            )
            return union_all([*unchanged_dfs, replacements])

        if self._can_patch:
            should_close = self._should_close
            accounts = self._accounts_to_patch(
                old, new, None if should_close else self._patched[-1]
            )
            patch, size = saved_counting(
                replace_entries(
                    checkpoint(self._selected(accounts.within)), accounts.within(new)
                )
            )
            if should_close:
                self._closed.append(self._open)
            self._patched = [*self._patched[: len(self._closed) - 1], accounts]
            self._open, self._patch_size = self._reread(patch, size), size
        else:
            self._open = self._reread(replace_entries(self.entries, new), self._size)
            self._closed, self._patched = [], []

    def close(self) -> None:
        """Drop the journal's working tables."""
        drop_working_tables(*self._written)

    @property
    def _can_patch(self) -> bool:
        return (
            self._size > self._task_size
            and self._stale <= self._size * _PATCH_THRESHOLD
        )

    @property
    def _should_close(self) -> bool:
        """Whether the open layer is too large to recompute in full for its few stale entries."""
        is_mostly_settled = (
            self._patch_size > self._task_size
            and self._stale <= self._patch_size * _PATCH_THRESHOLD
        )
        return not self._closed or (
            is_mostly_settled and len(self._closed) < _MAX_LAYERS
        )

    @property
    def _is_early(self) -> bool:
        """Whether random conflicts explain a large batch's pass count so far, making a full regroup not worth the cost."""
        if self._size <= max(self._task_size, _SMALL_BATCH_SIZE):
            return False
        return len(self._stale_counts) < _PLAIN_PASSES + math.log2(
            self._size / _SMALL_BATCH_SIZE
        )

    def _selected(self, filter_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Return the current entries selected by ``filter_fn``, applied first to reduce patched-account lookups."""
        closed_dfs = []
        for layer, patched_accounts in zip(self._closed, self._patched):
            closed_dfs = [
                patched_accounts.outside(union_all([*closed_dfs, filter_fn(layer)]))
            ]
        return union_all([filter_fn(self._open), *closed_dfs]).drop("stale")

    def _units(self, on_vans: bool, stale: int) -> _UnitSelection:
        """Select a lane's stale units, using a ``Sieve`` if there are too many to broadcast. False positives are harmless."""
        units = self.stale_readings.where(f"on_van = {on_vans}").select("unit")
        count = stale
        if self._size > self._task_size:
            units, count = saved_counting(units.distinct())
        return (
            _UnitSelection(units, count)
            if count <= self._task_size
            else _UnitSelection(None, count, Sieve.of(units, "unit"))
        )

    def _accounts_to_patch(
        self, old: DataFrame, new: DataFrame, open_accounts: Sieve | None
    ) -> Sieve:
        """Return the accounts to recompute.

        Most of a unit's entries are unchanged after re-evaluation, so their accounts stay closed. An account
        with a stale read is always recomputed, because its totals may have been speculative.
        """
        signed_entries = union_all(
            [old.selectExpr("*", "-1 as sign"), new.selectExpr("*", "1 as sign")]
        )
        changed_entries = (
            signed_entries.groupBy(*old.columns)
            .agg(F.expr("sum(sign) as surplus"))
            .where("surplus <> 0")
        )
        affected_accounts = union_all(
            df.select("account") for df in (changed_entries, self.stale_readings)
        )
        return Sieve.of(affected_accounts, "account", including=open_accounts)

    def _reread(self, entries: DataFrame, at_most: int) -> DataFrame:
        totals = journal.with_running_totals(entries, at_most)
        return journal.refresh_readings(
            lookahead.apply_parking_limits(totals) if self._guesses_parking else totals
        )


class _Decider:
    """Tracks the latest decisions for one lane. Expressions are built once and reused in every pass."""

    def __init__(
        self, lane: Lane, contested_facts: Sequence[Fact], active_accounts: Sieve | None
    ):
        operations = lane.operations
        self.journal_users = journal.users(operations, contested_facts)
        self.lane = lane
        self._entries = journal.entries(self.journal_users, contested_facts)
        self._live_accounts = active_accounts
        self._claims = lookahead.find_double_claims(operations, contested_facts)
        self._values_read = journal.resolve_fact_values(
            lane.requests.schema, contested_facts
        )
        self._helpers = [
            F.expr(column)
            for column in (*derived_columns(operations), van_state.cleared(operations))
        ]
        self._outcome = F.expr(outcome(operations))
        self._all = self._judged(lane.requests, lane.size)
        self._revisions, self._revised = [], 0

    def decide_first(self) -> DataFrame:
        """Return the journal entries of all requests, evaluated against the snapshot."""
        if self.lane.on_vans:
            self._all = checkpoint(self._all)
        if not self._claims:
            return self._entries_of(self._all)
        claim_predicate = is_one_of(self._claims)
        topics = [topic for topics in self._claims.values() for topic in topics]
        claims = checkpoint(
            lookahead.drop_conflicting_claims(
                self._entries_of(self._all.where(claim_predicate)), topics
            )
        )
        if len(self._claims) == len(self.journal_users):
            return claims
        return union_all(
            [claims, self._entries_of(self._all.where(f"not {claim_predicate}"))]
        )

    def judged_again(self, entries: DataFrame, units: _UnitSelection) -> DataFrame:
        """Re-evaluate the requests of the given units against the readings in ``entries``."""
        lane = self.lane
        max_rows = (
            min(lane.size, units.count * lane.largest_unit) if units.rows else lane.size
        )
        # Readings produced by a replay have no lane, so their on_van is null.
        lane_entries = entries.where(f"on_van is null or on_van = {lane.on_vans}")
        return self._judged(units.within(lane.requests), max_rows, lane_entries)

    def decide_again(
        self, entries: DataFrame, stale: Mapping[bool, _UnitSelection]
    ) -> DataFrame:
        """Re-evaluate this lane's ``stale`` units against their current readings and return their new entries."""
        units = stale[self.lane.on_vans]
        revision, size = saved_counting(self.judged_again(entries, units))
        if not units.rows:
            merged_df = checkpoint(union_all([revision, units.outside(self._latest())]))
            self._all, self._revisions, self._revised = merged_df, [], 0
        elif size:
            count = min(size, units.count)
            # Compact while the revised units still fit in a broadcast, to avoid shuffling the decisions.
            exceeds_broadcast_limit = self._revised + count > rows_per_task(
                revision.sparkSession
            )
            if len(self._revisions) == _MAX_REVISIONS or (
                self._revisions and exceeds_broadcast_limit
            ):
                self._all, self._revisions, self._revised = (
                    checkpoint(self._latest()),
                    [],
                    0,
                )
            self._revisions.append(revision)
            self._revised += count
        return self._entries_of(revision)

    def decide_finally(self, entries: DataFrame) -> None:
        """Evaluate all requests against readings that are known to be exact."""
        self._all = self._judged(self.lane.requests, self.lane.size, entries)

    def decisions(self) -> DataFrame:
        """Return the latest decision for each request."""
        # Tallies are refreshed only as far as the outcome requires and may be stale, so exclude them from the ledger.
        tally_columns = {
            fact.name
            for op in self.lane.operations
            for fact in op.consults
            if isinstance(fact, Tally)
        }
        internal_columns = {"readings", "unit", "valid", "cleared", *tally_columns}
        return self._latest().selectExpr(
            *(name for name in self._all.columns if name not in internal_columns)
        )

    def _latest(self) -> DataFrame:
        if not self._revisions:
            return self._all
        layers = [
            df.selectExpr("*", f"{n} as layer")
            for n, df in enumerate([self._all, *self._revisions])
        ]
        latest_layer_df = (
            union_all(layers[1:]).groupBy("unit").agg(F.expr("max(layer) as newest"))
        )
        return (
            union_all(layers)
            .join(broadcast_if_small(latest_layer_df, self._revised), "unit", "left")
            .where("layer = coalesce(newest, 0)")
            .drop("layer", "newest")
        )

    def _entries_of(self, evaluated_df: DataFrame) -> DataFrame:
        entries = evaluated_df.select(
            "turn", "unit", F.lit(self.lane.on_vans).alias("on_van"), self._entries
        )
        return self._live_accounts.within(entries) if self._live_accounts else entries

    def _judged(
        self, requests: DataFrame, at_most: int, entries: DataFrame | None = None
    ) -> DataFrame:
        partition_by_unit = self.lane.on_vans and not self.lane.busy_units
        num_partitions = estimate_partition_count(requests.sparkSession, at_most)
        if entries is not None:
            requests = journal.with_readings(
                requests, at_most, entries, partition_by_unit
            )
        elif partition_by_unit and (
            not self.lane.gathered or van_totals.can_use_running_totals(self.lane)
        ):
            requests = requests.repartition(num_partitions, "unit")
        if self._values_read:
            if entries is None:
                requests = requests.selectExpr(
                    "*", f"{lookahead.INITIAL_READINGS} as readings"
                )
            requests = requests.withColumns(self._values_read)
        if van_totals.can_use_running_totals(self.lane):
            requests = van_totals.with_van_state(requests, self.lane, num_partitions)
        elif self.lane.on_vans:
            requests = van_state.with_van_state(
                requests.select("*", *self._helpers), self.lane.busy_units
            )
        return requests.select("*", self._outcome)
