"""Facts: the keyed lookups of network state that business rules are evaluated against.

Each fact is added as a column to the requests that read it. Its initial value comes from the
snapshot; accepted requests then update it through the postings declared by their operation.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhaul.functions.lists import entries, explode_worker_list
from gridhaul.network import Network
from gridhaul.operators.joins import count_by_key, skew_join, union_all
from gridhaul.schema import LINE_KEY, VAN_KEY


@dataclass(frozen=True)
class Posting:
    """An update that an accepted request applies to one key of a fact.

    Attributes:
        topic: The name of the fact to update.
        key: SQL expressions for the key.
        amount: The delta added to a tally.
        record: SQL expression for the new value of a record.
        when: An additional SQL predicate that must hold for the posting to apply.
        despite: A rejection code that only means the record already has this value. The posting
            still applies in that case, which is idempotent and removes its dependency on the record.
            Any number of inserts and deletes of the same key can then be resolved in one pass.
        holder: See :class:`Tally`.
    """

    topic: str
    key: tuple[str, ...]
    amount: int = 0
    record: str | None = None
    when: str = "true"
    despite: str | None = None
    holder: tuple[str, ...] = ()


@dataclass(frozen=True)
class Fact:
    """A value of the network state, looked up by key.

    Attributes:
        name: The column that exposes the value to a request.
        key: The request columns used as the join key.
        opening: Returns the fact's snapshot values: the key columns first, then the ``name`` column.
        alias_of: The name of the underlying fact, if this is an alias with a different join key.
    """

    name: str
    key: tuple[str, ...]
    opening: Callable[[Network], DataFrame]
    alias_of: str | None = None

    @property
    def topic(self) -> str:
        """The name under which changes to the fact are posted."""
        return self.alias_of or self.name

    def under(self, name: str, *key: str) -> "Fact":
        """Return an alias of this fact with a different column name and join key."""

        def get_snapshot_values(network: Network) -> DataFrame:
            return self.opening(network).withColumnRenamed(self.name, name)

        return replace(
            self, name=name, key=key, opening=get_snapshot_values, alias_of=self.topic
        )


@dataclass(frozen=True)
class Record(Fact):
    """A struct-valued fact that is null when the entity does not exist.

    Attributes:
        permanent: Whether the record is immutable once set.
        naming: If set, guards count the record only when this field equals the request argument of the same name.
    """

    permanent: bool = False
    naming: str | None = None

    @property
    def count(self) -> str:
        """SQL expression for the record's count (0 or 1) in a :class:`Guard`."""
        condition = (
            f"{self.name}.{self.naming} = {self.naming}"
            if self.naming
            else f"{self.name} is not null"
        )
        return f"if({condition}, 1, 0)"

    @property
    def may_change(self) -> str:
        """SQL predicate on the snapshot value that is true if other requests could change it."""
        return f"{self.name} is null" if self.permanent else "true"

    def put(
        self, when: str = "true", despite: str | None = None, **fields: str
    ) -> Posting:
        fields_sql = ", ".join(f"{value} as {name}" for name, value in fields.items())
        record = f"to_json(struct({fields_sql}))" if fields else "'{}'"
        return Posting(self.topic, self.key, record=record, when=when, despite=despite)

    def clear(self, despite: str | None = None) -> Posting:
        return Posting(self.topic, self.key, record="''", despite=despite)


@dataclass(frozen=True)
class Tally(Fact):
    """A count-valued fact. Its attributes are SQL expressions used only as optimization hints.

    Attributes:
        needed: Predicate matching the requests that the count can affect.
        threshold: Set if the rules only check whether the count has reached this value.
        decisive: Set if the count only affects evaluated requests that match this predicate.
        holder: The key of the counted entities, if they can move between keys of the tally.
    """

    needed: str = "true"
    threshold: str | None = None
    decisive: str | None = None
    holder: tuple[str, ...] = ()

    @property
    def count(self) -> str:
        return self.name

    @property
    def may_change(self) -> str:
        return self.needed

    def add(
        self, amount: int, key: tuple[str, ...] | None = None, when: str = "true"
    ) -> Posting:
        return Posting(
            self.topic, key or self.key, amount=amount, when=when, holder=self.holder
        )


@dataclass(frozen=True)
class Guard:
    """Rejects requests matching ``when`` if the count of ``more`` exceeds that of ``less`` by at least ``margin``."""

    more: Record | Tally | None
    less: Record | Tally | None
    margin: str
    when: str = "true"

    @property
    def sql(self) -> str:
        left_count, right_count = (
            fact.count if fact else 0 for fact in (self.more, self.less)
        )
        return f"({self.when} and {left_count} - {right_count} >= {self.margin})"


def some(fact: Record | Tally, at_least: str = "1") -> list[Guard]:
    """Build a guard that rejects a request if the record exists or the tally has reached ``at_least``."""
    return [Guard(fact, None, at_least)]


def reject_if_missing(fact: Record | Tally, when: str = "true") -> list[Guard]:
    """Build a guard that rejects a request if the record does not exist or the tally is zero."""
    return [Guard(None, fact, "0", when)]


def more(fact: Tally, than: Record | Tally) -> list[Guard]:
    """Build a guard that rejects a request if the count of ``fact`` exceeds that of ``than``."""
    return [Guard(fact, than, "1")]


def _known(df: DataFrame, name: str) -> DataFrame:
    return df.selectExpr("*", f"struct(true as known) as {name}")


def _worker_service_pairs(network: Network) -> DataFrame:
    return explode_worker_list(network.workers, "work_for", "id")


PERSON = Record(
    "person",
    ("username",),
    lambda network: network.users.selectExpr("username", "struct(is_owner) as person"),
    permanent=True,
)
EMPLOYEE = Record(
    "employee",
    ("username",),
    lambda network: _known(network.employees.select("username"), "employee"),
    permanent=True,
)
TAXPAYER = Record(
    "taxpayer",
    ("tax_id",),
    lambda network: _known(network.employees.select("tax_id").distinct(), "taxpayer"),
    permanent=True,
)
WORKER = Record(
    "worker",
    ("username",),
    lambda network: _known(network.workers.select("username"), "worker"),
    permanent=True,
)
DRIVER = Record(
    "driver",
    ("username",),
    lambda network: network.drivers.selectExpr(
        "username", "struct(license_id) as driver"
    ),
)
LICENSEES = Tally(
    "licensees",
    ("license_id",),
    lambda network: count_by_key(network.drivers, "licensees", "license_id"),
    threshold="1",
    holder=("username",),
)
ALL_WORKERS = Tally(
    "all_workers",
    (),
    lambda network: count_by_key(network.workers, "all_workers"),
    needed="username is null",
    threshold="1",
)
ALL_DRIVERS = Tally(
    "all_drivers",
    (),
    lambda network: count_by_key(network.drivers, "all_drivers"),
    needed="username is null",
    threshold="1",
)

SITE = Record(
    "site",
    ("label",),
    lambda network: network.locations.selectExpr(
        "label", "struct(x_coord as x, y_coord as y, space) as site"
    ),
    permanent=True,
)
PLOT = Record(
    "plot",
    ("x_coord", "y_coord"),
    lambda network: _known(
        network.locations.select("x_coord", "y_coord").distinct(), "plot"
    ),
    permanent=True,
)
PARKED = Tally(
    "parked",
    ("label",),
    lambda network: count_by_key(network.vans, "parked", "located_at"),
    needed="site is null or site.space is not null",
    threshold="site.space",
    decisive="outcome in ('accepted', 'no_space')",
    holder=("id", "tag"),
)
BUSINESS = Record(
    "business",
    ("long_name",),
    lambda network: network.businesses.selectExpr(
        "long_name", "struct(location) as business"
    ),
    permanent=True,
)
FUNDING = Record(
    "funding",
    ("username", "long_name"),
    lambda network: _known(network.fund.select("username", "business"), "funding"),
    permanent=True,
)

# A service created by a request includes its home base coordinates. A service in the snapshot may
# reference a location that is only added by a later request, so its base is looked up via STORED_BASE.
SERVICE = Record(
    "service",
    ("id",),
    lambda network: network.delivery_services.selectExpr(
        "id",
        "struct(home_base, bigint(null) as x, bigint(null) as y) as service",
        "home_base as stored_base_label",
    ),
    permanent=True,
)
STORED_BASE = SITE.under("stored_base", "stored_base_label")
MANAGER = Record(
    "manager",
    ("id",),
    lambda network: network.delivery_services.selectExpr(
        "id", "struct(manager as username) as manager"
    ),
    naming="username",
)
MANAGED = Tally(
    "managed",
    ("username",),
    lambda network: count_by_key(network.delivery_services, "managed", "manager"),
    holder=("id",),
)
JOB = Record(
    "job",
    ("username", "id"),
    lambda network: _known(_worker_service_pairs(network), "job"),
)
EMPLOYERS = Tally(
    "employers",
    ("username",),
    lambda network: network.workers.selectExpr(
        "username", f"size({entries('work_for')}) as employers"
    ),
    threshold="2",
)
STAFF = Tally(
    "staff",
    ("id",),
    lambda network: count_by_key(_worker_service_pairs(network), "staff", "id"),
    needed="username is null",
    threshold="1",
)

PRODUCT = Record(
    "product",
    ("barcode",),
    lambda network: _known(network.products.select("barcode"), "product"),
)
CARRIERS = Tally(
    "carriers",
    ("barcode",),
    lambda network: count_by_key(network.contain, "carriers", "barcode"),
    threshold="1",
)

VANS_DRIVEN = Tally(
    "vans_driven",
    ("username",),
    lambda network: count_by_key(network.vans, "vans_driven", "driven_by"),
    holder=("id", "tag"),
)
VANS_DRIVEN_HERE = Tally(
    "vans_driven_here",
    ("username", "id"),
    lambda network: count_by_key(network.vans, "vans_driven_here", "driven_by", "id"),
    holder=("id", "tag"),
)

# The facts below are only changed by a van's own requests, so they need no postings:
# gridhaul.changes.van_state tracks them across each van's requests.
VAN = Record(
    "van",
    ("id", "tag"),
    lambda network: network.vans.selectExpr(
        "id",
        "tag",
        "struct(fuel, capacity, sales, driven_by, located_at) as van",
        "located_at as origin_label",
    ),
)
PAYLOAD = Record(
    "payload",
    ("id", "tag"),
    lambda network: network.contain.groupBy("id", "tag").agg(
        F.expr("struct(sum(quantity) as packages, count(*) as lines) as payload")
    ),
)
LINE = Record(
    "line",
    ("id", "tag", "barcode"),
    lambda network: network.contain.selectExpr(
        "id", "tag", "barcode", "struct(quantity, price) as line"
    ),
)

# The van's location in the snapshot. Like a home base, it may only be added by a later request.
ORIGIN = SITE.under("origin", "origin_label")

HAS_VAN_KEY = "id is not null and tag is not null"

RequestFamily = tuple[DataFrame, Sequence[Fact]]


def with_snapshot_values(
    families: Sequence[RequestFamily], network: Network
) -> DataFrame:
    """Union the request families, enriching each with the snapshot values of the facts it reads."""
    facts = _required_facts(families)
    return _with_tallies(
        _join_fact_tables(families, _build_snapshot_tables(network, facts)),
        facts,
        network,
    )


def with_snapshot_values_by_van(
    families: Sequence[RequestFamily],
    network: Network,
    vans: DataFrame,
    num_partitions: int,
) -> DataFrame:
    """Like :func:`with_snapshot_values`, for ``vans`` where each van's requests fit in a single task.

    A single shuffle by van key deduplicates the requests and adds the van, service and payload line
    facts. It also colocates all of a van's requests in one partition. Requests with an incomplete
    van key match no van and are distributed by ``seq`` instead.
    """
    facts = _required_facts(families)
    tables = _build_snapshot_tables(network, facts)
    for key in (SERVICE.key, VAN.key):
        if key in tables:
            vans = skew_join(vans, tables.pop(key), key)
    payload_lines = [tables.pop(LINE.key)] if LINE.key in tables else []
    requests = _join_fact_tables(families, tables).withColumns(
        {
            "given": F.expr(f"if({HAS_VAN_KEY}, null, struct(id, tag))"),
            "id": F.expr(f"if({HAS_VAN_KEY}, id, null)"),
            "tag": F.expr(f"if({HAS_VAN_KEY}, tag, seq)"),
        }
    )
    df = (
        union_all([requests, *payload_lines])
        .repartition(num_partitions, *VAN_KEY)
        .distinct()
    )
    if payload_lines:
        # Use a window because a join would trigger another shuffle on the full payload line key.
        line = F.expr(f"first(line, true) over (partition by {', '.join(LINE_KEY)})")
        df = df.withColumn("line", line).where("op is not null")
    df = df.join(vans.repartition(num_partitions, *VAN_KEY), VAN_KEY, "left")
    df = df.withColumns(
        {name: F.expr(f"if(given is null, {name}, given.{name})") for name in VAN_KEY}
    )
    return _with_tallies(df.drop("given"), facts, network)


def _required_facts(families: Sequence[RequestFamily]) -> list[Fact]:
    return list(dict.fromkeys(fact for _, facts in families for fact in facts))


def _join_fact_tables(
    families: Sequence[RequestFamily], tables: Mapping[tuple[str, ...], DataFrame]
) -> DataFrame:
    """Join once per join key, covering all facts and request families that use it.

    Keys used by the fewest families are joined first, to avoid shuffling the other families' rows.
    """
    groups = [(df, {fact.key for fact in facts}) for df, facts in families]
    for key in sorted(tables, key=lambda key: sum(key in keys for _, keys in groups)):
        matching_dfs, key_sets = zip(*(group for group in groups if key in group[1]))
        groups = [group for group in groups if key not in group[1]]
        groups.append(
            (
                skew_join(union_all(matching_dfs), tables[key], key),
                set().union(*key_sets),
            )
        )
    return union_all(df for df, _ in groups)


def _with_tallies(df: DataFrame, facts: Sequence[Fact], network: Network) -> DataFrame:
    tallies = {
        fact.name: (
            F.expr(f"coalesce({fact.name}, 0L)")
            if fact.key
            else fact.opening(network).scalar()
        )
        for fact in facts
        if isinstance(fact, Tally)
    }
    return df.withColumns(tallies)


def _build_snapshot_tables(
    network: Network, facts: Sequence[Fact]
) -> dict[tuple[str, ...], DataFrame]:
    """Build one lookup table per request join key.

    A fact whose key comes from another fact is joined into that fact's table.
    """
    tables = {}
    for key in dict.fromkeys(fact.key for fact in facts if fact.key):
        snapshot_dfs = [fact.opening(network) for fact in facts if fact.key == key]
        table = union_all(df.toDF(*key, *df.columns[len(key) :]) for df in snapshot_dfs)
        if len(snapshot_dfs) > 1:
            table = table.groupBy(*key).agg(
                *(
                    F.expr(f"first({name}, true) as {name}")
                    for name in table.columns[len(key) :]
                )
            )
        parent_key = next(
            (
                other_key
                for other_key in tables
                if set(key) <= set(tables[other_key].columns[len(other_key) :])
            ),
            None,
        )
        tables[parent_key or key] = (
            skew_join(tables[parent_key], table, key) if parent_key else table
        )
    return tables
