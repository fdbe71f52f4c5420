"""Track each van's position, fuel and payload across its requests with a stateful scan.

A window function cannot express this, because whether a request changes the van depends on the state
left by earlier requests: with a capacity of 10 and loads of 6, 7 and 3, only the first and last succeed.
Spark partitions and sorts the requests by van, and each task streams through its partition
holding one van in memory at a time. A skewed van with too many requests for one task is scanned
in chunks, and only its own state is carried between them.

:meth:`Van.step` must accept a request exactly when none of the ``STATE_REFUSALS`` in
:mod:`gridhaul.changes.operations` applies, so keep the two in sync.
"""

import json
import math
from collections import namedtuple
from collections.abc import Iterator, Sequence
from itertools import batched, groupby, repeat
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from gridhaul.changes.operations import Operation, case_by_operation
from gridhaul.operators.joins import union_all
from gridhaul.operators.timeline import (
    with_row_number,
    scan_partitions,
    get_field_values,
)
from gridhaul.runtime import as_table, checkpoint, rows_per_task

# Rejection reasons that depend on the van's state. All others are known before the scan.
STATE_REFUSALS = {
    "no_van",
    "van_exists",
    "has_payload",
    "not_at_base",
    "over_capacity",
    "already_there",
    "no_route",
    "low_fuel",
    "not_colocated",
    "low_stock",
}

# Paths of the request fields read by the scan. A batch has only the columns that its operations use.
_INPUT_FIELDS = (
    *("unit", "id", "tag", "op", "cleared", "username", "barcode", "label"),
    *("quantity", "price", "fuel", "capacity", "sales", "leg", "leg_home"),
    *("van.fuel", "van.capacity", "van.sales", "van.driven_by", "van.located_at"),
    *("payload.packages", "payload.lines", "line.quantity", "line.price"),
    *("service.home_base", "business.location", "site.x", "site.y"),
)
Request = namedtuple(
    "Request",
    [path.replace(".", "_") for path in _INPUT_FIELDS],
    defaults=[None] * len(_INPUT_FIELDS),
)

# Output type of the scan: the van's state before each request.
_NUMBER, _TEXT = pa.int64(), pa.string()
_STATE_TYPE = pa.struct(
    {
        "van": pa.struct(
            {
                "fuel": _NUMBER,
                "capacity": _NUMBER,
                "sales": _NUMBER,
                "driven_by": _TEXT,
                "located_at": _TEXT,
            }
        ),
        "payload": pa.struct({"packages": _NUMBER, "lines": _NUMBER}),
        "line": pa.struct({"quantity": _NUMBER, "price": _NUMBER}),
        "leg": _NUMBER,
    }
)
# Output schema of a chunk scan: the state before each request, then the final state of the unit's vans as JSON.
_CHUNK_SCHEMA = pa.schema(
    {"unit": _NUMBER, "turn": _NUMBER, "found": _STATE_TYPE, "fleet": _TEXT}
)


def cleared(operations: Sequence[Operation]) -> str:
    """Return SQL for the ``cleared`` column: whether a request passes every check that is independent of van state."""
    predicate = case_by_operation(
        {
            operation.name: operation.passes(ignoring=STATE_REFUSALS)
            for operation in operations
        }
    )
    return f"{predicate} as cleared"


def input_exprs(requests: DataFrame) -> list[str]:
    """Return SQL select expressions for the ``Request`` fields present in ``requests``."""
    columns = requests.columns
    return [
        f"{path} as {name}"
        for path, name in zip(_INPUT_FIELDS, Request._fields)
        if path.split(".")[0] in columns
    ]


def with_van_state(requests: DataFrame, skewed_units: DataFrame | None) -> DataFrame:
    """Replace the snapshot's ``van``, ``payload``, ``line`` and ``leg`` with their values just before each request.

    The requests must have the :func:`cleared` column. Unless there are skewed units, they must also
    be partitioned by ``unit``.
    """
    state_columns = [name for name in _STATE_TYPE.names if name in requests.columns]
    scanned_dfs = []
    if skewed_units:
        requests = checkpoint(requests)
        scanned_dfs.append(
            _scan_in_chunks(requests.join(skewed_units, "unit", "left_semi"))
        )
        requests = requests.join(skewed_units, "unit", "left_anti").repartition("unit")
    prior_state = scan_partitions(
        _scan, input_exprs(requests), from_arrow_type(_STATE_TYPE)
    )
    scanned_dfs.append(
        requests.sortWithinPartitions("unit", "turn").withColumn("found", prior_state)
    )
    return union_all(scanned_dfs).selectExpr(
        f"* except (found, {', '.join(state_columns)})",
        *(f"found.{name}" for name in state_columns),
    )


def _scan_in_chunks(requests: DataFrame) -> DataFrame:
    input_df = requests.selectExpr(
        "unit", "turn", f"struct({', '.join(input_exprs(requests))}) as request"
    )
    input_df = as_table(
        with_row_number(input_df, ["unit"], ["turn"], "place").selectExpr(
            "*", "string(null) as fleet"
        )
    )
    chunk_size = rows_per_task(requests.sparkSession)
    scanned_dfs = []
    for start in range(
        1, input_df.selectExpr("nvl(max(place), 1)").first()[0] + 1, chunk_size
    ):
        previous_state = [
            df.where("fleet is not null").select("unit", "fleet")
            for df in scanned_dfs[-1:]
        ]
        chunk = union_all(
            [
                input_df.where(f"place >= {start} and place < {start + chunk_size}"),
                *previous_state,
            ]
        )
        chunk = chunk.repartition("unit").sortWithinPartitions("unit", "turn")
        scanned_dfs.append(
            as_table(chunk.mapInArrow(_scan_chunk, from_arrow_schema(_CHUNK_SCHEMA)))
        )
    return requests.join(union_all(scanned_dfs).select("turn", "found"), "turn")


class Van:
    """Mutable van state, initialized from its first request. The van does not exist while ``located_at`` is ``None``."""

    def __init__(self, request: Request):
        self.fuel = request.van_fuel
        self.capacity = request.van_capacity
        self.sales = request.van_sales
        self.driven_by = request.van_driven_by
        self.located_at = request.van_located_at
        self.packages = request.payload_packages or 0
        self.line_count = request.payload_lines or 0
        self.point = None
        self.lines = {}

    def step(self, request: Request) -> tuple[tuple, bool]:
        """Apply the request if it is valid. Return the prior state and whether the request was accepted."""
        exists = self.located_at is not None
        van = (
            (self.fuel, self.capacity, self.sales, self.driven_by, self.located_at)
            if exists
            else None
        )
        line = (
            None
            if request.line_quantity is None
            else (request.line_quantity, request.line_price)
        )
        if request.barcode is not None:
            line = self.lines.setdefault(request.barcode, line)
        leg = self._leg(request) if exists and request.site_x is not None else None
        prior_state = van, (self.packages, self.line_count), line and tuple(line), leg
        return prior_state, request.cleared and exists != (
            request.op == "add_van"
        ) and self._advance(request, line, leg)

    def _leg(self, request: Request) -> int | None:
        if self.located_at == request.service_home_base:
            return request.leg_home
        if self.point is None:
            return request.leg
        dx = self.point[0] - request.site_x
        dy = self.point[1] - request.site_y
        return 1 + math.floor(math.sqrt(dx * dx + dy * dy))

    def _advance(self, request: Request, line: tuple | None, leg: int | None) -> bool:
        at_base = self.located_at == request.service_home_base
        stock, price = line or (0, request.price)
        match request.op:
            case "purchase_product" if (
                self.located_at == request.business_location
                and request.quantity <= stock
            ):
                remaining = stock - request.quantity
                self.lines[request.barcode] = (remaining, price) if remaining else None
                self.line_count -= remaining == 0
                self.packages -= request.quantity
                self.sales += request.quantity * price
            case "load_van" if (
                at_base and self.packages + request.quantity <= self.capacity
            ):
                self.lines[request.barcode] = (stock + request.quantity, price)
                self.line_count += line is None
                self.packages += request.quantity
            case "drive_van" if self.located_at != request.label and self._can_return(
                leg, request.leg_home
            ):
                self.fuel -= leg
                self.located_at = request.label
                self.point = (float(request.site_x), float(request.site_y))
            case "refuel_van" if at_base:
                self.fuel += request.fuel
            case "takeover_van":
                self.driven_by = request.username
            case "add_van":
                self.fuel, self.capacity, self.sales = (
                    request.fuel,
                    request.capacity,
                    request.sales,
                )
                self.driven_by, self.located_at = (
                    request.username,
                    request.service_home_base,
                )
            case "remove_van" if self.line_count == 0:
                self.located_at = None
            case _:
                return False
        return True

    def _can_return(self, leg: int | None, leg_home: int | None) -> bool:
        return leg is not None and leg_home is not None and leg + leg_home <= self.fuel


class Fleet:
    """State of the vans seen so far. A unit is a hash of the van's key, so a collision can put two vans in one unit."""

    def __init__(self, state_json: str | None = None):
        self._vans = {}
        for service_id, tag, state in json.loads(state_json) if state_json else ():
            vars(self.van_of(Request(id=service_id, tag=tag))).update(state)

    def van_of(self, request: Request) -> Van:
        if (key := (request.id, request.tag)) not in self._vans:
            self._vans[key] = Van(request)
        return self._vans[key]

    def saved(self) -> str:
        return json.dumps([(*key, vars(van)) for key, van in self._vans.items()])


def _iter_requests(batch: pa.StructArray) -> Iterator[Request]:
    field_names = batch.type.names
    columns = (
        get_field_values(batch, name) if name in field_names else repeat(None)
        for name in Request._fields
    )
    return map(Request._make, zip(*columns))


def _scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    unit, fleet = None, Fleet()
    for batch in batches:
        prior_states = []
        for request in _iter_requests(batch):
            if request.unit != unit:
                unit, fleet = request.unit, Fleet()
            prior_states.append(fleet.van_of(request).step(request)[0])
        yield pa.array(prior_states, _STATE_TYPE)


def _scan_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_results() -> Iterator[tuple]:
        rows = (
            row
            for batch in batches
            for row in zip(
                *batch.select(["unit", "turn", "fleet"]).to_pydict().values(),
                _iter_requests(batch["request"]),
            )
        )
        for unit, unit_rows in groupby(rows, itemgetter(0)):
            fleet = Fleet()
            for _, turn, state_json, request in unit_rows:
                if state_json:
                    fleet = Fleet(state_json)
                else:
                    yield unit, turn, fleet.van_of(request).step(request)[0], None
            yield unit, None, None, fleet.saved()

    for rows in batched(iter_results(), 10_000):
        yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_CHUNK_SCHEMA)))
