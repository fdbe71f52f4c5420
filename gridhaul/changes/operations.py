"""Business rules for the 21 operations: their arguments and rejection conditions."""

from collections.abc import Container, Iterable, Mapping
from dataclasses import dataclass, field

from gridhaul.changes import facts as f
from gridhaul.changes.facts import more, reject_if_missing, some
from gridhaul.functions.geometry import leg_fuel
from gridhaul.schema import REQUESTS_SCHEMA, SNAPSHOT_SCHEMAS


@dataclass(frozen=True, eq=False)
class Operation:
    """The definition of a request type.

    Attributes:
        name: The value of ``op`` in the request log.
        family: A group of operations that read mostly the same facts and share their lookups.
        arguments: The request columns it uses, in order.
        consults: The facts that its SQL references.
        refusals: Rejection codes mapped to conditions; the first match is the outcome. A condition is SQL
            or, if it depends on state that other requests can change, a list of guards combined with OR.
        posts: The changes that an accepted request makes to facts that other requests read.
        writes: The tables that an accepted request modifies.
        optional: The nullable arguments.
        derives: Derived columns computed from the facts.
        limits: Maximum string lengths that override those of the request schema.
    """

    name: str
    family: str
    arguments: tuple[str, ...]
    consults: tuple[f.Fact, ...]
    refusals: Mapping[str, str | list[f.Guard]]
    posts: tuple[f.Posting, ...]
    writes: tuple[str, ...]
    optional: tuple[str, ...] = ()
    derives: Mapping[str, str] = field(default_factory=dict)
    limits: Mapping[str, int] = field(default_factory=dict)

    @property
    def on_van(self) -> bool:
        return f.VAN in self.consults

    @property
    def guards(self) -> dict[str, list[f.Guard]]:
        """The rejection conditions that are defined as guards."""
        return {
            code: guards
            for code, guards in self.refusals.items()
            if isinstance(guards, list)
        }

    @property
    def guarded(self) -> set[f.Fact]:
        """The facts referenced by this operation's guards."""
        return {
            fact
            for guards in self.guards.values()
            for guard in guards
            for fact in (guard.more, guard.less)
            if fact
        }

    @property
    def conditions(self) -> dict[str, str]:
        """All rejection conditions as SQL, in order of precedence."""
        return {
            **self.refusals,
            **{
                code: " or ".join(guard.sql for guard in guards)
                for code, guards in self.guards.items()
            },
        }

    def passes(self, ignoring: Container[str]) -> str:
        """Return a SQL predicate for a valid request that matches no rejection condition outside ``ignoring``."""
        checks = (
            f"({condition}) is not true"
            for code, condition in self.conditions.items()
            if code not in ignoring
        )
        return " and ".join(["valid", *checks])

    def limit(self, argument: str) -> int | None:
        """Return the maximum valid length of a string argument."""
        return self.limits.get(argument, REQUESTS_SCHEMA.limits.get(argument))


_PERSON_ARGUMENTS = ("username", "first_name", "last_name", "address", "birthdate")
_NOBODY = "username is null"
_SOMEBODY = "username is not null"
_DRIVES_ELSEWHERE = more(f.VANS_DRIVEN, than=f.VANS_DRIVEN_HERE)
_NOT_AT_BASE = "service is null or van.located_at <> service.home_base"
_ASSIGN_DRIVER_POSTINGS = (f.VANS_DRIVEN.add(1), f.VANS_DRIVEN_HERE.add(1))
_UNASSIGN_DRIVER_POSTINGS = (
    f.VANS_DRIVEN.add(-1, key=("van.driven_by",)),
    f.VANS_DRIVEN_HERE.add(-1, key=("van.driven_by", "id")),
)
_SITE_COORDS = ("site.x", "site.y")
_BASE_COORDS = (
    "coalesce(service.x, stored_base.x)",
    "coalesce(service.y, stored_base.y)",
)

_OPERATION_DEFINITIONS = (
    Operation(
        "add_owner",
        family="people",
        arguments=_PERSON_ARGUMENTS,
        consults=(f.PERSON, f.EMPLOYEE),
        refusals={
            "username_taken": some(f.PERSON),
            "already_employee": some(f.EMPLOYEE),
        },
        posts=(f.PERSON.put(is_owner="true"),),
        writes=("users",),
    ),
    Operation(
        "add_employee",
        family="people",
        arguments=(*_PERSON_ARGUMENTS, "tax_id", "hired", "experience", "salary"),
        consults=(f.PERSON, f.EMPLOYEE, f.TAXPAYER),
        refusals={
            "username_taken": some(f.PERSON) + some(f.EMPLOYEE),
            "tax_id_taken": some(f.TAXPAYER),
        },
        posts=(f.PERSON.put(is_owner="false"), f.EMPLOYEE.put(), f.TAXPAYER.put()),
        writes=("users", "employees"),
    ),
    Operation(
        "add_driver_role",
        family="people",
        arguments=("username", "license_id", "license_type", "experience"),
        consults=(f.EMPLOYEE, f.WORKER, f.DRIVER, f.LICENSEES),
        refusals={
            "not_employee": reject_if_missing(f.EMPLOYEE),
            "is_worker": some(f.WORKER),
            "already_driver": some(f.DRIVER),
            "license_taken": some(f.LICENSEES),
        },
        posts=(
            f.DRIVER.put(license_id="license_id"),
            f.LICENSEES.add(1),
            f.ALL_DRIVERS.add(1),
        ),
        writes=("drivers",),
    ),
    Operation(
        "add_worker_role",
        family="people",
        arguments=("username",),
        consults=(f.EMPLOYEE, f.DRIVER, f.WORKER),
        refusals={
            "not_employee": reject_if_missing(f.EMPLOYEE),
            "is_driver": some(f.DRIVER),
            "already_worker": some(f.WORKER),
        },
        posts=(f.WORKER.put(), f.ALL_WORKERS.add(1)),
        writes=("workers",),
    ),
    Operation(
        "remove_driver_role",
        family="people",
        arguments=("username",),
        consults=(f.DRIVER, f.VANS_DRIVEN),
        refusals={
            "not_driver": reject_if_missing(f.DRIVER),
            "controls_van": some(f.VANS_DRIVEN),
        },
        posts=(
            f.DRIVER.clear(),
            f.LICENSEES.add(-1, key=("driver.license_id",)),
            f.ALL_DRIVERS.add(-1),
        ),
        writes=("drivers",),
    ),
    Operation(
        "add_location",
        family="market",
        arguments=("label", "x_coord", "y_coord", "space"),
        optional=("space",),
        consults=(f.SITE, f.PLOT),
        refusals={"label_taken": some(f.SITE), "coords_taken": some(f.PLOT)},
        posts=(f.SITE.put(x="x_coord", y="y_coord", space="space"), f.PLOT.put()),
        writes=("locations",),
    ),
    Operation(
        "add_business",
        family="market",
        arguments=("long_name", "rating", "spent", "label"),
        consults=(f.BUSINESS, f.SITE),
        refusals={
            "name_taken": some(f.BUSINESS),
            "no_location": reject_if_missing(f.SITE),
            "bad_rating": "rating not between 1 and 5",
        },
        posts=(f.BUSINESS.put(location="label"),),
        writes=("businesses",),
    ),
    Operation(
        "start_funding",
        family="market",
        arguments=("username", "invested", "long_name", "invested_date"),
        consults=(f.PERSON, f.BUSINESS, f.FUNDING),
        refusals={
            "not_owner": "person.is_owner is not true",
            "no_business": reject_if_missing(f.BUSINESS),
            "already_funding": some(f.FUNDING),
        },
        posts=(f.FUNDING.put(),),
        writes=("fund",),
    ),
    Operation(
        "add_service",
        family="staffing",
        arguments=("id", "long_name", "label", "username"),
        optional=("username",),
        limits=SNAPSHOT_SCHEMAS["delivery_services"].limits,
        consults=(f.SERVICE, f.SITE, f.WORKER, f.ALL_WORKERS, f.MANAGED),
        refusals={
            "service_exists": some(f.SERVICE),
            "no_location": reject_if_missing(f.SITE),
            "not_worker": reject_if_missing(f.ALL_WORKERS, _NOBODY)
            + reject_if_missing(f.WORKER, _SOMEBODY),
            "already_manager": some(f.MANAGED),
        },
        posts=(
            f.SERVICE.put(home_base="label", x="site.x", y="site.y"),
            f.MANAGER.put(username="username"),
            f.MANAGED.add(1),
        ),
        writes=("delivery_services",),
    ),
    Operation(
        "hire_employee",
        family="staffing",
        arguments=("username", "id"),
        consults=(f.WORKER, f.SERVICE, f.JOB, f.MANAGER, f.MANAGED),
        refusals={
            "not_worker": reject_if_missing(f.WORKER),
            "no_service": reject_if_missing(f.SERVICE),
            "already_hired": some(f.JOB),
            "manages_elsewhere": more(f.MANAGED, than=f.MANAGER),
        },
        posts=(f.JOB.put(despite="already_hired"), f.EMPLOYERS.add(1), f.STAFF.add(1)),
        writes=("workers",),
    ),
    Operation(
        "fire_employee",
        family="staffing",
        arguments=("username", "id"),
        consults=(f.JOB, f.MANAGER),
        refusals={"not_hired": reject_if_missing(f.JOB), "is_manager": some(f.MANAGER)},
        posts=(f.JOB.clear(despite="not_hired"), f.EMPLOYERS.add(-1), f.STAFF.add(-1)),
        writes=("workers",),
    ),
    Operation(
        "manage_service",
        family="staffing",
        arguments=("username", "id"),
        optional=("username",),
        consults=(f.JOB, f.STAFF, f.EMPLOYERS, f.MANAGER),
        refusals={
            "not_hired": reject_if_missing(f.STAFF, _NOBODY)
            + reject_if_missing(f.JOB, _SOMEBODY),
            "works_elsewhere": some(f.EMPLOYERS, at_least="2"),
        },
        posts=(
            f.MANAGER.put(username="username", when="manager is not null"),
            f.MANAGED.add(1, when="manager is not null"),
            f.MANAGED.add(-1, key=("manager.username",)),
        ),
        writes=("delivery_services",),
    ),
    Operation(
        "add_product",
        family="catalog",
        arguments=("barcode", "iname", "weight"),
        consults=(f.PRODUCT,),
        refusals={"barcode_taken": some(f.PRODUCT)},
        posts=(f.PRODUCT.put(despite="barcode_taken"),),
        writes=("products",),
    ),
    Operation(
        "remove_product",
        family="catalog",
        arguments=("barcode",),
        consults=(f.PRODUCT, f.CARRIERS),
        refusals={
            "no_product": reject_if_missing(f.PRODUCT),
            "still_carried": some(f.CARRIERS),
        },
        posts=(f.PRODUCT.clear(despite="no_product"),),
        writes=("products",),
    ),
    Operation(
        "add_van",
        family="fleet",
        arguments=("id", "tag", "fuel", "capacity", "sales", "username"),
        optional=("username",),
        consults=(f.VAN, f.SERVICE, f.DRIVER, f.VANS_DRIVEN, f.VANS_DRIVEN_HERE),
        refusals={
            "van_exists": "van is not null",
            "no_service": reject_if_missing(f.SERVICE),
            "null_driver": "username is null",
            "not_driver": reject_if_missing(f.DRIVER),
            "drives_elsewhere": _DRIVES_ELSEWHERE,
        },
        posts=(*_ASSIGN_DRIVER_POSTINGS, f.PARKED.add(1, key=("service.home_base",))),
        writes=("vans",),
    ),
    Operation(
        "takeover_van",
        family="fleet",
        arguments=("username", "id", "tag"),
        optional=("username",),
        consults=(f.VAN, f.DRIVER, f.ALL_DRIVERS, f.VANS_DRIVEN, f.VANS_DRIVEN_HERE),
        refusals={
            "not_driver": reject_if_missing(f.ALL_DRIVERS, _NOBODY)
            + reject_if_missing(f.DRIVER, _SOMEBODY),
            "no_van": "van is null",
            "drives_elsewhere": _DRIVES_ELSEWHERE,
        },
        posts=(*_UNASSIGN_DRIVER_POSTINGS, *_ASSIGN_DRIVER_POSTINGS),
        writes=("vans",),
    ),
    Operation(
        "remove_van",
        family="fleet",
        arguments=("id", "tag"),
        consults=(f.VAN, f.PAYLOAD),
        refusals={"no_van": "van is null", "has_payload": "payload.lines > 0"},
        posts=(*_UNASSIGN_DRIVER_POSTINGS, f.PARKED.add(-1, key=("van.located_at",))),
        writes=("vans",),
    ),
    Operation(
        "load_van",
        family="depot",
        arguments=("id", "tag", "barcode", "quantity", "price"),
        consults=(f.VAN, f.PAYLOAD, f.LINE, f.PRODUCT, f.SERVICE),
        refusals={
            "no_van": "van is null",
            "no_product": reject_if_missing(f.PRODUCT),
            "bad_quantity": "quantity <= 0",
            "not_at_base": _NOT_AT_BASE,
            "over_capacity": "quantity > van.capacity - coalesce(payload.packages, 0)",
        },
        posts=(f.CARRIERS.add(1, when="line is null"),),
        writes=("contain",),
    ),
    Operation(
        "refuel_van",
        family="depot",
        arguments=("id", "tag", "fuel"),
        consults=(f.VAN, f.SERVICE),
        refusals={
            "no_van": "van is null",
            "bad_quantity": "fuel <= 0",
            "not_at_base": _NOT_AT_BASE,
        },
        posts=(),
        writes=("vans",),
    ),
    Operation(
        "drive_van",
        family="road",
        arguments=("id", "tag", "label"),
        consults=(f.VAN, f.ORIGIN, f.SERVICE, f.STORED_BASE, f.SITE, f.PARKED),
        derives={
            "leg": leg_fuel(
                "origin_label", ("origin.x", "origin.y"), "label", _SITE_COORDS
            ),
            "leg_home": leg_fuel(
                "label", _SITE_COORDS, "service.home_base", _BASE_COORDS
            ),
        },
        refusals={
            "no_location": reject_if_missing(f.SITE),
            "no_van": "van is null",
            "already_there": "van.located_at = label",
            "no_route": "leg is null or leg_home is null",
            "low_fuel": "van.fuel < leg + leg_home",
            "no_space": some(f.PARKED, at_least="site.space"),
        },
        posts=(f.PARKED.add(1), f.PARKED.add(-1, key=("van.located_at",))),
        writes=("vans", "drivers"),
    ),
    Operation(
        "purchase_product",
        family="sales",
        arguments=("long_name", "id", "tag", "barcode", "quantity"),
        consults=(f.VAN, f.LINE, f.BUSINESS),
        refusals={
            "no_business": reject_if_missing(f.BUSINESS),
            "no_van": "van is null",
            "bad_quantity": "quantity <= 0",
            "not_colocated": "business.location <> van.located_at",
            "low_stock": "line is null or line.quantity < quantity",
        },
        posts=(f.CARRIERS.add(-1, when="line.quantity = quantity"),),
        writes=("contain", "vans", "businesses"),
    ),
)

OPERATIONS = {operation.name: operation for operation in _OPERATION_DEFINITIONS}

# Routine van operations, in the order they occur on a delivery route.
DELIVERY_OPS = ("load_van", "refuel_van", "drive_van", "purchase_product")


def get_operations(names: Iterable[str] | None) -> list[Operation]:
    """Return the operations with the given names, or all operations if ``names`` is ``None``."""
    names = set(OPERATIONS if names is None else names)
    if not names or not names <= OPERATIONS.keys():
        raise ValueError(
            f"expected some of {', '.join(OPERATIONS)}; got {sorted(names)}"
        )
    return [
        operation for operation in _OPERATION_DEFINITIONS if operation.name in names
    ]


def get_argument_columns(operations: Iterable[Operation]) -> list[str]:
    """Return the request columns that these operations use."""
    return list(
        dict.fromkeys(name for operation in operations for name in operation.arguments)
    )


def get_written_tables(operations: Iterable[Operation]) -> list[str]:
    """Return the names of the tables that these operations modify."""
    written_tables = {name for operation in operations for name in operation.writes}
    return [name for name in SNAPSHOT_SCHEMAS if name in written_tables]


def is_one_of(operations: Iterable[Operation]) -> str:
    """Return a SQL predicate that matches requests for any of these operations."""
    return f"op in ({', '.join(repr(operation.name) for operation in operations)})"


def derived_columns(operations: Iterable[Operation]) -> list[str]:
    """Return SQL for the derived columns that the rejection conditions reference."""
    return [
        f"{expr} as {name}"
        for operation in operations
        for name, expr in operation.derives.items()
    ]


def outcome(operations: Iterable[Operation]) -> str:
    """Return SQL that computes ``outcome`` from a request's ``valid`` flag, arguments, facts and derived columns."""
    outcome_exprs = {
        operation.name: first_matching_case(operation.conditions, "'accepted'")
        for operation in operations
    }
    return f"if(valid, {case_by_operation(outcome_exprs)}, 'invalid_input') as outcome"


def case_by_operation(exprs_by_op: Mapping[str, str], otherwise: str = "null") -> str:
    """Return a SQL CASE expression that branches on a request's operation name."""
    branches = " ".join(
        f"when '{name}' then {expr}" for name, expr in exprs_by_op.items()
    )
    return f"case op {branches} else {otherwise} end" if exprs_by_op else otherwise


def first_matching_case(conditions: Mapping[str, str], otherwise: str = "null") -> str:
    """Return a SQL CASE expression that evaluates to the name of the first true condition."""
    branches = " ".join(
        f"when {condition} then '{name}'" for name, condition in conditions.items()
    )
    return f"case {branches} else {otherwise} end" if conditions else otherwise
