"""Generate random networks with many edge-case rows, where nearly every request conflicts with another.

All names, addresses, tax IDs and licenses are synthetic.
"""

import random
from collections import Counter
from datetime import date, timedelta

from tests.exports import MONDAY, as_dicts, make_requests
from tests.sequential import ARGUMENTS, ReferenceModel

BUSY_OP_WEIGHTS = {
    "purchase_product": 6,
    "drive_van": 7,
    "load_van": 4,
    "takeover_van": 2,
}
OVERLONG_TEXT = "é" * 41


def generate_network(seed, num_towns=12, num_requests=2400):
    """Generate an export's tables. Each town has a small key space, about two thirds of which is in its snapshot."""
    rng = random.Random(seed)
    towns = [_Town(rng, number) for number in range(num_towns)]
    tables = {}
    for town in towns:
        for name, rows in town.snapshot().items():
            tables.setdefault(name, []).extend(as_dicts(name, rows))

    requests = make_requests(
        *_generate_diverse_calls(rng, towns, ReferenceModel(tables), num_requests)
    )
    for request in requests:
        request["issued_at"] = MONDAY + timedelta(
            days=20 * request["seq"] / num_requests, minutes=rng.randint(-90, 90)
        )
        request["received_at"] = request["issued_at"] + timedelta(
            minutes=rng.choice([-1, 0, 0, 0, 15, 16, 600, 9000])
        )
        request["seq"] = 7 * request["seq"] - 100
    requests += rng.choices(requests, k=num_requests // 20)
    rng.shuffle(requests)
    return tables | {"requests": requests}


def _generate_diverse_calls(rng, towns, model, count):
    """Yield calls, each time picking the random candidate with the rarest outcome so far, to cover every rule."""
    outcome_counts = Counter()

    def evaluate_call(call):
        return call[0], model.call(make_requests(call)[0])["outcome"]

    for op in rng.choices(
        list(ARGUMENTS), [BUSY_OP_WEIGHTS.get(op, 1) for op in ARGUMENTS], k=count
    ):
        if rng.random() < 0.01:
            yield (rng.choice([op.upper(), f" {op}", ""]),)
            continue
        model.read_only = True
        call = min(
            (rng.choice(towns).call(op) for _ in range(25)),
            key=lambda c: outcome_counts[evaluate_call(c)],
        )
        model.read_only = False
        op, outcome = evaluate_call(call)
        outcome_counts[op, outcome] += 1 if outcome == "accepted" else 5
        yield call


class _Town:
    def __init__(self, rng, number):
        self.rng = rng

        def make_keys(*prefixes):
            return [f"{prefix}_{number}" for prefix in prefixes] + (
                [""] if number == 0 else []
            )

        numeric_values = [-2, 0, 1, 2, 3, 5]
        self.values = {
            "username": make_keys(
                "ann", "Ann", "ánn", "bo", "cy", "di", "ed", "flo", "o'gu|s "
            ),
            "id": make_keys("s", "s1", "it's"),
            "tag": [1, 2, 10],
            "barcode": make_keys("7", "07", "crate"),
            "label": make_keys("yard", "Yard", "dock", "mill"),
            "long_name": make_keys("Café", "cafe", "Deli", "店"),
            "tax_id": make_keys(*"TUVWXYZ"),
            "license_id": make_keys(*"KLMN"),
            "license_type": ["goods", ""],
            "first_name": ["Kim", "𝓀" * 100],
            "last_name": ["Roe", 'the "Van"'],
            "address": ["1 Quay\nUpstairs", ""],
            "iname": ["salt", "Salt", "oil"],
            "x_coord": [40 * number - 100 + offset for offset in (0, 3, 7)],
            "y_coord": [-4, 0, 5],
            "space": [None, None, -1, 0, 1, 2, 2, 3, 4],
            "quantity": [-1, 0, 1, 1, 2, 2, 3, 4],
            "price": [-5, 0, 3, 8, 3_000_000_000],
            "fuel": [-1, 0, 6, 12, 40, 90],
            "capacity": [-1, 4, 8, 20],
            "rating": [0, 1, 3, 5, 6],
            **dict.fromkeys(
                ["experience", "salary", "weight", "sales", "spent", "invested"],
                numeric_values,
            ),
            **dict.fromkeys(
                ["birthdate", "hired", "invested_date"],
                [date(1999, 12, 31), date(2026, 3, 8)],
            ),
        }

    def any(self, column, nulls=0.0):
        return (
            None if self.rng.random() < nulls else self.rng.choice(self.values[column])
        )

    def some(self, column, fraction=0.7):
        return [value for value in self.values[column] if self.rng.random() < fraction]

    def maybe(self, *columns):
        return [self.any(column, nulls=0.2) for column in columns]

    def list_of(self, column):
        size = self.rng.choice([None, 0, 1, 1, 1, 2, 3])
        return (
            None if size is None else [self.any(column, nulls=0.1) for _ in range(size)]
        )

    def snapshot(self):
        rng, pick = self.rng, self.any
        vans = [
            (service, tag)
            for service in self.values["id"]
            for tag in self.values["tag"]
        ]
        return {
            "users": [
                (
                    name,
                    *self.maybe("first_name", "last_name", "address", "birthdate"),
                    rng.random() < 0.4,
                )
                for name in self.some("username", 0.55)
            ],
            "employees": [
                (name, *self.maybe("tax_id", "hired", "experience", "salary"))
                for name in self.some("username", 0.55)
            ],
            "drivers": [
                (name, *self.maybe("license_id", "license_type", "experience"))
                for name in self.some("username", 0.4)
            ],
            "workers": [
                (
                    name,
                    self.list_of("id"),
                    self.list_of("username"),
                    self.list_of("iname"),
                )
                for name in self.some("username", 0.4)
            ],
            "locations": [
                (label, pick("x_coord"), pick("y_coord"), pick("space"))
                for label in self.some("label")
            ],
            "businesses": [
                (name, pick("rating", 0.2), pick("spent"), pick("label"))
                for name in self.some("long_name")
            ],
            "delivery_services": [
                (service, pick("iname", 0.2), pick("label"), pick("username", 0.3))
                for service in self.some("id")
            ],
            "products": [
                (barcode, *self.maybe("iname", "weight"))
                for barcode in self.some("barcode")
            ],
            "vans": [
                (
                    *van,
                    pick("fuel"),
                    pick("capacity"),
                    pick("sales"),
                    pick("username", 0.4),
                    pick("label"),
                )
                for van in vans
                if rng.random() < 0.65
            ],
            "contain": [
                (*van, barcode, pick("quantity"), pick("price"))
                for van in vans
                for barcode in self.some("barcode", 0.22)
            ],
            "fund": [
                (name, *self.maybe("invested", "invested_date"), business)
                for name in self.values["username"]
                for business in self.some("long_name", 0.25)
            ],
        }

    def call(self, op):
        values = [
            self.any(name.rstrip("*"), 0.2 if name.endswith("*") else 0.01)
            for name in ARGUMENTS[op].split()
        ]
        return op, *(
            (
                OVERLONG_TEXT
                if isinstance(value, str) and self.rng.random() < 0.01
                else value
            )
            for value in values
        )
