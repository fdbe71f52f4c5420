"""A brute-force reference model that processes requests sequentially on plain dictionaries.

It implements the rules independently of the library, which must produce the same outcomes and tables.
"""

import copy
import math

from gridhaul.schema import SNAPSHOT_SCHEMAS

# Ordered arguments of each operation; an asterisk marks a nullable argument.
ARGUMENTS = {
    "add_owner": "username first_name last_name address birthdate",
    "add_employee": "username first_name last_name address birthdate tax_id hired experience salary",
    "add_driver_role": "username license_id license_type experience",
    "add_worker_role": "username",
    "remove_driver_role": "username",
    "add_product": "barcode iname weight",
    "add_van": "id tag fuel capacity sales username*",
    "add_business": "long_name rating spent label",
    "add_service": "id long_name label username*",
    "add_location": "label x_coord y_coord space*",
    "start_funding": "username invested long_name invested_date",
    "hire_employee": "username id",
    "fire_employee": "username id",
    "manage_service": "username* id",
    "takeover_van": "username* id tag",
    "load_van": "id tag barcode quantity price",
    "refuel_van": "id tag fuel",
    "drive_van": "id tag label",
    "purchase_product": "long_name id tag barcode quantity",
    "remove_product": "barcode",
    "remove_van": "id tag",
}
LONG_TEXT_LIMITS = {"first_name": 100, "last_name": 100, "iname": 100, "address": 500}


class RequestRejected(Exception):
    pass


def require(condition, code):
    if not condition:
        raise RequestRejected(code)


def non_null_set(entries):
    return set(entries or ()) - {None}


def unique(requests, order=("seq",)):
    deduplicated = {request["seq"]: request for request in requests}.values()
    return sorted(deduplicated, key=lambda request: [request[name] for name in order])


def validate_request(request):
    """Return the input validation status and the invalid argument, if any. Business rules are not checked."""
    op = request["op"]
    if op not in ARGUMENTS:
        return "unknown_op", None
    for name in ARGUMENTS[op].split():
        if not name.endswith("*") and request[name] is None:
            return "missing_argument", name
    for name in ARGUMENTS[op].replace("*", "").split():
        limit = (
            100
            if (op, name) == ("add_service", "long_name")
            else LONG_TEXT_LIMITS.get(name, 40)
        )
        if isinstance(request[name], str) and len(request[name]) > limit:
            return "too_long", name
    return "valid", None


class ReferenceModel:
    """In-memory network state. Each table is a dictionary from key to row; each operation returns its receipt."""

    def __init__(self, tables):
        for name, schema in SNAPSHOT_SCHEMAS.items():
            rows = copy.deepcopy(tables.get(name, []))
            keys = [tuple(row[column] for column in schema.key) for row in rows]
            setattr(
                self,
                name,
                {key if len(key) > 1 else key[0]: row for key, row in zip(keys, rows)},
            )
        self.read_only = False

    def rows(self, name):
        return list(getattr(self, name).values())

    def tables(self):
        return {name: self.rows(name) for name in SNAPSHOT_SCHEMAS}

    def run(self, requests, ops=None, order=("seq",)):
        """Apply the deduplicated requests in order and return each with its ``outcome`` and ``receipt``."""
        selected = [
            request
            for request in unique(requests, order)
            if ops is None or request["op"] in ops
        ]
        return [request | self.call(request) for request in selected]

    def call(self, request):
        status, _ = validate_request(request)
        if status != "valid":
            return {
                "outcome": status if status == "unknown_op" else "invalid_input",
                "receipt": {},
            }
        arguments = [
            request[name] for name in ARGUMENTS[request["op"]].replace("*", "").split()
        ]
        try:
            return {
                "outcome": "accepted",
                "receipt": dict(getattr(self, request["op"])(*arguments)),
            }
        except RequestRejected as rejection:
            return {"outcome": str(rejection), "receipt": {}}

    def accept(self):
        require(not self.read_only, "accepted")

    def insert(self, name, *values):
        self.accept()
        row = dict(zip(SNAPSHOT_SCHEMAS[name].columns, values))
        key = tuple(row[column] for column in SNAPSHOT_SCHEMAS[name].key)
        getattr(self, name)[key if len(key) > 1 else key[0]] = row
        return row

    def leg(self, departure, arrival):
        if departure == arrival:
            return 0
        a = self.locations[departure]
        b = self.locations[arrival]
        return 1 + math.isqrt(
            (a["x_coord"] - b["x_coord"]) ** 2 + (a["y_coord"] - b["y_coord"]) ** 2
        )

    def home(self, service):
        return self.delivery_services.get(service, {}).get("home_base")

    def employers(self, username):
        return non_null_set(self.workers.get(username, {}).get("work_for"))

    def managed(self, username):
        services = self.delivery_services.items()
        return {
            key
            for key, row in services
            if username is not None and row["manager"] == username
        }

    def driven(self, username):
        return {
            van["id"]
            for van in self.vans.values()
            if username is not None and van["driven_by"] == username
        }

    def lines(self, service, tag):
        return [
            line
            for key, line in self.contain.items()
            if key[1] == tag and key[0] == service
        ]

    def aboard(self, service, tag):
        return sum(line["quantity"] for line in self.lines(service, tag))

    def parked(self, label):
        return sum(van["located_at"] == label for van in self.vans.values())

    def van(self, service, tag):
        require((service, tag) in self.vans, "no_van")
        return self.vans[service, tag]

    def add_owner(self, username, *details):
        require(username not in self.users, "username_taken")
        require(username not in self.employees, "already_employee")
        return self.insert("users", username, *details, True)

    def add_employee(
        self, username, first_name, last_name, address, birthdate, tax_id, *details
    ):
        require(
            username not in self.users and username not in self.employees,
            "username_taken",
        )
        require(
            all(row["tax_id"] != tax_id for row in self.employees.values()),
            "tax_id_taken",
        )
        self.insert("users", username, first_name, last_name, address, birthdate, False)
        return self.insert("employees", username, tax_id, *details)

    def add_driver_role(self, username, license_id, *details):
        require(username in self.employees, "not_employee")
        require(username not in self.workers, "is_worker")
        require(username not in self.drivers, "already_driver")
        require(
            all(row["license_id"] != license_id for row in self.drivers.values()),
            "license_taken",
        )
        return self.insert("drivers", username, license_id, *details)

    def add_worker_role(self, username):
        require(username in self.employees, "not_employee")
        require(username not in self.drivers, "is_driver")
        require(username not in self.workers, "already_worker")
        return self.insert("workers", username, [], [], [])

    def remove_driver_role(self, username):
        require(username in self.drivers, "not_driver")
        require(not self.driven(username), "controls_van")
        self.accept()
        return self.drivers.pop(username)

    def add_product(self, barcode, *details):
        require(barcode not in self.products, "barcode_taken")
        return self.insert("products", barcode, *details)

    def remove_product(self, barcode):
        require(barcode in self.products, "no_product")
        require(all(key[2] != barcode for key in self.contain), "still_carried")
        self.accept()
        return self.products.pop(barcode)

    def add_location(self, label, x, y, space):
        require(label not in self.locations, "label_taken")
        require(
            all(
                (row["x_coord"], row["y_coord"]) != (x, y)
                for row in self.rows("locations")
            ),
            "coords_taken",
        )
        return self.insert("locations", label, x, y, space)

    def add_business(self, name, rating, spent, label):
        require(name not in self.businesses, "name_taken")
        require(label in self.locations, "no_location")
        require(1 <= rating <= 5, "bad_rating")
        return self.insert("businesses", name, rating, spent, label)

    def start_funding(self, username, invested, business, invested_date):
        require(self.users.get(username, {}).get("is_owner"), "not_owner")
        require(business in self.businesses, "no_business")
        require((username, business) not in self.fund, "already_funding")
        return self.insert("fund", username, invested, invested_date, business)

    def add_service(self, service, name, label, manager):
        require(service not in self.delivery_services, "service_exists")
        require(label in self.locations, "no_location")
        require(
            self.workers if manager is None else manager in self.workers, "not_worker"
        )
        require(not self.managed(manager), "already_manager")
        return self.insert("delivery_services", service, name, label, manager)

    def hire_employee(self, username, service):
        require(username in self.workers, "not_worker")
        require(service in self.delivery_services, "no_service")
        require(service not in self.employers(username), "already_hired")
        require(self.managed(username) <= {service}, "manages_elsewhere")
        return self.employ(username, service, self.employers(username) | {service})

    def fire_employee(self, username, service):
        require(service in self.employers(username), "not_hired")
        require(service not in self.managed(username), "is_manager")
        return self.employ(username, service, self.employers(username) - {service})

    def employ(self, username, service, employers):
        self.accept()
        self.workers[username]["work_for"] = sorted(employers)
        return {"username": username, "id": service, "num_employers": len(employers)}

    def manage_service(self, username, service):
        candidates = self.workers if username is None else [username]
        require(
            any(service in self.employers(candidate) for candidate in candidates),
            "not_hired",
        )
        require(self.employers(username) <= {service}, "works_elsewhere")
        self.accept()
        if service not in self.delivery_services:
            return {"id": service}
        row = self.delivery_services[service]
        old_manager, row["manager"] = row["manager"], username
        return row | {"old_manager": old_manager}

    def add_van(self, service, tag, fuel, capacity, sales, username):
        require((service, tag) not in self.vans, "van_exists")
        require(service in self.delivery_services, "no_service")
        require(username is not None, "null_driver")
        require(username in self.drivers, "not_driver")
        require(self.driven(username) <= {service}, "drives_elsewhere")
        return self.insert(
            "vans", service, tag, fuel, capacity, sales, username, self.home(service)
        )

    def takeover_van(self, username, service, tag):
        require(
            self.drivers if username is None else username in self.drivers, "not_driver"
        )
        van = self.van(service, tag)
        require(self.driven(username) <= {service}, "drives_elsewhere")
        self.accept()
        old_driver, van["driven_by"] = van["driven_by"], username
        return van | {"old_driver": old_driver}

    def remove_van(self, service, tag):
        self.van(service, tag)
        require(not self.lines(service, tag), "has_payload")
        self.accept()
        return self.vans.pop((service, tag))

    def load_van(self, service, tag, barcode, quantity, price):
        van = self.van(service, tag)
        require(barcode in self.products, "no_product")
        require(quantity > 0, "bad_quantity")
        require(van["located_at"] == self.home(service), "not_at_base")
        total_quantity = self.aboard(service, tag) + quantity
        require(total_quantity <= van["capacity"], "over_capacity")
        self.accept()
        line = self.contain.get((service, tag, barcode)) or self.insert(
            "contain", service, tag, barcode, 0, price
        )
        line["quantity"] += quantity
        return line | {"aboard": total_quantity}

    def refuel_van(self, service, tag, fuel):
        van = self.van(service, tag)
        require(fuel > 0, "bad_quantity")
        require(van["located_at"] == self.home(service), "not_at_base")
        self.accept()
        van["fuel"] += fuel
        return van

    def drive_van(self, service, tag, label):
        require(label in self.locations, "no_location")
        van = self.van(service, tag)
        departure = van["located_at"]
        home_base = self.home(service)
        space = self.locations[label]["space"]
        require(departure != label, "already_there")
        require(departure in self.locations and home_base in self.locations, "no_route")
        fuel_used = self.leg(departure, label)
        require(van["fuel"] >= fuel_used + self.leg(label, home_base), "low_fuel")
        require(space is None or self.parked(label) < space, "no_space")
        self.accept()
        van.update(located_at=label, fuel=van["fuel"] - fuel_used)
        driver = self.drivers.get(van["driven_by"], {"successful_trips": None})
        if driver["successful_trips"] is not None:
            driver["successful_trips"] += 1
        return van | driver | {"departure": departure, "fuel_used": fuel_used}

    def purchase_product(self, name, service, tag, barcode, quantity):
        require(name in self.businesses, "no_business")
        van = self.van(service, tag)
        business = self.businesses[name]
        require(quantity > 0, "bad_quantity")
        require(business["location"] == van["located_at"], "not_colocated")
        line = self.contain.get((service, tag, barcode))
        require(line and line["quantity"] >= quantity, "low_stock")
        self.accept()
        amount = quantity * line["price"]
        line["quantity"] -= quantity
        van["sales"] += amount
        business["spent"] += amount
        if line["quantity"] == 0:
            del self.contain[service, tag, barcode]
        return (
            van
            | business
            | {
                "amount": amount,
                "quantity_left": line["quantity"],
                "unit_price": line["price"],
            }
        )
