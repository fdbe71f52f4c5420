"""SQL expression builders for distances and fuel costs on the grid. All operands are SQL expressions."""

Point = tuple[str, str]


def point(name: str) -> Point:
    """Return the x and y column names for a named point."""
    return f"{name}_x", f"{name}_y"


def length(dx: str, dy: str) -> str:
    """Return SQL for the Euclidean length of an offset."""
    return f"sqrt(({dx}) * ({dx}) + ({dy}) * ({dy}))"


def distance(start: Point, end: Point) -> str:
    """Return SQL for the Euclidean distance, computed in doubles to avoid overflow on large coordinates."""
    return length(*(f"double({a}) - double({b})" for a, b in zip(start, end)))


def fuel_for(distance_expr: str) -> str:
    """Return SQL for the fuel cost of a distance: 1 plus the distance rounded down."""
    return f"(1 + floor({distance_expr}))"


def leg_fuel(start_label: str, start: Point, end_label: str, end: Point) -> str:
    """Return SQL for the fuel cost between two labelled points: 0 for equal labels, null if a point is unknown."""
    return f"if({start_label} = {end_label}, 0, {fuel_for(distance(start, end))})"
