"""DuckDB reference queries for some of the jobs.

They are stored as ``.sql`` files next to the job code and favour readability over speed. The tests
compare job results against them.
"""

from importlib.resources import files


def load_sql(name: str) -> str:
    """Load a reference query by name, such as ``reports/owner_report``."""
    return files("gridhaul").joinpath(f"{name}.sql").read_text(encoding="utf-8")
