"""Registry of all jobs by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from gridhaul.plans import (
    analysis,
    drills,
    mixed_ops,
    publishing,
    replay,
    reporting,
    single_ops,
    streams,
)


def discover_jobs(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(
    publishing, reporting, single_ops, mixed_ops, replay, streams, analysis, drills
)
