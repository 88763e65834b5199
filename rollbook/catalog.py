"""Catalog of jobs by name, with reference SQL for their expected results."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame

from rollbook import (
    analytics,
    changes,
    curriculum,
    integrity,
    listings,
    loading,
    plans,
    prediction,
    provisioning,
    reports,
    streaming,
    timetable,
)

Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    reports,
    loading,
    provisioning,
    changes,
    integrity,
    analytics,
    timetable,
    curriculum,
    streaming,
    prediction,
    listings,
)

JOBS: dict[str, Job] = {
    name: job
    for package in JOB_PACKAGES
    for name, job in inspect.getmembers(package, inspect.isfunction)
}


def expected_sql(job: Job) -> str | None:
    """Return DuckDB SQL for a job's result with default arguments, or None if it isn't fixed.

    The SQL is read from ``<job>.sql`` in the job's package. A ``${name}`` placeholder expands to
    ``<name>.sql`` from the same package or ``plans``; use ``${package/name}`` for other packages.
    """
    return _read_sql(job.__name__, files(inspect.getmodule(job).__package__))


def _read_sql(name: str, directory: Traversable) -> str | None:
    def resolve_subquery(match: re.Match[str]) -> str:
        search_dirs = (directory, files(plans), files(__package__))
        return f"({next(filter(None, (_read_sql(match[1], sql_dir) for sql_dir in search_dirs)))})"

    path = directory / f"{name}.sql"
    return (
        re.sub(r"\$\{([\w/]+)\}", resolve_subquery, path.read_text())
        if path.is_file()
        else None
    )
