"""Discover jobs by name and load their reference SQL, where available."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_PACKAGES = ("motorpool.plans", "motorpool.models", "motorpool.streaming")


def discover_jobs() -> dict[str, Job]:
    """Return every public function that takes ``spark`` and ``source`` first, in module order."""
    jobs = {}
    for package in _PACKAGES:
        for module_info in pkgutil.iter_modules(
            import_module(package).__path__, f"{package}."
        ):
            for name, value in vars(import_module(module_info.name)).items():
                is_module_function = (
                    inspect.isfunction(value) and value.__module__ == module_info.name
                )
                if (
                    is_module_function
                    and not name.startswith("_")
                    and _has_job_signature(value)
                ):
                    jobs[name] = value
    return jobs


def _has_job_signature(function: Callable) -> bool:
    return list(inspect.signature(function).parameters)[:2] == ["spark", "source"]


def load_reference_sql(job: Job) -> str | None:
    """Return the DuckDB query equivalent to ``job`` with default options, or None if there is none.

    Queries are stored in the ``sql`` directory next to the job's module. They are written for
    clarity rather than scale, and the tests compare job output against them.
    """
    package = job.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / "sql" / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
