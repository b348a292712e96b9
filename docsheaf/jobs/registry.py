"""Registry for looking up the built-in jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame

import docsheaf.jobs


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover public job functions whose first parameters are ``spark`` and ``data_dir``."""
    jobs = {}
    for module_info in iter_modules(docsheaf.jobs.__path__):
        if module_info.name == "tables":
            continue
        module = import_module(f"docsheaf.jobs.{module_info.name}")
        for name, func in inspect.getmembers(module, inspect.isfunction):
            is_public = func.__module__ == module.__name__ and not name.startswith("_")
            if is_public and list(inspect.signature(func).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                jobs[name] = func
    return jobs
