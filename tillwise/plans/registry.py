"""Job discovery for the command-line interface."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from tillwise import plans


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return this package's public ``(spark, data_dir)`` functions by name, in module order."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        module = import_module(f"{plans.__name__}.{module_info.name}")
        for name, member in vars(module).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if (
                is_module_function
                and not name.startswith("_")
                and _has_job_signature(member)
            ):
                jobs[name] = member
    return jobs


def _has_job_signature(function: Callable) -> bool:
    return list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
