"""Job discovery: every `run_*` function in the job packages is a runnable job.

A job takes a SparkSession, a data directory and optional parameters, and returns a DataFrame. Jobs
that write data take `out_dir`, the warehouse root, which defaults to a new warehouse in the shared
directory.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

JOB_PREFIX = "run_"
JOB_PACKAGES = (
    "analytics",
    "circulation",
    "exchange",
    "listings",
    "maintenance",
    "models",
    "plans",
    "quality",
    "reports",
    "streaming",
)


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs in module order, keyed by function name without the `run_` prefix."""
    jobs = {}
    for package_name in JOB_PACKAGES:
        package = importlib.import_module(f"{__package__}.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if (
                    name.startswith(JOB_PREFIX)
                    and function.__module__ == module.__name__
                ):
                    jobs[name.removeprefix(JOB_PREFIX)] = function
    return jobs
