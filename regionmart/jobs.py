"""Job registry. A job takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write tables also take the warehouse `location`. The first line of a job's docstring is
its CLI description, and its other parameters become CLI options.
"""

from __future__ import annotations

import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    "plans",
    "ingest",
    "models",
    "quality",
    "analytics",
    "learning",
    "streaming",
)

_jobs: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function as a job under its own name."""
    _jobs[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed and sorted by name."""
    for name in JOB_PACKAGES:
        package = import_module(f"regionmart.{name}")
        for module in pkgutil.iter_modules(package.__path__):
            import_module(f"{package.__name__}.{module.name}")
    return dict(sorted(_jobs.items()))
