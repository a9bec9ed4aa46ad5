"""Registry of the jobs that the CLI can list and run."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("keeplake.plans", "keeplake.streaming", "keeplake.models")
_job_registry: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a ``(spark, data_dir)`` function as a job. Its keyword arguments become options."""
    _job_registry[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs by name."""
    for name in _JOB_PACKAGES:
        package = importlib.import_module(name)
        for module in pkgutil.walk_packages(package.__path__, f"{name}."):
            importlib.import_module(module.name)
    return dict(sorted(_job_registry.items()))
