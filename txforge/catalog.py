"""Discover the library's jobs and index them by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("txforge.plans", "txforge.models", "txforge.streaming")


def jobs() -> dict[str, Job]:
    """Return all jobs in the job packages, keyed by name."""
    jobs_by_name = {}
    for package in map(importlib.import_module, _JOB_PACKAGES):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            jobs_by_name |= discover_jobs(importlib.import_module(module_info.name))
    return jobs_by_name


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in `module` that take `spark` and return a DataFrame."""
    return {
        name: member
        for name, member in vars(module).items()
        if not name.startswith("_")
        and _is_job(member)
        and member.__module__ == module.__name__
    }


def get_table_jobs() -> dict[str, Job]:
    """Return the jobs that can be called with just `(spark, data_dir)`."""
    return {
        name: job
        for name, job in jobs().items()
        if "data_dir" in inspect.signature(job).parameters
    }


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    signature = inspect.signature(member)
    returns_dataframe = signature.return_annotation in (DataFrame, "DataFrame")
    return returns_dataframe and "spark" in signature.parameters
