"""Job discovery, used by the CLI to run jobs by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from steadyfit import plans, streaming


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs in the `plans` and `streaming` packages, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= discover_jobs(importlib.import_module(module_info.name))
    return dict(sorted(jobs.items()))


def discover_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return public functions defined in `module` whose signature starts with `spark, data_dir`."""
    members = inspect.getmembers(module, _is_job)
    return {name: job for name, job in members if job.__module__ == module.__name__}


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
