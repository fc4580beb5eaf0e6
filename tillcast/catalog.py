"""Job registry for looking up jobs by name from the CLI and schedulers."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_MODULES = (
    "plans.ledger",
    "plans.exploration",
    "plans.revenue",
    "plans.customers",
    "plans.demand",
    "plans.features",
    "plans.baselines",
    "plans.forecasts",
    "plans.benchmarks",
    "plans.tuning",
    "plans.evaluation",
    "plans.blends",
    "plans.planner",
    "plans.inventory",
    "plans.monitoring",
    "plans.retraining",
    "plans.histories",
    "plans.runs",
    "streaming.sales",
    "streaming.monitoring",
)


def _is_job(func: Callable) -> bool:
    """Return whether ``func`` is public and its required parameters are exactly ``spark`` and ``data_dir``."""
    params = inspect.signature(func).parameters.values()
    required = [param.name for param in params if param.default is param.empty]
    return not func.__name__.startswith("_") and required == ["spark", "data_dir"]


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and _is_job(member)
    }


def get_all_jobs() -> dict[str, Job]:
    modules = (import_module(f"tillcast.{name}") for name in JOB_MODULES)
    return {
        name: job for module in modules for name, job in get_module_jobs(module).items()
    }
