"""Query registry that discovers the public functions in each package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "tillworks.plans.batch",
    "tillworks.plans.quality",
    "tillworks.plans.models",
    "tillworks.plans.dashboard",
    "tillworks.plans.insights",
    "tillworks.plans.incremental",
    "tillworks.plans.estimates",
    "tillworks.plans.learning",
    "tillworks.streaming",
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries keyed by name. Each takes a session and a directory of input tables."""
    modules = [import_module(f"{package}.queries") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
