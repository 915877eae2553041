"""Query discovery and lookup by name."""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

import snaptrail.queries
from snaptrail.sources.warehouse import Warehouse

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the `snaptrail.queries` subpackages, keyed by name."""
    modules = iter_modules(snaptrail.queries.__path__, "snaptrail.queries.")
    packages = [import_module(module.name) for module in modules if module.ispkg]
    return {
        name: member
        for package in packages
        for name, member in vars(package).items()
        if isfunction(member)
        and member.__module__ == package.__name__
        and not name.startswith("_")
    }


def run_report(spark: SparkSession, target: str, name: str) -> DataFrame:
    """Run a history-only query against the warehouse at `target` without modifying it."""
    if name not in discover_queries():
        raise ValueError(f"There is no report named {name!r}")
    if not Warehouse(spark, target).history.exists():
        raise FileNotFoundError(f"Nothing has been loaded into {target}")
    return discover_queries()[name](spark, target)
