"""Catalog of named queries for the CLI and notebooks."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ["skyledger.plans", "skyledger.streaming", "skyledger.models"]


def is_query(member: object) -> bool:
    """Return whether `member` is a public function with the signature `(spark, data_dir)`."""
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    return list(inspect.signature(member).parameters) == ["spark", "data_dir"]


def discover_queries() -> dict[str, Query]:
    """Discover all public `(spark, data_dir)` functions, so new queries need no registration."""
    queries = {}
    for package in map(import_module, _PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            if not module.name.endswith("_sql"):
                queries.update(inspect.getmembers(import_module(module.name), is_query))
    return queries


def get_job_description(job: Callable) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).partition("\n")[0]
