"""Registry of the library's queries by name. A query is a function of ``(spark, data_dir)``."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "loading",
    "integrity",
    "fragments",
    "operators",
    "profiling",
    "reports",
    "recommend",
    "learning",
    "streaming",
)


def public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in a module, excluding imported ones."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [import_module(f"cineshard.{package}.queries") for package in PACKAGES]
    return {
        name: query
        for module in modules
        for name, query in public_functions(module).items()
    }
