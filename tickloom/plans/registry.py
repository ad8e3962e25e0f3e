"""Discovery of query plans by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickloom import plans

Plan = Callable[[SparkSession, str], DataFrame]


def all_plans() -> dict[str, Plan]:
    """Return the public functions defined in every ``plans.<area>.queries`` module, keyed by name."""
    subpackages = (
        entry.name for entry in pkgutil.iter_modules(plans.__path__) if entry.ispkg
    )
    modules = (
        importlib.import_module(f"{plans.__name__}.{subpackage}.queries")
        for subpackage in subpackages
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
