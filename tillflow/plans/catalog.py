"""Plan discovery for the command-line interface."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tillflow import plans

Plan = Callable[[SparkSession, str], DataFrame]


def discover_plans() -> dict[str, Plan]:
    """Return the plans from every module in this package, keyed by name."""
    plans_by_name = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        plans_by_name |= get_module_plans(importlib.import_module(module_info.name))
    return plans_by_name


def get_module_plans(module: ModuleType) -> dict[str, Plan]:
    """Return the public ``(spark, data_dir, ...) -> DataFrame`` functions defined in a module."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and inspect.signature(function).return_annotation is DataFrame
    }
