"""The library's entry points by name: the public functions of each package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "sources",
    "cleaning",
    "features",
    "plans",
    "quality",
    "reports",
    "streaming",
    "network",
    "models",
)


def entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Every function that takes a session and a source folder and returns a result."""
    modules = [import_module(f"creditloom.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
