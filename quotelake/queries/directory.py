"""Look up built-in queries by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from quotelake import queries


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query subpackages, keyed by name."""
    packages = [
        info.name for info in pkgutil.iter_modules(queries.__path__) if info.ispkg
    ]
    modules = [import_module(f"{queries.__name__}.{package}") for package in packages]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
