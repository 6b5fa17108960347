"""Discover the library's built-in queries by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

_PACKAGES = ("plans", "delivery", "receiver", "warehouse", "streaming", "models")


def find_queries() -> dict[str, Callable[..., DataFrame]]:
    """Find all public functions that require only ``(spark, source)`` and return a DataFrame."""
    queries = {}
    for package in (importlib.import_module(f"visitflow.{name}") for name in _PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, obj in vars(importlib.import_module(module_info.name)).items():
                if not name.startswith("_") and _is_query(obj):
                    queries[name] = obj
    return queries


def _is_query(obj: object) -> bool:
    if not inspect.isfunction(obj):
        return False
    sig = inspect.signature(obj)
    required = [
        name for name, param in sig.parameters.items() if param.default is param.empty
    ]
    return required == ["spark", "source"] and sig.return_annotation == "DataFrame"
