"""Predefined jobs that run on a corpus directory, each a function of ``(spark, data_dir)``.

Jobs that write tables also accept ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Where a job can be expressed in SQL, a constant next to it holds the
equivalent DuckDB query, which the tests use as the reference result.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

_MODULES = (
    "files",
    "inspection",
    "measures",
    "cleaning",
    "repairs",
    "stages",
    "vocabulary",
    "training",
    "features",
    "models",
    "results",
    "streams",
)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{name}") for name in _MODULES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
