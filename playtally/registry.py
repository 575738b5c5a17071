"""Registry of named queries: public functions whose parameters begin ``spark, snapshot_dir``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playtally import jobs, models, plans, streaming

NamedQuery = Callable[[SparkSession, str], DataFrame]


def discover_named_queries() -> dict[str, NamedQuery]:
    """Scan the query packages and return their named queries, keyed by function name."""
    queries = {}
    for package in (plans, jobs, streaming, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "snapshot_dir",
                ]:
                    queries[name] = function
    return queries
