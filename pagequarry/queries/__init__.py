"""Named queries over a collection. Each is a function that takes a SparkSession and the collection's folder.

A collection is a folder with one Parquet table per input, named as in `Collection`. Queries that run a job write its
output under the session's shared checkpoint folder and return it; call the jobs in `pagequarry.plans` to keep the
output. Each `*_sql` module holds reference DuckDB SQL for the matching query module, and the tests compare the results.
"""

import importlib
import inspect
from collections.abc import Callable

_MODULES = (
    "layout",
    "texts",
    "search",
    "evaluation",
    "reports",
    "learning",
    "streams",
    "pretrained",
)


def get_named_queries() -> dict[str, Callable]:
    """Return all public query functions, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{name}") for name in _MODULES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
