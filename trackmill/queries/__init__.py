"""Named queries. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Queries that write output also take an `output_dir`. If it is omitted, they use a temporary directory
under ``spark.checkpoint.dir`` that lasts until the application ends.

When a query `name` can be expressed in SQL, it is followed by the equivalent DuckDB statement, `NAME_SQL`.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]


def all_queries() -> dict[str, Query]:
    """Discover all queries in this package and return them keyed by name."""
    modules = (
        import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and "data_dir" in inspect.signature(function).parameters
    }


def get_duckdb_sql(query: Query) -> str | None:
    """Return the query's equivalent DuckDB SQL, or None if it has no exact expected result."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
