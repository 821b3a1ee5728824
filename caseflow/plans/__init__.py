"""Named queries. Each takes ``(spark, source, **options)`` and returns a DataFrame.

``source`` is a directory of ``<table>.parquet`` or a `Warehouse`. Queries that persist data write to the warehouse;
given only a directory, they write to a new directory under ``spark.checkpoint.dir``. The ``.sql`` file next to a query
contains the equivalent DuckDB SQL for its default options.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return every public function defined in the topic subpackages, keyed by name."""
    packages = [
        import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
        if module.ispkg
    ]
    return {
        name: member
        for package in packages
        for name, member in vars(package).items()
        if inspect.isfunction(member)
        and member.__module__ == package.__name__
        and not name.startswith("_")
    }


def get_query_sql(query: Query) -> str | None:
    """Return the query's equivalent SQL, or None if it has no SQL equivalent."""
    sql_file = resources.files(query.__module__) / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
