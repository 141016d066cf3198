"""Catalog of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from nadirflow.plans import (
    audits,
    dashboard,
    geography,
    ingestion,
    live,
    models,
    monitoring,
    tracks,
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in (
            ingestion,
            audits,
            dashboard,
            geography,
            tracks,
            monitoring,
            live,
            models,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
