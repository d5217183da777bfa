"""Query lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from giftloom.queries import (
    approximate,
    audience,
    evaluation,
    files,
    offers,
    outcomes,
    purchases,
    streams,
    training,
)


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: query
        for module in (
            files,
            purchases,
            audience,
            offers,
            training,
            evaluation,
            outcomes,
            streams,
            approximate,
        )
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
