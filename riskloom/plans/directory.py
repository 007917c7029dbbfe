"""Look up the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from riskloom.plans import (
    drift,
    explanations,
    features,
    profiles,
    scorecards,
    scoring,
    splits,
    streams,
    training,
    validation,
)

QUERY_MODULES = (
    features,
    profiles,
    splits,
    scorecards,
    training,
    validation,
    scoring,
    explanations,
    drift,
    streams,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
