"""Registry of the named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfspan.plans import (
    audits,
    closing,
    features,
    models,
    preparation,
    reports,
    streams,
    training_data,
)

_QUERY_MODULES = (
    preparation,
    audits,
    features,
    reports,
    training_data,
    models,
    closing,
    streams,
)


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
