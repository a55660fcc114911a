"""All jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from hirefunnel.plans import (
    applications,
    duplicates,
    estimates,
    exports,
    history,
    ingest,
    learning,
    merging,
    openings,
    refresh,
    store,
    streams,
)

QUERY_MODULES = (
    refresh,
    ingest,
    merging,
    store,
    applications,
    openings,
    exports,
    history,
    streams,
    duplicates,
    estimates,
    learning,
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every public function of the modules in ``AREAS`` is a job."""
    return {
        name: function
        for area in QUERY_MODULES
        for name, function in vars(area).items()
        if inspect.isfunction(function)
        and function.__module__ == area.__name__
        and not name.startswith("_")
    }
