"""Discover jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tailback.plans import (
    estimates,
    evaluation,
    feed,
    geography,
    incidents,
    learning,
    network,
    planning,
    requests,
    roads,
    service,
    streams,
    upkeep,
)

_JOB_MODULES = (
    estimates,
    requests,
    planning,
    evaluation,
    feed,
    upkeep,
    service,
    streams,
    geography,
    incidents,
    roads,
    network,
    learning,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function in the job modules that accepts ``data_dir``, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and has_parameter(function, "data_dir")
    }


def has_parameter(job: Callable, parameter: str) -> bool:
    """Return whether the job's signature includes ``parameter``."""
    return parameter in inspect.signature(job).parameters
