"""Registry of built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from candlemill.plans import (
    audits,
    backtests,
    features,
    indicators,
    ingest,
    models,
    signals,
    streams,
    ticks,
)

_JOB_MODULES = (
    ingest,
    indicators,
    ticks,
    features,
    models,
    signals,
    backtests,
    audits,
    streams,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the job modules by name, in pipeline order."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }
