"""Registry of the built-in jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from doorplate.plans import (
    addresses,
    deliveries,
    learning,
    link_quality,
    linkage,
    maintenance,
    market,
    preparation,
    prices,
)
from doorplate.streaming import backfill

_JOB_MODULES = (
    deliveries,
    preparation,
    addresses,
    linkage,
    link_quality,
    prices,
    market,
    maintenance,
    learning,
    backfill,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in the job modules that take ``spark`` and ``data_dir`` and return a DataFrame."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and _is_job(function)
    }


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return (
        has_job_params
        and signature.return_annotation == "DataFrame"
        and not function.__name__.startswith("_")
    )
