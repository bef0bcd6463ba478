"""Look up a job's ``(spark, root)`` entry point by its name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from .plans import (analytics, approx, baskets, changes, cleaning, customers, intake, integrity, layout,
                    maintenance, refresh, reports, search)
from .streaming import jobs as streaming

_MODULES = (reports, analytics, search, integrity, intake, refresh, maintenance, layout, approx,
            customers, baskets, cleaning, changes)


def job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """The function that runs job ``name`` over the tables under a root folder."""
    for module in _MODULES:
        fn = getattr(module, f"run_{name}", None)
        if fn is not None:
            return fn
    if name.startswith("stream_") and hasattr(streaming, name):
        return getattr(streaming, name)
    raise KeyError(f"unknown job {name!r}")


def job_names() -> list[str]:
    names = {n[4:] for m in _MODULES for n in dir(m) if n.startswith("run_")}
    names |= {n for n in dir(streaming) if n.startswith("stream_") and callable(getattr(streaming, n))}
    return sorted(names)
