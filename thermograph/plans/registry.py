"""Lookup of jobs by report name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from thermograph.plans import jobs, store_jobs
from thermograph.streaming import jobs as stream_jobs


def job_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job of the form ``job(spark, data_dir)``, by name."""
    found = {}
    for module in (jobs, store_jobs, stream_jobs):
        for name in dir(module):
            fn = getattr(module, name)
            if (callable(fn) and not name.startswith("_")
                    and getattr(fn, "__module__", "") == module.__name__
                    and getattr(fn, "__code__", None) is not None
                    and fn.__code__.co_varnames[:2] == ("spark", "data_dir")):
                found[name] = fn
    return found
