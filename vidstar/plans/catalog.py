"""Every ready-to-run query of ``vidstar.plans`` by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vidstar.plans import (
    api,
    checks,
    comments,
    dashboard,
    history,
    insights,
    jobs,
    reports,
    scalars,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Name to query function; every function takes (spark, data_dir)."""
    modules = (api, scalars, warehouse, dashboard, checks, comments, history, insights, jobs, reports)
    found: dict[str, Query] = {}
    for module in modules:
        for name, fn in vars(module).items():
            if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", None)
                    == module.__name__ and list(getattr(fn, "__annotations__", {}))[:2]
                    == ["spark", "data_dir"]):
                found[name] = fn
    found["build_star_schema"] = jobs.build_star_schema_job
    found.pop("build_star_schema_job", None)
    found.pop("star_sources", None)
    return found
