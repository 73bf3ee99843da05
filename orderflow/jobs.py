"""The named jobs by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderflow.plans import audits, feeds, gold, governance, layers, members, operators, publish, reports, streams, topic, unique

Job = Callable[[SparkSession, str], DataFrame]


def all_jobs() -> dict[str, Job]:
    """Every job taking ``(spark, data_dir)``, by its name."""
    modules = (layers, gold, reports, members, audits, governance, topic, streams, unique, feeds, publish, operators)
    jobs: dict[str, Job] = {}
    for module in modules:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", None) == module.__name__ and not name.startswith("_") \
                    and _takes_spark_and_folder(fn):
                jobs[name] = fn
    return jobs


def _takes_spark_and_folder(fn) -> bool:
    import inspect
    try:
        params = list(inspect.signature(fn).parameters.values())
    except (TypeError, ValueError):
        return False
    required = [p for p in params if p.default is inspect.Parameter.empty]
    return len(required) == 2 and [p.name for p in params[:2]] == ["spark", "data_dir"]
