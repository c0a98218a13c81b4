"""Small helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import SparkContext
from pyspark.sql import Column

_SHARED: dict = {}


def shared_column(name: str, build: Callable[[], Column]) -> Column:
    """A large column expression built once per Spark context and reused.

    Expressions that refer to columns only by name can serve any number of
    DataFrames; building big lambda trees costs many gateway calls, so jobs
    that run often (every micro-batch) should not rebuild them.
    """
    context = id(SparkContext._active_spark_context)
    if _SHARED.get("_context") != context:
        _SHARED.clear()
        _SHARED["_context"] = context
    if name not in _SHARED:
        _SHARED[name] = build()
    return _SHARED[name]
