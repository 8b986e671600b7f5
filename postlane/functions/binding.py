"""Helpers that reduce the cost of building and evaluating large column expressions."""

from collections.abc import Callable, Hashable
from functools import lru_cache, wraps

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row regardless of how often ``body`` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def built_once(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize an expression builder per Spark application.

    Building each expression node takes several JVM calls, which a stream would otherwise repeat every micro-batch.
    """
    cached_build = lru_cache(maxsize=64)(lambda _spark_context, *args: build(*args))

    @wraps(build)
    def wrapper(*args: Hashable) -> Column:
        return cached_build(SparkSession.active().sparkContext, *args)

    return wrapper
