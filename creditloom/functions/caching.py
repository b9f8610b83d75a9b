"""Memoization for large column expressions, since each operator requires a call to the JVM."""

from collections.abc import Callable, Hashable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext

Result = TypeVar("Result")


def built_once(build: Callable[..., Result]) -> Callable[..., Result]:
    """Cache a function's expressions per SparkContext, since they reference objects in its JVM."""

    @lru_cache(maxsize=8)
    def build_for_context(_spark_context: SparkContext, *args: Hashable) -> Result:
        return build(*args)

    @wraps(build)
    def wrapper(*args: Hashable) -> Result:
        return build_for_context(SparkContext.getOrCreate(), *args)

    return wrapper
