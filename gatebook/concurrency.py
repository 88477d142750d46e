"""Submit independent Spark jobs concurrently so that small jobs don't leave the cluster idle."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import wraps
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item concurrently and return the results in input order.

    Tasks start in input order. On failure, the first exception in that order is raised, and
    tasks that have not started by then are cancelled.
    """
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    try:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def together(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run independent tasks concurrently and return their results in input order."""
    return map_concurrently(spark, lambda task: task(), tasks)


def shared_property(build: Callable[[Any], Result]) -> property:
    """Create a thread-safe cached property that is computed only once per instance."""
    cache_key = f"_{build.__qualname__}"

    @wraps(build)
    def getter(instance: Any) -> Result:
        attrs = vars(instance)
        with attrs.setdefault(f"{cache_key}.lock", threading.Lock()):
            if cache_key not in attrs:
                attrs[cache_key] = build(instance)
            return attrs[cache_key]

    return property(getter)
