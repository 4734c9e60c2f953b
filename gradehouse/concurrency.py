"""Concurrent submission of independent Spark jobs."""

import contextvars
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key")
Value = TypeVar("Value")
Result = TypeVar("Result")


def map_concurrently(
    func: Callable[[Key, Value], Result], items: Mapping[Key, Value]
) -> dict[Key, Result]:
    """Run ``func(key, value)`` in one thread per item, so small jobs can share the cluster.

    Jobs inherit the caller's job group and context variables. An exception is re-raised only after
    all calls have finished.
    """
    inheritable = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = {
            key: pool.submit(
                contextvars.copy_context().run, inheritable(func), key, value
            )
            for key, value in items.items()
        }
    return {key: future.result() for key, future in futures.items()}
