"""Run independent writes concurrently so that a small write does not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def for_each_table(
    spark: SparkSession, table_names: Iterable[str], action: Callable[[str], Result]
) -> dict[str, Result]:
    """Call ``action`` on each table name concurrently. Failures are raised after all finish."""
    with ThreadPoolExecutor() as pool:
        # Each thread inherits the caller's job group and scratch scope.
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), name
            )
            for name in table_names
        }
    failures = {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }
    if failures:
        raise ExceptionGroup(
            f"Failed tables: {', '.join(failures)}", list(failures.values())
        )
    return {name: future.result() for name, future in futures.items()}
