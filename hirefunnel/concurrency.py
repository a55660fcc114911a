"""Submit independent Spark jobs concurrently so that small jobs do not leave cores idle."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently[Result](
    spark: SparkSession, steps: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run the steps concurrently and return their results in input order.

    Each step inherits the caller's job group and scratch scope. Exceptions are raised only after all steps finish.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
