"""Run independent Spark jobs concurrently in a thread pool."""

from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# A model fit runs many short sequential jobs and leaves most cores idle, so run several at once.
MIN_THREADS, MAX_THREADS = 4, 16


def run_in_parallel[Key: Hashable, Result](
    spark: SparkSession, func: Callable[[Key], Result], keys: Iterable[Key]
) -> dict[Key, Result]:
    """Call ``func`` per key in threads inheriting the caller's job properties and scratch scope."""
    n_threads = min(
        max(spark.sparkContext.defaultParallelism, MIN_THREADS), MAX_THREADS
    )
    with ThreadPoolExecutor(n_threads) as pool:
        futures = {
            key: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), key
            )
            for key in keys
        }
    return {key: future.result() for key, future in futures.items()}
