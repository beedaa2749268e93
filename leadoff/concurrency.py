"""Concurrent execution of independent tasks within one Spark session."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently[T](
    spark: SparkSession, tasks: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent tasks in a thread pool and return their results in input order.

    Running them sequentially would leave the cluster idle between Spark jobs. The threads inherit
    the caller's job group and scheduler pool.
    """
    tasks = [inheritable_thread_target(spark)(task) for task in tasks]
    with ThreadPoolExecutor(max(len(tasks), 1)) as pool:
        futures = [pool.submit(task) for task in tasks]
        return [future.result() for future in futures]
