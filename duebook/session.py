"""Spark session defaults and helpers for running jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings do not affect results: every job also runs in a caller-provided session.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("duebook").config(
        map=DEFAULT_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


class SparkThreadPool(ThreadPoolExecutor):
    """Thread pool for Spark actions that propagates the caller's job group and other local properties.

    Running independent actions concurrently lets small jobs use the cores that a large job leaves
    idle. Exiting the ``with`` block waits for all actions, so no writes continue in the background.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(max_workers=16)
        self._spark = spark

    def submit(self, action: Callable[..., Result], /, *args) -> Future[Result]:
        return super().submit(inheritable_thread_target(self._spark)(action), *args)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``action`` on all items concurrently, wait for all, then return results or raise the first error."""
    with SparkThreadPool(spark) as pool:
        futures = [pool.submit(action, item) for item in items]
    return [future.result() for future in futures]
