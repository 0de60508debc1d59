"""Helpers for creating Spark sessions and running independent actions concurrently."""

import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a call site for every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with sensible defaults. The defaults do not affect this library's results."""
    builder = SparkSession.builder.appName("orderlake").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone `spark` with config overrides that are isolated from the caller's other queries."""
    session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - session.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def rebind_to_session(session: SparkSession, df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same plan, bound to another session in the same application."""
    view = f"moving_{uuid.uuid4().hex}"
    df.createGlobalTempView(view)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        session.catalog.dropGlobalTempView(view)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so that a small table does not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent actions concurrently and return their results in input order."""
    return map_concurrently(spark, lambda action: action(), actions)
