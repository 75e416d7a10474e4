"""Helpers for creating and configuring a Spark session and running independent jobs concurrently."""

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the call site of every Column operation dominates planning time on wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
CONCURRENT_JOBS = 8
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_cleanup_lock = threading.Lock()
_cleanup_blocks: Counter[SparkSession] = Counter()
_cleanup_resets: dict[SparkSession, ExitStack] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. All jobs also support externally created sessions."""
    builder = SparkSession.builder.appName("nightrate").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Return `[job(item) for item in items]`, submitting the Spark jobs concurrently so they share the cluster."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent `jobs` concurrently and return their results in input order."""
    return map_concurrently(spark, lambda job: job(), jobs)


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session setting for the duration of a `with` block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files when a query ends instead of waiting for garbage collection.

    Contexts may overlap across threads. The last one to exit restores the session's original setting.
    """
    with _cleanup_lock:
        if not _cleanup_blocks[spark]:
            _cleanup_resets[spark] = ExitStack()
            _cleanup_resets[spark].enter_context(
                session_setting(spark, SHUFFLE_CLEANUP_SETTING, "true")
            )
        _cleanup_blocks[spark] += 1
    try:
        yield
    finally:
        with _cleanup_lock:
            _cleanup_blocks[spark] -= 1
            if not _cleanup_blocks[spark]:
                del _cleanup_blocks[spark]
                _cleanup_resets.pop(spark).close()
