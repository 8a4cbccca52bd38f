"""Helpers for configuring Spark sessions and running independent jobs concurrently."""

import os
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Boosting runs many short Python tasks, which have lower latency over a Unix socket than over TCP.
    "spark.python.unix.domain.socket.enabled": str(os.name == "posix").lower(),
    # Recording the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"
_MAX_JIT_METHOD_BYTES = 8_000

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Threads share the session config, so track one entry per active context and unset it only when the last exits.
_shuffle_cleanup_sessions: list[SparkSession] = []
_shuffle_cleanup_lock = Lock()


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's default config. Any other classic session works too."""
    builder = SparkSession.builder.appName("hearthcast").config(
        map={**_CONFIG, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, which serves as a proxy for data size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def set_codegen_method_limit(spark: SparkSession) -> None:
    """Cap the whole-stage codegen method size at the JVM's JIT limit, unless a limit is already configured.

    A few dozen columns can exceed the JIT limit, and the JVM would then interpret the code for every row.
    """
    if spark.conf.get(_HUGE_METHOD_LIMIT_KEY, None) is None:
        spark.conf.set(_HUGE_METHOD_LIMIT_KEY, _MAX_JIT_METHOD_BYTES)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each write in this context, unless the session already configures it.

    Otherwise shuffle files remain until the next JVM garbage collection, using several times the output's disk space.
    """
    with _shuffle_cleanup_lock:
        manages_config = (
            spark in _shuffle_cleanup_sessions
            or spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is None
        )
        if manages_config:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, True)
            _shuffle_cleanup_sessions.append(spark)
    try:
        yield
    finally:
        if manages_config:
            with _shuffle_cleanup_lock:
                _shuffle_cleanup_sessions.remove(spark)
                if spark not in _shuffle_cleanup_sessions:
                    spark.conf.unset(_SHUFFLE_CLEANUP_KEY)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run the actions concurrently so that one job's short stages can use cores left idle by another."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
