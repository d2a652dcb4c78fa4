"""Session setup, per-source configuration and concurrent submission of Spark actions."""

import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The jobs add no artifacts, and a per-session class loader slows down code generation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every Column costs more than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_CONCURRENT_ACTIONS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the jobs. These settings do not affect results, so any session works."""
    builder = SparkSession.builder.appName("boomgate").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def read_with_settings(
    spark: SparkSession,
    settings: Mapping[str, int],
    read_fn: Callable[[SparkSession], DataFrame],
) -> DataFrame:
    """Read a source with file listing and splitting ``settings``, leaving the configuration of ``spark`` unchanged.

    A source keeps using the configuration of the session that created it, even in a running stream. It is therefore
    created in a copy of the session and exposed to ``spark`` through a global temporary view.
    """
    read_session = spark.newSession()
    view_name = f"boomgate_{uuid.uuid4().hex}"
    for key, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - read_session.conf.getAll.items():
        read_session.conf.set(key, value)
    read_fn(read_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent actions concurrently so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}
