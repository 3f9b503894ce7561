"""Spark session configuration and concurrent job submission."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

T = TypeVar("T")

# Performance and housekeeping settings only; they do not affect results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's settings. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("cohortmill").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def session_with(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Return a copy of the session with config overrides applied, leaving the original unchanged."""
    new_session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **overrides,
    }.items() - new_session.conf.getAll.items():
        try:
            new_session.conf.set(key, value)
        except AnalysisException:
            # A later ``getOrCreate`` records its static configs in the session, even though they can no longer be set.
            if key in overrides:
                raise
    return new_session


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, jobs: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent jobs concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        inherit_properties = inheritable_thread_target(spark)
        futures = {
            name: pool.submit(copy_context().run, inherit_properties(job))
            for name, job in jobs.items()
        }
        return {name: future.result() for name, future in futures.items()}
