"""Spark session configuration, shared working directories and intermediate tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.locations import Location

RUNTIME_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # The default, INT96, has no Parquet statistics, which prevents data skipping on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Joins on object ID are skewed, as some objects account for a large share of all rows.
    # Split skewed partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Performance settings for sessions created by this package. They do not affect results.
STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # A refresh generates a few hundred classes, many of them more than once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs about a dozen JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scratch_dir: ContextVar[str | None] = ContextVar("scratch", default=None)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings that the jobs rely on to an existing session.

    If the shuffle partition count is unset, it is derived from the number of cores.
    """
    for key, value in RUNTIME_CONFIG.items():
        spark.conf.set(key, value)
    if spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        num_cores = spark.sparkContext.defaultParallelism
        num_partitions = num_cores if _is_local(spark) else max(3 * num_cores, 200)
        spark.conf.set("spark.sql.shuffle.partitions", num_partitions)
    return spark


def start(builder: SparkSession.Builder | None = None) -> SparkSession:
    """Get or create a session with the startup and runtime settings, using ``builder`` if given."""
    builder = builder or SparkSession.builder.appName("skyledger")
    return configure_session(builder.config(map=STARTUP_CONFIG).getOrCreate())


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can see.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="skyledger-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique working directory path under the shared directory."""
    return f"{_scratch_dir.get() or get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialized(df: DataFrame, options: Mapping[str, Any] | None = None) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back, so it survives executor loss.

    Unlike a checkpoint, this allows column pruning, and joins are planned from the actual size
    rather than from an estimate, which repeated self-joins would compound without limit.
    """
    path = new_work_dir(df.sparkSession, "table")
    df.write.options(**options or {}).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Redirect working directories and intermediate tables to a directory deleted on exit."""
    with Location(spark, get_shared_dir(spark)).staging() as staging_dir:
        token = _scratch_dir.set(staging_dir.path)
        try:
            yield
        finally:
            _scratch_dir.reset(token)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each action in this context finishes.

    A job that materializes each of many passes then needs shuffle space only for the largest.
    """
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(config_key)
    spark.conf.set(config_key, True)
    try:
        yield
    finally:
        spark.conf.set(config_key, previous_value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    # Each wrapper gets its own copy of the caller's job group and other local properties.
    wrapped_actions = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=16) as pool:
        futures = [
            pool.submit(copy_context().run, action) for action in wrapped_actions
        ]
        return [future.result() for future in futures]
