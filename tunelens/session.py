"""Spark session setup and the shared directory for intermediate job results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

SHARED_DIR_KEY = "spark.checkpoint.dir"

# These settings apply only when the library creates the session itself.
STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every expression takes longer than planning most queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch generates more classes than the default codegen cache can hold for the next.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Used unless overridden by the cluster or spark-submit. These settings do not affect results.
DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike Spark's default timestamp encoding, this one has min/max statistics for pruning.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def build_session(app_name: str = "tunelens") -> SparkSession:
    """Get or create a Spark session and apply defaults for any unset config keys."""
    builder = SparkSession.builder.appName(app_name).config(map=STARTUP_CONFIG)
    spark = SparkSession.getActiveSession() or builder.getOrCreate()
    for key, value in DEFAULT_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, with a minimum of one per core."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        int(initial_partitions or shuffle_partitions),
        spark.sparkContext.defaultParallelism,
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory that all executors can access and that survives executor loss.

    It must be configured on a cluster. Only local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tunelens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_workspace_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory for the output of one job run."""
    return f"{get_shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so they survive executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, so small jobs do not leave executors idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
