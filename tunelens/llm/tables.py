"""Helpers for reading corpus tables and materialising intermediate tables in shared storage."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.session import make_workspace_path
from tunelens.sources.files import FileSystem
from tunelens.sources.inputs import get_table_path

MAX_BROADCAST_BYTES = 32 * 2**20

Store = Callable[[DataFrame, str], DataFrame]

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from ``data_dir``.

    ``name`` is one of ``documents``, ``labels``, ``pages``, ``embeddings``, ``benchmark`` or
    ``conversations``.
    """
    return spark.read.parquet(get_table_path(data_dir, name))


def store(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to a new table in the shared workspace and read it back.

    This truncates the lineage, so losing an executor does not trigger upstream recomputation. The
    upstream shuffle files are no longer needed, so Spark is configured to delete them immediately.
    """
    return _write_and_reload(rows, make_workspace_path(rows.sparkSession, name))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a :func:`store` variant for temporary tables, each of which needs a unique name.

    The tables are written to a new directory that is deleted when the block exits, even on error.
    DataFrames used after the block must therefore not depend on them.
    """
    scratch_dir = make_workspace_path(spark, "scratch")
    try:
        yield lambda rows, name: _write_and_reload(rows, f"{scratch_dir}/{name}")
    finally:
        FileSystem(spark, scratch_dir).remove(scratch_dir)


def broadcast_if_small(
    rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Measure the JSON size of ``rows`` and add a broadcast hint if it is at most ``max_bytes``."""
    size_bytes = rows.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return F.broadcast(rows) if (size_bytes or 0) <= max_bytes else rows


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)
