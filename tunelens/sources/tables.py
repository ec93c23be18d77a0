"""Parquet output tables that stay consistent when a job crashes or is retried.

Every write goes to a hidden staging directory, which is then renamed to a numbered one. This makes
writes atomic for readers, and a write whose number is already committed is skipped. Using the
micro-batch id as that number gives a streaming job exactly-once output.

Like Spark's streaming checkpoints, this requires atomic renames and a single writer per table.
"""

import json
import re
import uuid
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunelens.functions.columns import conform_to_schema
from tunelens.operators.joins import lookup_join
from tunelens.session import run_concurrently
from tunelens.sources.files import FileSystem
from tunelens.sources.inputs import create_empty_df, read_files

# How many of its own latest versions a run retains for in-flight readers.
RETAINED_VERSIONS = 5

_MANIFEST_FILE = "_manifest.json"


class NumberedDirectories:
    """A sequence of write-once directories: ``root/label=0``, ``root/label=1`` and so on."""

    def __init__(
        self, spark: SparkSession, root: str, label: str, prefix: str = ""
    ) -> None:
        self.root = root.rstrip("/")
        self.files = FileSystem(spark, root)
        self._label = label
        self._prefix = prefix
        self._made_here: list[int] = []

    def path(self, number: int) -> str:
        """Return the path of directory ``number``, whether or not it exists yet."""
        return f"{self.root}/{self._label}={self._prefix}{number}"

    def numbers(self) -> list[int]:
        """Return the committed directory numbers in ascending order."""
        values = self.files.labels(self.root, self._label)
        matches = (re.fullmatch(rf"{self._prefix}(-?\d+)", value) for value in values)
        return sorted(int(match[1]) for match in matches if match)

    def newest(self, before: int | None = None) -> int | None:
        """Return the highest committed number (below ``before``, if given), or ``None``."""
        return max(
            (n for n in self.numbers() if before is None or n < before), default=None
        )

    def reached(self, number: int | None) -> bool:
        """Return whether directory ``number`` or a later one has been committed."""
        return number is not None and any(
            committed >= number for committed in self.numbers()
        )

    def commit(self, write: Callable[[str], None], number: int | None = None) -> None:
        """Commit the output of ``write`` as ``number`` (default: the next), unless it exists."""
        if number is None:
            number = max(self.numbers(), default=-1) + 1
        elif self.files.exists(self.path(number)):
            return
        staging_dir = self._hidden("draft")
        write(staging_dir)
        self._adopt(staging_dir, number)

    def commit_each(self, df: DataFrame) -> None:
        """Partition ``df`` by the label column and commit each partition as a new directory."""
        staging_dir = self._hidden("draft")
        df.write.partitionBy(self._label).parquet(staging_dir)
        for number in sorted(map(int, self.files.labels(staging_dir, self._label))):
            self._adopt(f"{staging_dir}/{self._label}={number}", number)
        self.files.remove(staging_dir)

    def prune(self, in_use: Collection[int] = ()) -> None:
        """Delete superseded directories committed by this instance, leaving all others."""
        for number in self._made_here[:-RETAINED_VERSIONS]:
            if number not in in_use:
                self.retire(number)

    def retire(self, number: int) -> None:
        """Delete or hide a superseded directory so that readers no longer see it.

        A directory committed by this instance is deleted. The library never deletes other data, so
        any other directory is renamed to ``_retired-...``, which Parquet readers ignore.
        """
        if number in self._made_here:
            self.files.remove(self.path(number))
            self._made_here.remove(number)
        else:
            self.files.rename(
                self.path(number), self._hidden(f"retired-{self._label}-{number}")
            )

    def _hidden(self, kind: str) -> str:
        return f"{self.root}/_{kind}-{uuid.uuid4().hex}"

    def _adopt(self, staging_dir: str, number: int) -> None:
        self.files.rename(staging_dir, self.path(number))
        self._made_here.append(number)


class AppendTable:
    """An append-only table written in batches. Any Parquet reader can read its root directory."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType) -> None:
        self.batches = NumberedDirectories(spark, root, "batch")
        self._spark = spark
        self._schema = schema

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Append ``df`` as ``batch`` (default: the next), unless that batch already exists."""
        self.batches.commit(conform_to_schema(df, self._schema).write.parquet, batch)

    def append_if_any(self, df: DataFrame, batch: int | None = None) -> None:
        """Like :meth:`append`, but skip empty batches. Useful for sparse side outputs."""
        if not df.isEmpty():
            self.append(df, batch)

    def read(self) -> DataFrame:
        """Read all batches."""
        if not self.batches.files.exists(self.batches.root):
            return create_empty_df(self._spark, self._schema)
        return read_files(self._spark, self.batches.root, self._schema)

    def read_batches(self, batch_ids: Collection[int]) -> DataFrame:
        """Read the given batches, ignoring any that do not exist."""
        paths = [self.batches.path(n) for n in self.batches.numbers() if n in batch_ids]
        if not paths:
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def highest(self, counter_col: str) -> int:
        """Return the maximum of a column that increases across batches; 0 if there are no rows."""
        for batch in reversed(self.batches.numbers()):
            df = read_files(self._spark, self.batches.path(batch), self._schema)
            max_value = df.agg(F.max(counter_col)).first()[0]
            if max_value is not None:
                return max_value
        return 0


class SnapshotTable:
    """A table that writes each version in full, while the previous version stays readable."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType) -> None:
        self.versions = NumberedDirectories(spark, root, "version")
        self._spark = spark
        self._schema = schema

    def replace(
        self,
        df: DataFrame,
        version: int | None = None,
        after: Sequence[Callable[[], None]] = (),
    ) -> None:
        """Write ``df`` as ``version`` (default: the next). It may derive from the previous version.

        The actions in ``after`` run concurrently with the write, which commits only if all succeed.
        """
        writer = conform_to_schema(df, self._schema).write

        def write(staging_dir: str) -> None:
            run_concurrently(self._spark, lambda: writer.parquet(staging_dir), *after)

        if not self.versions.reached(version):
            self.versions.commit(write, version)
            self.versions.prune()

    def upsert(
        self, changes_df: DataFrame, keys: Sequence[str], version: int | None = None
    ) -> None:
        """Upsert ``changes_df`` on ``keys``. It must have one row per key."""
        self.replace(_upsert(self.read(), changes_df, keys), version)

    def read(
        self, before: int | None = None, initial: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest version (below ``before``, if given), falling back to ``initial``."""
        version = self.versions.newest(before)
        if version is not None:
            return read_files(self._spark, self.versions.path(version), self._schema)
        return (
            create_empty_df(self._spark, self._schema) if initial is None else initial
        )


class PartitionedTable:
    """A table in which each version atomically overwrites only the changed partitions.

    ``partition`` computes a row's partition value: a date, number or simple string, never null. The
    values name the ``root/version=N/label=value`` directories, so their cardinality must not grow
    with the row count. Each version's manifest points to the current directory of every partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        partition: Column,
        label: str = "part",
    ) -> None:
        self.versions = NumberedDirectories(spark, root, "version")
        self._spark = spark
        self._schema = schema
        self._label = label
        self._partition = partition.cast("string").alias(label)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of ``df``."""
        return {row[0] for row in df.select(self._partition).distinct().collect()}

    def partition_versions(self) -> dict[str, int]:
        """Map each partition to the version that last wrote it, using the latest manifest."""
        latest_version = self.versions.newest()
        if latest_version is None:
            return {}
        manifest_path = f"{self.versions.path(latest_version)}/{_MANIFEST_FILE}"
        return json.loads(self.versions.files.read_text(manifest_path))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows of the whole table or of the given partitions."""
        paths = [
            f"{self.versions.path(version)}/{self._label}={part}"
            for part, version in self.partition_versions().items()
            if partitions is None or part in partitions
        ]
        if not paths:
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] = (),
        version: int | None = None,
    ) -> None:
        """Overwrite the partitions present in ``df`` and drop any others in ``partitions``."""
        if self.versions.reached(version):
            return
        new_version = (
            max(self.versions.numbers(), default=-1) + 1 if version is None else version
        )
        output_df = conform_to_schema(df, self._schema).select("*", self._partition)
        old_manifest = self.partition_versions()
        manifest = {
            part: old_manifest[part] for part in old_manifest.keys() - set(partitions)
        }

        def write(staging_dir: str) -> None:
            # Rebalancing gives a small partition one file and spreads a large one over many tasks.
            output_df.hint("rebalance", self._label).write.partitionBy(
                self._label
            ).parquet(staging_dir)
            manifest.update(
                dict.fromkeys(
                    self.versions.files.labels(staging_dir, self._label), new_version
                )
            )
            self.versions.files.write_text(
                f"{staging_dir}/{_MANIFEST_FILE}", json.dumps(manifest)
            )

        self.versions.commit(write, new_version)
        self.versions.prune(in_use=set(manifest.values()))

    def upsert(
        self, changes_df: DataFrame, keys: Sequence[str], version: int | None = None
    ) -> None:
        """Upsert ``changes_df`` on ``keys``, which must determine a row's partition."""
        partitions = self.partitions_of(changes_df)
        self.replace(
            _upsert(self.read(partitions), changes_df, keys), partitions, version
        )


def _upsert(
    existing_df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    unchanged_df = lookup_join(existing_df, changes_df.select(*keys), keys, "left_anti")
    return unchanged_df.unionByName(changes_df.select(*existing_df.columns))
