"""A plays table whose small batches can be compacted into a few files sorted by time."""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunelens.operators.joins import lookup_join
from tunelens.operators.sliced_window import number_rows
from tunelens.sources.inputs import create_empty_df
from tunelens.sources.tables import AppendTable, NumberedDirectories

USUAL_FILE_ROWS = 600_000
MOST_FILE_ROWS = 1_000_000


class CompactionReport(NamedTuple):
    """File and row counts of the whole table before and after a compaction."""

    files_before: int
    rows_before: int
    files_after: int
    rows_after: int


class CompactableTable(AppendTable):
    """An append-only table that supports small-file compaction.

    A ``batch=upto-N`` directory replaces all batches since the previous compaction, up to N. It is
    committed with an atomic rename, after which readers skip the replaced batches. They therefore
    see each row exactly once, even if a compaction is interrupted. The writer can keep appending
    during a compaction, as long as its batch ids increase.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType) -> None:
        super().__init__(spark, root, schema)
        self.merged = NumberedDirectories(spark, root, "batch", prefix="upto-")

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Append a batch, unless it has already been committed or compacted."""
        if batch is None:
            batch = (
                max([*self.batches.numbers(), *self.merged.numbers()], default=-1) + 1
            )
        if not self.merged.reached(batch):
            super().append(df, batch)

    def has_batches(self) -> bool:
        """Return whether the table has any batches, compacted or not."""
        return bool(self._folders())

    def read(self) -> DataFrame:
        """Read all rows, skipping batches that a compaction has replaced."""
        paths = self._folders()
        if not paths:
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def compact(self) -> CompactionReport:
        """Compact the batches since the last compaction, sorted by ``played_at`` with nulls last.

        The replaced batches are retired; see :meth:`NumberedDirectories.retire`.
        """
        size_before = self._size()
        if pending_batches := self._unmerged(
            self.batches.numbers(), self.merged.numbers()
        ):
            df = self.read_batches(pending_batches)
            # Also sort by the id (first column), so plays with the same timestamp can span files.
            sort_cols = F.asc_nulls_last("played_at"), self._schema.names[0]
            num_files = max(math.ceil(df.count() / USUAL_FILE_ROWS), 1)
            sorted_df = df.repartitionByRange(
                num_files, *sort_cols
            ).sortWithinPartitions(*sort_cols)
            writer = sorted_df.write.option("maxRecordsPerFile", MOST_FILE_ROWS)
            self.merged.commit(writer.parquet, pending_batches[-1])
        batches = self.batches.numbers()
        for batch in set(batches).difference(
            self._unmerged(batches, self.merged.numbers())
        ):
            self.batches.retire(batch)
        return CompactionReport(*size_before, *self._size())

    def read_with_file_numbers(self) -> DataFrame:
        """Read all rows with ``file_no``, the 1-based index of their file in table order."""
        if not self.has_batches():
            return self.read().withColumn("file_no", F.lit(0))
        df = self.read().select("*", F.col("_metadata.file_path").alias("path"))
        regex = r"batch=(?:upto-)?(-?\d+)/part-(\d+)-.*c(\d+)\."
        sort_key = F.array(
            *(F.regexp_extract("path", regex, n).cast("bigint") for n in (1, 2, 3))
        )
        files_df = df.select("path").distinct().withColumn("place", sort_key)
        numbered_df = lookup_join(
            df, number_rows(files_df, ["place"], "file_no"), ["path"]
        )
        return numbered_df.select(*self._schema.names, F.col("file_no").cast("int"))

    def _folders(self) -> list[str]:
        # List the batches first, so a compaction between the two listings cannot hide any rows.
        batches = self.batches.numbers()
        compacted = self.merged.numbers()
        pending_batches = self._unmerged(batches, compacted)
        return [
            *map(self.merged.path, compacted),
            *map(self.batches.path, pending_batches),
        ]

    def _size(self) -> tuple[int, int]:
        df = self.read()
        return len(df.inputFiles()), df.count()

    @staticmethod
    def _unmerged(batches: list[int], compacted: list[int]) -> list[int]:
        return [batch for batch in batches if not compacted or batch > compacted[-1]]
