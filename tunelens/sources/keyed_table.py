"""A merge-on-read table with one row per key, where each batch writes only its changed rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunelens.functions.columns import conform_to_schema
from tunelens.operators.joins import lookup_join
from tunelens.operators.ranking import last_per_key
from tunelens.schemas import BOOLEAN, LONG, build_schema
from tunelens.sources.inputs import create_empty_df
from tunelens.sources.tables import NumberedDirectories

# At one batch every 30 seconds, a full snapshot is written about twice an hour.
MAX_DELTAS_PER_SNAPSHOT = 64

_SNAPSHOT_MARKER = "_full-copy"


class KeyedTable:
    """A versioned table stored as deltas (upserts and tombstones) with periodic full snapshots.

    Readers merge the latest snapshot with the deltas after it, which bounds the number of
    directories scanned. Each version is written only once, so batch retries are idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        keys: Sequence[str],
        changes_per_full_copy: int = MAX_DELTAS_PER_SNAPSHOT,
    ) -> None:
        self.versions = NumberedDirectories(spark, root, "version")
        self._spark = spark
        self._schema = schema
        self._stored_schema = build_schema(schema, _version=LONG, _deleted=BOOLEAN)
        self._keys = keys
        self._changes_per_full_copy = changes_per_full_copy

    def upsert(
        self, changes_df: DataFrame, version: int, deleted: Column | bool = False
    ) -> None:
        """Upsert one row per changed key. Rows marked as ``deleted`` delete their key instead."""
        if self.versions.reached(version):
            return
        metadata_cols = {"_version": F.lit(version), "_deleted": F.lit(deleted)}
        df = conform_to_schema(
            changes_df.withColumns(metadata_cols), self._stored_schema
        )
        current_versions = self._current_versions()
        is_snapshot = len(current_versions) > self._changes_per_full_copy
        if is_snapshot:
            df = self._newest(self._scan(current_versions).union(df))

        def write(staging_dir: str) -> None:
            df.write.parquet(staging_dir)
            if is_snapshot:
                self.versions.files.make_folder(f"{staging_dir}/{_SNAPSHOT_MARKER}")

        self.versions.commit(write, version)
        self.versions.prune(in_use=current_versions)

    def read(
        self,
        before: int | None = None,
        where: Column | None = None,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current rows, or the table as it was just before version ``before``.

        ``where`` filters the rows, and ``like`` restricts them with a semi join on its key columns.
        Both apply before versions are merged, so a predicate that holds for one version of a row
        must also hold for all later ones.
        """
        versions = self._current_versions(before)
        df = self._scan(versions)
        if where is not None:
            df = df.filter(where)
        if like is not None:
            df = lookup_join(df, like.distinct(), like.columns, "left_semi")
        df = self._newest(df) if len(versions) > 1 else df.filter(~F.col("_deleted"))
        return df.select(*self._schema.names)

    def add_sums(self, sums_df: DataFrame, version: int) -> None:
        """Add ``sums_df`` (one row per key) to a table whose non-key columns are running totals."""
        existing_df = self.read(before=version, like=sums_df.select(*self._keys))
        totals = (
            F.sum(name).alias(name)
            for name in self._schema.names
            if name not in self._keys
        )
        self.upsert(
            existing_df.unionByName(sums_df).groupBy(*self._keys).agg(*totals), version
        )

    def changes(self, version: int) -> DataFrame:
        """Return the rows inserted or updated in ``version``."""
        df = self._scan([version]).filter(
            (F.col("_version") == version) & ~F.col("_deleted")
        )
        return df.select(*self._schema.names)

    def _current_versions(self, before: int | None = None) -> list[int]:
        versions = []
        for version in reversed(self.versions.numbers()):
            if before is None or version < before:
                versions.append(version)
                if self.versions.files.exists(
                    f"{self.versions.path(version)}/{_SNAPSHOT_MARKER}"
                ):
                    break
        return versions

    def _scan(self, versions: Sequence[int]) -> DataFrame:
        if not versions:
            return create_empty_df(self._spark, self._stored_schema)
        reader = self._spark.read.schema(self._stored_schema)
        return reader.parquet(*map(self.versions.path, versions))

    def _newest(self, df: DataFrame) -> DataFrame:
        return last_per_key(df, self._keys, ["_version"]).filter(~F.col("_deleted"))
