"""Publish all panels atomically, so readers see a consistent snapshot of the plays table."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.functions.times import to_local_timestamp
from tunelens.plans.dashboard.panels import curve_points
from tunelens.plans.dashboard.summary import DashboardSummary
from tunelens.session import run_concurrently
from tunelens.sources.tables import NumberedDirectories


class Dashboard:
    """Versioned dashboard panels, stored as Parquet under ``location/version=N/<panel>``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.versions = NumberedDirectories(spark, location, "version")
        self._spark = spark

    def refresh(self, tracks: DataFrame) -> None:
        """Compute and publish all seven panels.

        ``tracks`` must return the same rows on every evaluation. A file-backed DataFrame does,
        because its file listing is fixed when it is created.
        """
        with DashboardSummary.of(tracks).cached() as summary:
            self.publish(summary.panels(curve_points(tracks)))

    def publish(
        self, panels: Mapping[str, DataFrame], version: int | None = None
    ) -> None:
        """Atomically replace the previous panels. Idempotent for a given ``version``.

        Adds a ``refreshed`` timestamp panel so that readers can detect a stalled job.
        """
        now = F.current_timestamp()
        time_cols = now.alias("refreshed_at"), to_local_timestamp(now).alias(
            "local_time"
        )
        panels = {
            **panels,
            "refreshed": self._spark.range(1, numPartitions=1).select(*time_cols),
        }

        def write_panels(staging_dir: str) -> None:
            writes = (
                partial(panels[name].write.parquet, f"{staging_dir}/{name}")
                for name in panels
            )
            run_concurrently(self._spark, *writes)

        self.versions.commit(write_panels, version)
        self.versions.prune()

    def version(self) -> int:
        """Return the latest published version number."""
        version = self.versions.newest()
        if version is None:
            raise FileNotFoundError(
                f"no dashboard has been published at {self.versions.root}"
            )
        return version

    def has_panel(self, name: str, version: int) -> bool:
        """Return whether the given version contains the named panel."""
        return self.versions.files.exists(f"{self.versions.path(version)}/{name}")

    def panel(self, name: str, version: int | None = None) -> DataFrame:
        """Read a panel or the overview from the given version, defaulting to the latest."""
        version_dir = self.versions.path(self.version() if version is None else version)
        return self._spark.read.parquet(f"{version_dir}/{name}")
