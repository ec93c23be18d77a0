"""Late message detection and watermark tracking.

Spark's watermarks follow the maximum event time, so one device with a fast clock would make all
other messages late. These rules use the log append time instead.
"""

import json
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.functions.times import HOUR, gap_exceeds, micros
from tunelens.schemas import PLAY_MESSAGES_SCHEMA, TIME, build_schema
from tunelens.sources.tables import NumberedDirectories

ALLOWED_LATENESS = HOUR
# How long a running job waits for out-of-order rows by default.
DEFAULT_WATERMARK_DELAY = timedelta(minutes=1)
# A partition with no new rows that lags the latest by this much does not hold back the watermark.
IDLE_TIMEOUT = HOUR

LATE_MESSAGE_SCHEMA = build_schema(PLAY_MESSAGES_SCHEMA, played_at=TIME)

_IDLE_TIMEOUT_MICROS = micros(IDLE_TIMEOUT)
_WATERMARK_FILE = "clock.json"


def is_late() -> Column:
    """Return whether the delay from play time to log append time exceeds the allowed lateness."""
    return gap_exceeds("played_at", "appended_at", ALLOWED_LATENESS)


class FeedWatermark:
    """A persisted, monotonic watermark: the time up to which a feed is considered complete.

    The maximum timestamp is tracked per partition. The watermark is the minimum of these across
    non-idle partitions, minus ``watermark_delay``. At the end of the input no more rows are
    expected, so it advances to the maximum timestamp across all partitions.
    """

    def __init__(
        self, spark: SparkSession, location: str, watermark_delay: timedelta
    ) -> None:
        self._versions = NumberedDirectories(spark, location, "version")
        self._patience = watermark_delay

    def advance(
        self, df: DataFrame, time_col: str, partition: Column, step: int, is_final: bool
    ) -> Column:
        """Update and persist the watermark from a step's rows, and return its new value."""
        by_partition = df.groupBy(partition.cast("string")).agg(
            F.max(F.unix_micros(time_col))
        )
        updates = dict(by_partition.collect())
        state = self._state_before(step)
        max_times = state["newest"]
        max_times |= {
            part: max(ts, max_times.get(part, ts)) for part, ts in updates.items()
        }
        latest_ts = max(max_times.values())
        active_times = (
            ts
            for part, ts in max_times.items()
            if part in updates or latest_ts - ts < _IDLE_TIMEOUT_MICROS
        )
        candidate = (
            latest_ts if is_final else min(active_times) - micros(self._patience)
        )
        state["reading"] = max(candidate, state.get("reading", candidate))

        def write_state(staging_dir: str) -> None:
            self._versions.files.write_text(
                f"{staging_dir}/{_WATERMARK_FILE}", json.dumps(state)
            )

        self._versions.commit(write_state, step)
        self._versions.prune()
        return F.timestamp_micros(F.lit(state["reading"]))

    def time_before(self, step: int) -> Column:
        """Return the watermark before ``step``, or null for the first step."""
        return F.timestamp_micros(
            F.lit(self._state_before(step).get("reading")).cast("bigint")
        )

    def _state_before(self, step: int) -> dict:
        version = self._versions.newest(before=step)
        if version is None:
            return {"newest": {}}
        location = f"{self._versions.path(version)}/{_WATERMARK_FILE}"
        return json.loads(self._versions.files.read_text(location))
