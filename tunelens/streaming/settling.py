"""Base class for jobs that cannot retract output, and so must read any backlog before emitting."""

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tunelens.plans.messages.intake import TRIGGER_INTERVAL
from tunelens.sources.tables import AppendTable, NumberedDirectories
from tunelens.streaming.job import StreamJob


class BufferedStreamJob(StreamJob):
    """Buffers micro-batches in the ``inbox`` table and processes them only once caught up.

    A backlog can therefore be batched and ordered arbitrarily. A running job processes the inbox
    after every batch and withholds results that out-of-order rows could still change. A bounded run
    ends with a final flush.

    Each processing pass is a numbered *step*. Markers are committed before it writes anything and
    after it completes, so an interrupted step is replayed over the same rows before any later step.
    """

    def __init__(self, spark: SparkSession, job_dir: str, inbox: StructType) -> None:
        super().__init__(spark, job_dir)
        self.inbox = AppendTable(spark, f"{self.home}/inbox", inbox)
        self._begun = NumberedDirectories(spark, f"{self.home}/steps", "begun")
        self._done = NumberedDirectories(spark, f"{self.home}/steps", "done")
        self._has_backlog = False

    @abstractmethod
    def intake(self, *streams: DataFrame) -> DataFrame:
        """Transform the input streams to match the inbox schema."""

    @abstractmethod
    def settle(self, df: DataFrame, step: int, is_final: bool) -> None:
        """Process new rows against the state from before ``step``, and commit under ``step``."""

    def writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        return {"inbox": self.each_batch(self.intake(*streams), self._file)}

    def run(
        self, *streams: DataFrame, every: timedelta | None = TRIGGER_INTERVAL
    ) -> None:
        """Buffer and process the backlog, then keep running unless ``every`` is None."""
        self._has_backlog = True
        try:
            super().run(*streams, every=None)
        finally:
            self._has_backlog = False
        self._settle_inbox(is_final=every is None)
        if every is not None:
            super().run(*streams, every=every)

    def _file(self, batch_df: DataFrame, batch_id: int) -> None:
        self.inbox.append(batch_df, batch_id)
        if not self._has_backlog:
            self._settle_inbox(is_final=False)

    def _settle_inbox(self, is_final: bool) -> None:
        if (last_started_step := self._begun.newest()) is not None:
            self._take_step(last_started_step)
        if (batch_id := self.inbox.batches.newest()) is not None:
            self._take_step(2 * batch_id + is_final)
            self.inbox.batches.prune()

    def _take_step(self, step: int) -> None:
        last_completed_step = self._done.newest()
        if last_completed_step is not None and last_completed_step >= step:
            return
        first_batch = 0 if last_completed_step is None else last_completed_step // 2 + 1
        last_batch, is_final = divmod(step, 2)
        self._note(self._begun, step)
        df = self.inbox.read_batches(range(first_batch, last_batch + 1))
        self.settle(df, step, bool(is_final))
        self._note(self._done, step)

    @staticmethod
    def _note(markers: NumberedDirectories, step: int) -> None:
        markers.commit(markers.files.make_folder, step)
        markers.prune()
