"""Time-based holdout splits, so models are evaluated on rows newer than their training data."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelens.functions.times import micros


class Recency:
    """Measures row age relative to the latest timestamp in a table."""

    def __init__(self, table: DataFrame, timestamp_col: str) -> None:
        self._time = F.unix_micros(timestamp_col)
        self._newest = F.lit(table.agg(F.max(self._time)).first()[0]).cast("bigint")

    def at_least(self, age: timedelta) -> Column:
        """Return whether a row is at least ``age`` old, or null if its timestamp is null."""
        return self._newest - self._time >= micros(age)
