"""Range partitioning of hot keys into evenly sized slices.

Slice boundaries come from a small sample of the key and sort columns. They affect only load
balancing, never results. Because they use the full sort key, including the tie-breaker, they can
also split a traffic spike within one hour or many duplicates of one play.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, TimestampType

from tunelens.session import get_shuffle_partitions

SLICE_COL = "_slice"

# A key with fewer rows than this is never worth splitting.
MIN_SLICE_ROWS_SETTING = "spark.tunelens.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 25_000

SLICES_PER_PARTITION = 2
# Together these cap the sample size and the number of boundaries, regardless of data size.
MAX_SLICES = 16_384
SAMPLES_PER_SLICE = 32

_SORT_KEY_COL = "_place"


class SliceBoundary(NamedTuple):
    """The upper bound of a hot-key slice: the key hash and the full sort key as JSON."""

    key_hash: int
    place: str


@dataclass(frozen=True)
class Slicing:
    """A partitioning of rows into ``count`` slices, where only hot keys span multiple slices."""

    keys: Sequence[str]
    order: Sequence[str]
    cuts: Sequence[SliceBoundary]
    count: int

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> Self | None:
        """Count and sample ``df`` to choose boundaries. Return None if every key fits in one slice."""
        total_rows = df.count()
        rows_per_slice = _target_rows_per_slice(df.sparkSession, total_rows)
        if total_rows <= rows_per_slice:
            return None
        num_slices = math.ceil(total_rows / rows_per_slice)
        stride = min(SAMPLES_PER_SLICE, int(rows_per_slice))
        sample = (
            df.sample(stride / rows_per_slice, seed=0)
            .select(_build_sort_key(df, keys, order_by))
            .orderBy(_SORT_KEY_COL)
            .limit(2 * stride * num_slices)
            .select(f"{_SORT_KEY_COL}.key_hash", F.to_json(_SORT_KEY_COL))
            .collect()
        )
        by_key = groupby(
            map(SliceBoundary._make, sample), lambda boundary: boundary.key_hash
        )
        boundaries = [
            boundary
            for _, key_samples in by_key
            for boundary in list(key_samples)[stride::stride]
        ]
        return (
            cls(keys, order_by, boundaries, max(num_slices, len(boundaries) + 1))
            if boundaries
            else None
        )

    def is_hot(self) -> Column:
        """Return whether a row's key spans multiple slices."""
        return _key_hash(self.keys).isin(
            sorted({boundary.key_hash for boundary in self.cuts})
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the slice id, which increases with sort order for hot keys. Other keys are hashed."""
        hash_bucket = F.pmod(_key_hash(self.keys), F.lit(self.count)).cast("int")
        slice_id = F.when(self.is_hot(), F.col(SLICE_COL)).otherwise(hash_bucket)
        return self._count_cuts_before(df).withColumn(SLICE_COL, slice_id)

    def shuffle(self, sliced_df: DataFrame) -> DataFrame:
        """Repartition directly by slice id, since hashing would put several slices in one task."""
        return sliced_df.repartitionById(self.count, SLICE_COL)

    def _count_cuts_before(self, df: DataFrame) -> DataFrame:
        """Count the boundaries at or before each row by binary search, one bit per step."""
        df = df.select(
            "*", _build_sort_key(df, self.keys, self.order), F.lit(0).alias(SLICE_COL)
        )
        pivots_schema = ArrayType(df.schema[_SORT_KEY_COL].dataType)
        for bit in reversed(range(len(self.cuts).bit_length())):
            pivots = ",".join(
                boundary.place for boundary in self.cuts[2**bit - 1 :: 2 ** (bit + 1)]
            )
            pivot = F.get(F.from_json(F.lit(f"[{pivots}]"), pivots_schema), SLICE_COL)
            next_bit = F.when(pivot <= F.col(_SORT_KEY_COL), 1).otherwise(0)
            df = df.withColumn(SLICE_COL, 2 * F.col(SLICE_COL) + next_bit)
        return df.drop(_SORT_KEY_COL)


def _key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(0), *keys)


def _build_sort_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    """Build a struct that sorts by key hash, then ``order_by``, and round-trips through JSON."""
    is_timestamp = {
        field.name: isinstance(field.dataType, TimestampType) for field in df.schema
    }
    fields = [
        F.unix_micros(name).alias(name) if is_timestamp[name] else name
        for name in order_by
    ]
    return F.struct(_key_hash(keys).alias("key_hash"), *fields).alias(_SORT_KEY_COL)


def _target_rows_per_slice(spark: SparkSession, total_rows: int) -> float:
    num_slices = min(SLICES_PER_PARTITION * get_shuffle_partitions(spark), MAX_SLICES)
    min_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))
    return max(total_rows / num_slices, min_rows)
