"""Skew-resistant window functions that split hot keys across tasks.

Spark sorts each window partition in a single task, which AQE does not split. :class:`SlicedWindow`
range-partitions the rows of each hot key into slices, evaluates the window per slice, and joins in
the boundary row or aggregate that each slice needs from the others. The result is identical to
that of a plain window. When there are no hot keys, the query plan is just the plain window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tunelens.functions.columns import ColumnOrName, as_column, zero_if_null
from tunelens.operators.joins import lookup_join
from tunelens.operators.slicing import SLICE_COL, Slicing

_CARRY = "_carry"
_NEIGHBOUR = "_neighbour"


@dataclass(frozen=True)
class SlicedWindow:
    """A window partitioned by ``keys`` and sorted by ``order_by``, ascending with nulls first.

    ``order_by`` must be unique within each key. Methods add columns and can be chained, and
    :attr:`rows` returns the result::

        SlicedWindow.over(tracks, ["artist"], ["played_at", "id"]).lag(before="played_at").rows

    The full rows are shuffled and sorted once for the whole chain. Each step adds one pass
    over a few columns of the hot-key rows.
    """

    _frame: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]
    _slicing: Slicing | None
    _is_shuffled: bool = False

    @classmethod
    def over(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        spread_like: DataFrame | None = None,
    ) -> Self:
        """Create a window over ``df``, scanning its key and sort columns to detect hot keys.

        If ``df`` is expensive to compute, pass a cheaper DataFrame with a similar distribution of
        key and sort columns as ``spread_like``.
        """
        slicing = Slicing.of(df if spread_like is None else spread_like, keys, order_by)
        return cls(slicing.assign(df) if slicing else df, keys, order_by, slicing)

    @property
    def rows(self) -> DataFrame:
        """The resulting DataFrame, including all columns added by the chain."""
        return self._frame.drop(SLICE_COL)

    def lag(self, **values: ColumnOrName) -> Self:
        """Add one column per keyword argument with its value from the key's previous row."""
        return self._with_neighbour(values, F.lag, F.max_by)

    def lead(self, **values: ColumnOrName) -> Self:
        """Add one column per keyword argument with its value from the key's next row."""
        return self._with_neighbour(values, F.lead, F.min_by)

    def row_number(self, output_col: str) -> Self:
        """Add a 1-based, 64-bit row number within each key."""
        return self.running(sums={output_col: F.lit(1)})

    def running(
        self,
        sums: Mapping[str, ColumnOrName] | None = None,
        maxima: Mapping[str, ColumnOrName] | None = None,
    ) -> Self:
        """Add running sums and maxima within each key, up to and including the current row.

        Nulls are ignored. With no non-null values, the sum is 0 and the maximum is null.
        """
        agg_specs = [
            (name, zero_if_null(value), F.sum, _add)
            for name, value in (sums or {}).items()
        ]
        agg_specs += [
            (name, value, F.max, F.greatest) for name, value in (maxima or {}).items()
        ]
        running_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        df = self._shuffled().withColumns(
            {
                name: agg_fn(value).over(running_window)
                for name, value, agg_fn, _ in agg_specs
            }
        )
        if self._slicing:
            slice_aggs = self._per_slice(
                *(agg_fn(value).alias(name) for name, value, agg_fn, _ in agg_specs)
            )
            preceding_slices = self._across_slices().rowsBetween(
                Window.unboundedPreceding, -1
            )
            carry = F.struct(
                *(
                    agg_fn(name).over(preceding_slices).alias(name)
                    for name, _, agg_fn, _ in agg_specs
                )
            )
            df = self._with_carry(df, slice_aggs, carry).withColumns(
                {
                    name: merge_fn(F.col(name), F.col(_CARRY)[name])
                    for name, _, _, merge_fn in agg_specs
                }
            )
        return replace(self, _frame=df.drop(_CARRY), _is_shuffled=True)

    def _with_neighbour(
        self,
        values: Mapping[str, ColumnOrName],
        offset_fn: Callable[[ColumnOrName], Column],
        boundary_fn: Callable[[Column, Column], Column],
    ) -> Self:
        payload = F.struct(
            *(as_column(value).alias(name) for name, value in values.items())
        )
        df = self._shuffled().withColumn(
            _NEIGHBOUR, offset_fn(payload).over(self._within_slice())
        )
        neighbour = F.col(_NEIGHBOUR)
        if self._slicing:
            boundary_rows = self._per_slice(
                boundary_fn(payload, F.struct(*self._order)).alias("edge")
            )
            df = self._with_carry(
                df, boundary_rows, offset_fn("edge").over(self._across_slices())
            )
            neighbour = F.coalesce(_NEIGHBOUR, _CARRY)
        df = df.withColumns({name: neighbour[name] for name in values})
        return replace(self, _frame=df.drop(_NEIGHBOUR, _CARRY), _is_shuffled=True)

    def _shuffled(self) -> DataFrame:
        if self._slicing and not self._is_shuffled:
            return self._slicing.shuffle(self._frame)
        return self._frame

    def _slice_key(self) -> Sequence[str]:
        return [*self._keys, SLICE_COL] if self._slicing else self._keys

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self._slice_key()).orderBy(*self._order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self._keys).orderBy(SLICE_COL)

    def _per_slice(self, *aggregates: Column) -> DataFrame:
        hot_rows = self._frame.filter(self._slicing.is_hot())
        return hot_rows.groupBy(*self._slice_key()).agg(*aggregates)

    def _with_carry(
        self, df: DataFrame, slice_aggs: DataFrame, carry: Column
    ) -> DataFrame:
        """Join each slice's carry-over value to its rows. ``MAX_SLICES`` bounds the broadcast."""
        carry_df = slice_aggs.select(*self._slice_key(), carry.alias(_CARRY))
        return lookup_join(df, F.broadcast(carry_df), self._slice_key())


def number_rows(df: DataFrame, order_by: Sequence[str], output_col: str) -> DataFrame:
    """Add a global 1-based row number by ``order_by``. Partitions and output files keep that order."""
    return SlicedWindow.over(df, [], order_by).row_number(output_col).rows


def _add(own: Column, carried: Column) -> Column:
    return own + zero_if_null(carried)
