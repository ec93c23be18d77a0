"""Top-k and first/last row selection, global or per group, without sorting a group in one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelens.functions.columns import ColumnOrName


def ranking_order(metric_col: str, name_col: str) -> list[Column]:
    """Return the chart sort order: ``metric_col`` descending, ``name_col`` ascending, nulls last."""
    return [F.desc(metric_col), F.asc_nulls_last(name_col)]


def top_k(
    df: DataFrame, k: int, order_by: Sequence[ColumnOrName], per: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows of each ``per`` group, with a 1-based ``position``.

    Each task keeps only its local top ``k`` per group before the shuffle, so hot groups stay small.
    """
    if not per:
        df = df.orderBy(*order_by).limit(k)
    position = F.row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    *aggregates: Column
) -> DataFrame:
    """Return the first row per key by ``order_by``, plus any ``aggregates`` over the key's rows.

    Uses an aggregation rather than a window, so hot keys are reduced map-side before the shuffle.
    """
    return _one_per_key(df, keys, order_by, F.min_by, aggregates)


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    *aggregates: Column
) -> DataFrame:
    """Return the last row per key by ``order_by``. See :func:`first_per_key`."""
    return _one_per_key(df, keys, order_by, F.max_by, aggregates)


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    select_fn: Callable[[Column, Column], Column],
    aggregates: Sequence[Column],
) -> DataFrame:
    payload = F.struct(*(name for name in df.columns if name not in keys))
    aggregated = df.groupBy(*keys).agg(
        select_fn(payload, F.struct(*order_by)).alias("_row"), *aggregates
    )
    return aggregated.select("*", "_row.*").drop("_row")
