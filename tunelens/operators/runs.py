"""Single-pass, skew-resistant detection of consecutive runs of rows (gaps and islands)."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tunelens.functions.columns import is_true
from tunelens.operators.slicing import SLICE_COL, Slicing

RunPredicate = Callable[[Column, Column], Column]


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    is_same_run: RunPredicate,
    spread_like: DataFrame | None = None,
) -> DataFrame:
    """Return one row per run with its keys, ``first``, ``last`` and ``next`` rows, and ``length``.

    ``is_same_run`` takes two adjacent rows as structs and returns whether they belong to one run.
    ``order_by`` and ``spread_like`` work as in ``SlicedWindow.over``. For hot keys, runs are found
    per slice. Only a slice's first and last runs can cross a boundary, so only those are merged.
    """
    slicing = Slicing.of(df if spread_like is None else spread_like, keys, order_by)
    row = F.struct(*(name for name in df.columns if name not in keys))
    partition_cols = [*keys, SLICE_COL] if slicing else keys
    partitioned = slicing.shuffle(slicing.assign(df)) if slicing else df
    window = Window.partitionBy(*partition_cols).orderBy(*order_by)
    initial_run_cols = {
        "first": row,
        "last": row,
        "next": F.lead(row).over(window),
        "length": F.lit(1),
    }
    runs = _merge_partial_runs(
        partitioned.withColumns(initial_run_cols),
        window,
        is_same_run,
        is_adjacent=F.lit(True),
    )
    if slicing:
        is_interior = ~F.col("is_head") & F.isnotnull("next")
        with_merge_group = runs.withColumn(
            "meeting", F.when(is_interior, F.col(SLICE_COL))
        )
        merge_window = Window.partitionBy(*keys, "meeting").orderBy(*order_by)
        with_next = with_merge_group.withColumn(
            "next", F.coalesce("next", F.lead("first").over(merge_window))
        )
        runs = _merge_partial_runs(
            with_next, merge_window, is_same_run, is_adjacent=F.col("is_head")
        )
    return runs.select(*keys, "first", "last", "next", "length")


def _merge_partial_runs(
    partial_runs: DataFrame,
    window: WindowSpec,
    is_same_run: RunPredicate,
    is_adjacent: Column,
) -> DataFrame:
    """Merge each partial run with the previous one if they are adjacent and part of the same run.

    Only the last row of each merged run is kept. ``is_head`` flags the first run in each window
    partition.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first, length = F.col("first"), F.col("length")
    is_run_start = ~is_true(
        is_adjacent & is_same_run(F.lag("last").over(window), first)
    )
    flagged = partial_runs.withColumns(
        {"opens": is_run_start, "through": F.sum(length).over(running_window)}
    )
    run_start = F.when(
        F.col("opens"), F.struct(first, (F.col("through") - length).alias("before"))
    )
    with_start = flagged.withColumn(
        "start", F.last(run_start, ignorenulls=True).over(running_window)
    )
    return with_start.filter(
        ~is_true(is_same_run(F.col("last"), F.col("next")))
    ).withColumns(
        {
            "first": F.col("start.first"),
            "length": F.col("through") - F.col("start.before"),
            "is_head": F.col("start.before") == 0,
        }
    )
