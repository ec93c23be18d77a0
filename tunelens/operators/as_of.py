"""As-of join: match each row to the latest version at or before its timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.functions.columns import all_not_null
from tunelens.operators.sliced_window import SlicedWindow


def join_as_of(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    version_order: Sequence[str],
) -> DataFrame:
    """Add the columns of the latest version as of ``time_col``, or nulls if there is none.

    ``version_order`` must start with the version timestamp and be unique within each key.
    ``id_col`` must be unique and non-null.

    To avoid a fan-out to older versions, both sides are unioned into one sorted timeline per key
    and the latest version is forward-filled. The timelines of hot keys are sliced.
    """
    value_cols = [
        name for name in versions.columns if name not in (*keys, *version_order)
    ]
    changes = versions.select(
        *keys,
        F.col(version_order[0]).alias(time_col),
        F.struct(*version_order, *value_cols).alias("_version"),
    )
    # Versions have a null row id, so they sort before rows with the same timestamp.
    timeline = df.unionByName(
        changes.filter(all_not_null(time_col)), allowMissingColumns=True
    )
    window = SlicedWindow.over(timeline, keys, [time_col, id_col])
    forward_filled = window.running(maxima={"_newest": "_version"}).rows
    return forward_filled.filter(all_not_null(id_col)).select(*df.columns, "_newest.*")
