"""Ranges, defaults and distance calculations for the four mood scores."""

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tunelens.functions.columns import ColumnOrName, as_column, is_true
from tunelens.schemas import AUDIO_FEATURES

# Fallback scores, applied as a set when a song cannot be scored.
DEFAULT_SCORES = {"valence": 0.5, "energy": 0.5, "danceability": 0.5, "tempo": 100.0}

# Expected inclusive range of each score. These ranges are not enforced.
SCORE_RANGES = {
    "valence": (0.0, 1.0),
    "energy": (0.0, 1.0),
    "danceability": (0.0, 1.0),
    "tempo": (60.0, 180.0),
}


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(value)
    return F.when(F.abs(value) < float("inf"), value)


def scores_or_defaults(is_valid: Column) -> dict[str, Column]:
    """Return the row's four scores if ``is_valid``, otherwise all four defaults; never a mix."""
    return {
        name: F.when(is_valid, F.col(name)).otherwise(F.lit(default).cast("float"))
        for name, default in DEFAULT_SCORES.items()
    }


def has_default_scores() -> Column:
    """Return whether all four scores exactly equal their defaults; never null."""
    return reduce(
        and_, (F.col(name).eqNullSafe(value) for name, value in DEFAULT_SCORES.items())
    )


def has_null_score() -> Column:
    """Return whether any of the four scores is null."""
    return reduce(or_, (F.col(name).isNull() for name in AUDIO_FEATURES))


def out_of_range(*names: str) -> Column:
    """Return whether any of the named scores is NaN or out of range. Null scores are ignored."""
    return is_true(
        reduce(or_, (~F.col(name).between(*SCORE_RANGES[name]) for name in names))
    )


def mood_point() -> Column:
    """Return the four scores as a vector, min-max scaled from their expected ranges to [0, 1]."""
    return F.array(
        *(
            (F.col(name).cast("double") - low) / (high - low)
            for name, (low, high) in SCORE_RANGES.items()
        )
    )


def mood_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Euclidean distance between two mood points."""
    deltas = [
        as_column(left)[axis] - as_column(right)[axis]
        for axis in range(len(AUDIO_FEATURES))
    ]
    return F.sqrt(sum(delta * delta for delta in deltas))
