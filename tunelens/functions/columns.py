"""Small helpers for working with columns."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def all_not_null(*column_names: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this allows predicate pushdown."""
    return reduce(and_, map(F.isnotnull, column_names))


def is_distinct_from(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return a null-safe inequality check, equivalent to SQL ``IS DISTINCT FROM``."""
    return ~as_column(left).eqNullSafe(as_column(right))


def is_true(condition: ColumnOrName) -> Column:
    """Return ``condition``, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def zero_if_null(column: ColumnOrName) -> Column:
    """Return ``column`` with nulls replaced by 0."""
    return F.coalesce(column, F.lit(0))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match ``schema``."""
    return df.select(*(F.col(field.name).cast(field.dataType) for field in schema))


def evaluate_once(df: DataFrame, column_name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however often it is referenced downstream.

    Catalyst pushes a filter below a projection by inlining the projected expression, which would
    re-parse a JSON string for every reference. Wrapping it in a generator blocks this pushdown.
    """
    return df.withColumn(column_name, F.explode(F.array(expr)))
