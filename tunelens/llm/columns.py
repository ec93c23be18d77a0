"""Column helpers shared by the corpus operators."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelens.functions.columns import ColumnOrName, as_column, evaluate_once


def text_or_empty(text: ColumnOrName) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(as_column(text).cast("string")), F.lit(""))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def scratch_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Evaluate a struct once per row and append its fields, replacing columns of the same name."""
    name = scratch_name(df, "fields")
    df = evaluate_once(df, name, fields)
    return df.drop(*df.schema[name].dataType.names).select("*", f"{name}.*").drop(name)
