"""String trimming and display formatting for numbers and timestamps."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tunelens.functions.columns import ColumnOrName
from tunelens.functions.scores import finite_or_null
from tunelens.functions.times import LOCAL_OFFSET, LOCAL_ZONE_LABEL, to_local_timestamp

WHITE_SPACE = " \t\r\n"


def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces, tabs and line breaks from ``text``."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def two_decimals(value: ColumnOrName) -> Column:
    """Format a number to two decimal places, rounding half to even; null if not finite."""
    return F.translate(F.format_number(finite_or_null(value), 2), ",", "")


def clock_text(
    instant: ColumnOrName,
    offset: timedelta = LOCAL_OFFSET,
    zone_label: str = LOCAL_ZONE_LABEL,
) -> Column:
    """Format a timestamp in local time, e.g. '09 Mar 07:05 IST'."""
    ts = to_local_timestamp(instant, offset)
    parts = (F.day(ts), F.monthname(ts), F.hour(ts), F.minute(ts), F.lit(zone_label))
    return F.when(ts.isNotNull(), F.format_string("%02d %s %02d:%02d %s", *parts))
