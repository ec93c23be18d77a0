"""Time arithmetic that is independent of the session time zone and daylight saving time."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tunelens.functions.columns import ColumnOrName, as_column

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Reporting time zone: India Standard Time.
LOCAL_OFFSET = timedelta(hours=5, minutes=30)
LOCAL_ZONE_LABEL = "IST"

# Epoch seconds of 0001-01-01 00:00:00 and of 9999-12-31 23:59:59.
FIRST_EPOCH_SECOND = -62_135_596_800
LAST_EPOCH_SECOND = 253_402_300_799

# The music service's timestamp format, e.g. 2026-04-12T06:13:18.151Z.
SERVICE_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{1,6}Z\z"


def micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def interval_text(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for triggers, watermarks and time windows."""
    return f"{micros(duration)} microseconds"


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def gap_exceeds(start: ColumnOrName, end: ColumnOrName, max_gap: timedelta) -> Column:
    """Return whether ``end`` is more than ``max_gap`` after ``start``; null if either is null."""
    return micros_between(start, end) > micros(max_gap)


def period_index(instant: ColumnOrName, period: timedelta) -> Column:
    """Return the number of whole periods between the epoch and ``instant``."""
    return F.floor(F.unix_seconds(instant) / period.total_seconds())


def period_start(instant: ColumnOrName, period: timedelta) -> Column:
    """Floor ``instant`` to a multiple of ``period`` since the epoch."""
    return F.timestamp_seconds(period_index(instant, period) * (period // SECOND))


def utc_date(instant: ColumnOrName) -> Column:
    """Return the UTC date of ``instant``."""
    return F.date_from_unix_date(period_index(instant, DAY).cast("int"))


def week_start(date: ColumnOrName) -> Column:
    """Return the Monday of the week containing ``date``."""
    return F.date_sub(date, F.weekday(date))


def utc_week(instant: ColumnOrName) -> Column:
    """Return the Monday of the UTC week containing ``instant``."""
    return week_start(utc_date(instant))


def local_hour(instant: ColumnOrName, offset: timedelta = LOCAL_OFFSET) -> Column:
    """Return the hour of day (0 to 23) at the given UTC ``offset``."""
    hours = F.floor((F.unix_seconds(instant) + offset // SECOND) / HOUR.total_seconds())
    return F.pmod(hours, F.lit(24)).cast("int")


def to_local_timestamp(
    instant: ColumnOrName, offset: timedelta = LOCAL_OFFSET
) -> Column:
    """Convert ``instant`` to a local ``timestamp_ntz`` at the given UTC ``offset``."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant) + micros(offset), epoch
    )


def utc_text(instant: ColumnOrName) -> Column:
    """Format ``instant`` as yyyy-MM-dd HH:mm:ss in UTC."""
    return to_local_timestamp(period_start(instant, SECOND), timedelta(0)).cast(
        "string"
    )


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp, truncating toward zero.

    Values that are not finite or fall outside the years 1 to 9999 become null.
    """
    secs = as_column(seconds).try_cast("bigint")
    return F.timestamp_seconds(
        F.when(secs.between(FIRST_EPOCH_SECOND, LAST_EPOCH_SECOND), secs)
    )


def to_epoch_seconds(instant: ColumnOrName) -> Column:
    """Convert ``instant`` to decimal epoch seconds with microsecond precision."""
    return F.unix_micros(instant).cast("decimal(19,0)") * F.lit(Decimal("0.000001"))


def parse_service_time(text: ColumnOrName) -> Column:
    """Parse a music service timestamp; null if invalid or not in the service's exact format."""
    text = as_column(text)
    return F.when(text.rlike(SERVICE_TIME_PATTERN), text.try_cast("timestamp"))
