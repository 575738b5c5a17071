"""Date and time expressions that use UTC regardless of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    date_format,
    date_from_unix_date,
    lit,
    pmod,
    substring,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
)

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_LOCAL_DATETIME_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?"
_WITH_OFFSET_PATTERN = _LOCAL_DATETIME_PATTERN + r"(Z|[+-]\d{2}:\d{2})\z"
_WITHOUT_OFFSET_PATTERN = _LOCAL_DATETIME_PATTERN + r"\z"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def date_range(first_day: date, last_day: date) -> list[date]:
    """Return the dates from ``first_day`` to ``last_day``, inclusive."""
    if first_day > last_day:
        raise ValueError(f"The range from {first_day} to {last_day} is empty.")
    return [
        first_day + offset * DAY for offset in range((last_day - first_day).days + 1)
    ]


def parse_timestamp(text: Column | str) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Invalid input yields null.

    The format is validated first because Spark's cast also accepts bare dates, bare years and zone
    names. The cast then rejects out-of-range dates and times.
    """
    text = col(text) if isinstance(text, str) else text
    with_offset = when(text.rlike(_WITH_OFFSET_PATTERN), text).when(
        text.rlike(_WITHOUT_OFFSET_PATTERN), concat(text, lit("Z"))
    )
    return with_offset.try_cast("timestamp")


def parse_local_date(text: Column | str) -> Column:
    """Return a timestamp string's date in its own UTC offset, or null if the string is invalid."""
    return when(
        parse_timestamp(text).isNotNull(), substring(text, 1, 10).try_cast("date")
    )


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the fixed-width, epoch-aligned bucket that contains the timestamp."""
    epoch_micros = unix_micros(timestamp)
    width_micros = lit(to_micros(width))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, width_micros), width_micros
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC date."""
    return date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC hour (0-23)."""
    return pmod(time_bucket(timestamp, HOUR), lit(24)).cast("int")


def shift_timestamp(timestamp: Column | str, delta: timedelta) -> Column:
    """Shift a timestamp by an exact duration, unaffected by DST in the session time zone."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(delta))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def year_month(day: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(day, "yyyy-MM")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(day, "week")
