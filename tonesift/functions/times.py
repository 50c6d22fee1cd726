"""Date and time arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    floor,
    regexp_replace,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

_SECONDS_PER_DAY = 86_400
_ISO_TIMESTAMP = (
    r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)


def utc_date(instant: Column) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def epoch_hour(instant: Column) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return floor(unix_seconds(instant) / 3_600)


def week_start(day: Column) -> Column:
    """Return the Monday of the week containing ``day``."""
    return date_sub(day, weekday(day))


def micros_between(start: Column, end: Column) -> Column:
    return unix_micros(end) - unix_micros(start)


def whole_millis(micros: Column) -> Column:
    """Convert microseconds to milliseconds, rounding towards negative infinity."""
    return floor(micros.cast("decimal(19,0)") / 1000).cast("bigint")


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a UTC offset. Return null for anything else, including local times."""
    with_seconds = regexp_replace(text, r"([T ]\d\d:\d\d)(?=[Z+-])", "$1:00")
    return when(text.rlike(_ISO_TIMESTAMP), with_seconds.try_cast("timestamp"))
