"""Date and time arithmetic on ``timestamp_ntz`` columns.

``date_trunc``, ``date_format`` and ``timestamp_diff`` use the session time zone, which shifts
wall-clock times that fall in a daylight saving gap. These helpers do not depend on that time zone.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetpulse.functions.numbers import floor_div, read_integer
from fleetpulse.settings import (
    DAY,
    EPOCH,
    HOUR,
    MICROSECOND,
    MILLISECOND,
    MINUTE,
    Settings,
)

MICROS_PER_HOUR = HOUR // MICROSECOND
MICROS_PER_DAY = DAY // MICROSECOND


def to_millis(timestamp: datetime) -> int:
    """Convert a UTC datetime to epoch milliseconds."""
    return (timestamp - EPOCH) // MILLISECOND


def timestamp_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.isoformat(" ")).cast("timestamp_ntz")


def null_if_millis_out_of_range(millis: Column) -> Column:
    """Null out epoch milliseconds outside the years 1678 to 2261, the range that BI tools support."""
    start_millis = to_millis(datetime(1678, 1, 1))
    end_millis = to_millis(datetime(2262, 1, 1))
    return F.when(millis.between(start_millis, end_millis - 1), millis)


def read_millis(text: Column) -> Column:
    """Parse ``text`` as epoch milliseconds, returning null if invalid or out of range."""
    return null_if_millis_out_of_range(read_integer(text))


def from_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC timestamp."""
    return F.timestamp_add("MILLISECOND", millis, timestamp_literal(EPOCH))


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return F.call_function("div", end - start, F.expr("INTERVAL '0.000001' SECOND"))


def days_between(start: Column, end: Column) -> Column:
    """Return the fractional number of days from ``start`` to ``end``."""
    return micros_between(start, end) / MICROS_PER_DAY


def epoch_micros(timestamp: Column) -> Column:
    """Convert a UTC timestamp to epoch microseconds."""
    return micros_between(timestamp_literal(EPOCH), timestamp)


def epoch_minute(timestamp: Column) -> Column:
    """Convert a UTC timestamp to whole epoch minutes, the granularity of freshness checks."""
    return floor_div(epoch_micros(timestamp), MINUTE // MICROSECOND)


def millis_to_epoch_minute(millis: Column) -> Column:
    """Convert epoch milliseconds to epoch minutes, rounding down."""
    return floor_div(millis, MINUTE // MILLISECOND)


def epoch_minute_to_local_time(minute: Column, settings: Settings) -> Column:
    """Convert an epoch minute to a local wall-clock timestamp."""
    return F.timestamp_add(
        "MINUTE", minute, timestamp_literal(EPOCH + settings.utc_offset)
    )


def to_local_time(timestamp: Column, settings: Settings) -> Column:
    """Convert a UTC timestamp to a local wall-clock timestamp."""
    return F.timestamp_add("MINUTE", F.lit(settings.utc_offset // MINUTE), timestamp)


def to_local_date(timestamp: Column, settings: Settings) -> Column:
    """Convert a UTC timestamp to a local date."""
    return to_local_time(timestamp, settings).cast("date")


def to_local_month(timestamp: Column, settings: Settings) -> Column:
    """Convert a UTC timestamp to the first day of its local month."""
    return F.trunc(to_local_date(timestamp, settings), "month")


def format_to_second(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return F.substring_index(timestamp.cast("string"), ".", 1)


def format_to_minute(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm``."""
    return F.substring_index(timestamp.cast("string"), ":", 2)
