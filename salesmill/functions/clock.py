"""Calendar arithmetic on wall-clock times.

Sale timestamps have no time zone. These functions avoid timezone-aware timestamps, so results do
not depend on the session time zone or its daylight saving gaps.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    make_dt_interval,
    month,
    to_date,
    trunc,
    when,
    year,
)

from salesmill.schema import TIMESTAMP_NTZ

# The busiest and the quietest hours of a trading day.
PEAK_HOURS = (10, 11, 12, 14, 15, 16)
SLOW_HOURS = (0, 1, 2, 3, 4, 5, 6)

_fixed_time: datetime | None = None


def current_time() -> datetime:
    """Return the default time for reports and jobs: the system time, unless overridden by ``set_current_time``."""
    return _fixed_time or datetime.now()


def set_current_time(timestamp: datetime | None) -> None:
    """Freeze this process's current time at ``timestamp``, e.g. to replay old data. None restores the system clock."""
    global _fixed_time
    _fixed_time = timestamp


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return ``timestamp`` as a TIMESTAMP_NTZ literal, truncated to whole seconds."""
    return lit(timestamp.replace(microsecond=0, tzinfo=None).isoformat()).cast(
        TIMESTAMP_NTZ
    )


def truncate_to_day(timestamp_col: str) -> Column:
    """Return the date of a timestamp column."""
    return to_date(timestamp_col)


def truncate_to_month(timestamp_col: str) -> Column:
    """Return the first day of the month for a timestamp or date column."""
    return trunc(truncate_to_day(timestamp_col), "month")


def month_index(date_col: str) -> Column:
    """Return an index that increases by one with each calendar month."""
    return year(date_col) * 12 + month(date_col)


def timestamp_at(day: Column, hour: Column, minute: Column | int = 0) -> Column:
    """Return the wall-clock timestamp for ``hour:minute`` on ``day``."""
    return day.cast(TIMESTAMP_NTZ) + make_dt_interval(hours=hour, mins=lit(minute))


def floor_timestamp(timestamp_col: str, minutes: int) -> Column:
    """Round a timestamp down to a multiple of ``minutes``, which must divide 60 evenly."""
    return timestamp_at(
        truncate_to_day(timestamp_col),
        F.hour(timestamp_col),
        F.minute(timestamp_col) - F.minute(timestamp_col) % minutes,
    )


def truncate_to_second(timestamp: Column) -> Column:
    """Drop the fractional seconds from ``timestamp``."""
    origin = timestamp_ntz_literal(datetime.min)
    return origin + seconds_between(origin, timestamp).cast("interval second")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole wall-clock seconds from ``start`` to ``end``."""
    return (end - start).cast("long")


def daypart(timestamp_col: str) -> Column:
    """Classify a timestamp as ``peak``, ``slow`` or ``other`` by its hour."""
    hour = F.hour(timestamp_col)
    return (
        when(hour.isin(*PEAK_HOURS), "peak")
        .when(hour.isin(*SLOW_HOURS), "slow")
        .otherwise("other")
    )
