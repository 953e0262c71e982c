"""Time ranges and timestamp arithmetic.

All timestamps are naive UTC (``timestamp_ntz``). Nothing here depends on the session time zone,
and no job reads the wall clock: each takes its logical run time as ``as_of``.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    extract,
    lit,
    make_dt_interval,
    minute,
    unix_date,
)

MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
ANALYSIS_INTERVAL = timedelta(hours=6)


def timestamp(ts: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal for a naive UTC datetime."""
    if ts.tzinfo is not None:
        raise ValueError(f"expected a naive UTC time, got {ts.isoformat()}")
    return expr(f"TIMESTAMP_NTZ '{ts.isoformat(sep=' ')}'")


def interval(duration: timedelta) -> Column:
    """Return a day-time interval literal."""
    return expr(f"INTERVAL {duration // MICROSECOND} MICROSECONDS")


def start_of_day(day: date) -> datetime:
    """Truncate a date or datetime to midnight."""
    return datetime.combine(day, time.min)


def day_of(column: str) -> Column:
    """Cast a timestamp column to a date."""
    return col(column).cast("date")


def is_on_dates(column: str, dates: Iterable[date]) -> Column:
    """Return whether the timestamp falls on one of the given dates."""
    return day_of(column).isin(sorted(dates))


def micros_of_day(column: str) -> Column:
    """Return the time of day in microseconds since midnight."""
    seconds = (F.hour(column) * 60 + minute(column)).cast("bigint") * 60
    return seconds * 1_000_000 + (extract(lit("SECOND"), column) * 1_000_000).cast(
        "bigint"
    )


def epoch_micros(column: str) -> Column:
    """Return microseconds since the Unix epoch, so timestamps can be negated or divided."""
    days = unix_date(day_of(column)).cast("bigint")
    return days * (DAY // MICROSECOND) + micros_of_day(column)


def time_bucket_start(column: str, bucket_size: timedelta) -> Column:
    """Floor a timestamp to its bucket start. Buckets span whole hours, aligned to midnight."""
    hour = F.hour(column)
    start_hour = hour - hour % (bucket_size // HOUR)
    return day_of(column).cast("timestamp_ntz") + make_dt_interval(hours=start_hour)


@dataclass(frozen=True)
class TimeRange:
    """A half-open time range ``[start, end)``; ``None`` leaves that side unbounded."""

    start: datetime | None = None
    end: datetime | None = None

    def holds(self, column: str) -> Column:
        """Return whether the column's timestamp is within the range; false for null."""
        value = col(column)
        in_range = value.isNotNull()
        if self.start is not None:
            in_range &= value >= timestamp(self.start)
        if self.end is not None:
            in_range &= value < timestamp(self.end)
        return in_range

    def touches(self, day: date) -> bool:
        """Return whether the range overlaps any part of the day."""
        meets_lower_bound = self.start is None or self.start.date() <= day
        return meets_lower_bound and (self.end is None or start_of_day(day) < self.end)

    def covers(self, day: date) -> bool:
        """Return whether the range contains the entire day."""
        meets_lower_bound = self.start is None or self.start <= start_of_day(day)
        return meets_lower_bound and (self.end is None or day < self.end.date())


def since_midnight(as_of: datetime, days_back: int = 0) -> TimeRange:
    """Return the range from midnight ``days_back`` days before ``as_of`` through ``as_of``."""
    return TimeRange(start_of_day(as_of) - days_back * DAY, as_of + MICROSECOND)


def last_24_hours(as_of: datetime) -> TimeRange:
    """Return the 24 hours ending at ``as_of``, start exclusive and end inclusive."""
    return TimeRange(as_of - DAY + MICROSECOND, as_of + MICROSECOND)


def last_days(as_of: datetime, days: int) -> TimeRange:
    """Return the range from exactly ``days`` days before ``as_of`` to ``as_of``, both inclusive."""
    return TimeRange(as_of - days * DAY, as_of + MICROSECOND)


def date_range(start_date: date | None, end_date: date | None) -> TimeRange:
    """Return a range of full calendar days, both ends inclusive."""
    return TimeRange(
        start_date and start_of_day(start_date),
        end_date and start_of_day(end_date) + DAY,
    )


def whole_day(day: date) -> TimeRange:
    """Return the range covering one full calendar day."""
    return date_range(day, day)


def instant(ts: datetime) -> TimeRange:
    """Return the range containing only ``ts``."""
    return TimeRange(ts, ts + MICROSECOND)


def up_to(cutoff: datetime) -> TimeRange:
    """Return the range of all timestamps at or before ``cutoff``."""
    return TimeRange(end=cutoff + MICROSECOND)


def before(cutoff: datetime) -> TimeRange:
    """Return the range of all timestamps strictly before ``cutoff``."""
    return TimeRange(end=cutoff)
