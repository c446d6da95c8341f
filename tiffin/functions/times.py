"""Date and time arithmetic on `timestamp_ntz` columns.

`date_trunc` and `timestampdiff` convert through the session time zone and give wrong results around DST
transitions. These functions only add and subtract intervals, so they are independent of the session time zone.
"""

from collections.abc import Iterable
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# A daily snapshot takes effect at this hour of its batch date, before that hour's folder is loaded.
BATCH_HOUR = 6


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def hours_interval(count: int) -> Column:
    return F.expr(f"INTERVAL {count} HOURS")


def minutes(count: int) -> Column:
    return F.expr(f"INTERVAL {count} MINUTES")


def _units_between(start: Column | str, end: Column | str, unit: str) -> Column:
    return F.call_function(
        "div", _to_column(end) - _to_column(start), F.expr(f"INTERVAL 1 {unit}")
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from start to end, truncated toward zero."""
    return _units_between(start, end, "SECOND")


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the minutes from start to end, truncated toward zero."""
    return _units_between(start, end, "MINUTE")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the hours from start to end, truncated toward zero."""
    return _units_between(start, end, "HOUR")


def as_date(timestamp: Column | str) -> Column:
    return _to_column(timestamp).cast("date")


def start_of_day(timestamp: Column | str) -> Column:
    return as_date(timestamp).cast("timestamp_ntz")


def start_of_hour(timestamp: Column | str) -> Column:
    return start_of_day(timestamp) + hours_interval(1) * F.hour(timestamp)


def start_of_second(timestamp: Column | str) -> Column:
    midnight = start_of_day(timestamp)
    return midnight + F.expr("INTERVAL 1 SECOND") * seconds_between(midnight, timestamp)


def ceil_to_hour(timestamp: Column | str) -> Column:
    """Return the first hour boundary at or after the timestamp."""
    return start_of_hour(
        _to_column(timestamp) - F.expr("INTERVAL 1 MICROSECOND")
    ) + hours_interval(1)


def start_of_week(timestamp: Column | str) -> Column:
    """Return the Monday on or before the timestamp."""
    return F.date_sub(as_date(timestamp), F.weekday(as_date(timestamp)))


def is_weekend(timestamp: Column | str) -> Column:
    return F.weekday(as_date(timestamp)) >= 5


def date_id(timestamp: Column | str) -> Column:
    """Return the date key as a yyyymmdd integer."""
    day = as_date(timestamp)
    return F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)


def batch_time(batch_date: Column | str) -> Column:
    """Return the timestamp at which a batch date's snapshots take effect."""
    return start_of_day(batch_date) + hours_interval(BATCH_HOUR)


def effective_batch_date(timestamp: Column | str) -> Column:
    """Return the latest batch date whose snapshots can be in effect at the timestamp."""
    return as_date(_to_column(timestamp) - hours_interval(BATCH_HOUR))


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime | None) -> Column:
    """Return a `timestamp_ntz` literal, so that a retried task writes the same value."""
    return F.lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def date_array(dates: Iterable[date]) -> Column:
    """Build a date array from a single literal, regardless of the number of dates."""
    return F.array_remove(F.split(F.lit(",".join(map(str, dates))), ","), "").cast(
        "array<date>"
    )
