"""Timestamp parsing, calendar arithmetic and time zone conversion.

All timestamps are ``timestamp_ntz``, and no result depends on the session time zone.
"""

import calendar
import datetime as dt
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_add,
    expr,
    floor,
    from_utc_timestamp,
    lit,
    lower,
    make_dt_interval,
    monthname,
    octet_length,
    sequence,
    substring,
    substring_index,
    timestamp_seconds,
    to_utc_timestamp,
    try_make_timestamp_ntz,
    try_to_timestamp,
    unix_seconds,
    weekday,
    when,
)

from zonewatt.functions.numbers import null_if_out_of_range

# Load timestamps are in US Eastern local time; weather timestamps are in UTC.
LOAD_TIME_ZONE = "America/Detroit"

_EPOCH = dt.date(1970, 1, 1)
_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = rf"^{_YEAR}-\d\d-\d\d\z"
_ISO_TIME = rf"^{_YEAR}-\d\d-\d\d[ T]\d\d:\d\d:[0-5]\d\z"
_US_TIME = rf"^\d\d?/\d\d?/{_YEAR} (?:1[0-2]|0?[1-9]):\d\d:[0-5]\d [AP]M\z"
_NUMERIC_PATTERN = re.compile(r"(?!.*MMM)[yMdHhms/:., -]+")


def _parse_us_time(text: Column) -> Column:
    month = substring_index(text, "/", 1)
    day = substring_index(substring_index(text, "/", 2), "/", -1)
    year = substring(substring_index(text, "/", -1), 1, 4)
    hour, minute, second = (
        substring(text, start, 2).cast("int") for start in (-11, -8, -5)
    )
    hour = hour % 12 + when(text.endswith("PM"), 12).otherwise(0)
    return try_make_timestamp_ntz(
        year.cast("int"), month.cast("int"), day.cast("int"), hour, minute, second
    )


def may_match_format(text: Column, pattern: str) -> Column:
    """Pre-check that text has the separators of a numeric datetime pattern.

    Spark's parser throws and catches an exception for every mismatch, which costs far more than
    this check. Patterns with names, quotes or optional sections always pass.
    """
    if not _NUMERIC_PATTERN.fullmatch(pattern):
        return lit(True)
    format_regex = r"[-+\d]+".join(map(re.escape, re.split("[a-zA-Z]+", pattern)))
    # The parser reads at most 19 digits and a sign per field.
    return (octet_length(text) <= 20 * len(pattern)) & text.rlike(rf"^{format_regex}\z")


def _parse_time_with_format(text: Column, pattern: str) -> Column:
    """Parse text as UTC, since only Spark's time-zone-aware parser returns null on bad input."""
    instant = try_to_timestamp(concat(text, lit(" Z")), lit(f"{pattern} X"))
    first, last = ((day - _EPOCH).days * 86_400 for day in (dt.date.min, dt.date.max))
    seconds = null_if_out_of_range(unix_seconds(instant), first, last + 86_399)
    return when(
        may_match_format(text, pattern),
        midnight(_EPOCH) + make_dt_interval(secs=seconds),
    )


def parse_timestamp(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse trimmed text like ``2025-11-03 14:00:00`` (space or T) or ``11/3/2025 2:00:00 PM``.

    Falls back to ``formats`` in order: Spark datetime patterns such as ``M/d/yyyy H:mm``, parsed
    with second precision. Returns null for unrecognized text and invalid dates or times.
    """
    us_time = when(text.rlike(_US_TIME), _parse_us_time(text))
    iso_time = when(text.rlike(_ISO_TIME), text.try_cast("timestamp_ntz"))
    parsed = when(text.endswith("M"), us_time).otherwise(iso_time)
    return coalesce(
        parsed, *(_parse_time_with_format(text, pattern) for pattern in formats)
    )


def parse_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null if invalid."""
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def date_literal(day: dt.date) -> Column:
    """Build a date literal, bypassing the JVM's calendar and time zone conversion."""
    return lit(day.isoformat()).cast("date")


def midnight(day: Column | dt.date) -> Column:
    """Return the start of the day (00:00) for a date or timestamp."""
    date = day.cast("date") if isinstance(day, Column) else date_literal(day)
    return date.cast("timestamp_ntz")


def is_before(day: dt.date, time: str = "timestamp") -> Column:
    """Check whether the ``time`` column is earlier than the start of ``day``."""
    return col(time) < midnight(day)


def hours(count: int) -> Column:
    """Build an interval of ``count`` hours."""
    return expr(f"interval {count} hours")


def _origin() -> Column:
    return midnight(dt.date.min)


def _whole_hours(time: Column) -> Column:
    return (time - _origin()).cast("interval hour")


def hour_number(time: Column) -> Column:
    """Return the whole hours since 0001-01-01, so hour offsets can be computed by subtraction."""
    return _whole_hours(time).cast("long")


def floor_to_hour(time: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return _origin() + _whole_hours(time)


def ceil_to_hour(time: Column) -> Column:
    """Return the first hour boundary at or after a timestamp."""
    return floor_to_hour(time + expr("interval '59:59.999999' minute to second"))


def day_start(time: Column) -> Column:
    """Set the hour to 0, keeping minutes and seconds so at most 24 timestamps share a result."""
    return time - hours(1) * F.hour(time)


def is_on_the_hour(time: Column) -> Column:
    """Check that a timestamp's minutes, seconds and fractional seconds are all zero."""
    return time - _origin() == _whole_hours(time)


def hourly_sequence(start: Column, end: Column) -> Column:
    """Return an array of hourly timestamps from ``start`` to ``end``, inclusive."""
    return sequence(start, end, hours(1))


def hours_of_day(day: Column) -> Column:
    """Return a date's 24 hourly timestamps, 00:00 to 23:00, even on DST transition days."""
    return hourly_sequence(midnight(day), midnight(day) + hours(23))


def _converted_epoch_seconds(
    time: Column, convert: Callable[[Column, str], Column]
) -> Column:
    """Apply a time zone conversion and return the result as epoch seconds.

    Used instead of ``convert_timezone``, which repeats its time zone lookups for every row.
    """
    seconds = (time - midnight(_EPOCH)).cast("long")
    return unix_seconds(convert(timestamp_seconds(seconds), LOAD_TIME_ZONE))


def _from_epoch_seconds(seconds: Column) -> Column:
    return midnight(_EPOCH) + seconds.cast("interval second")


def to_utc(wall_time: Column) -> Column:
    """Convert from ``LOAD_TIME_ZONE`` to UTC with second precision.

    At DST transitions, the ambiguous autumn hour is treated as daylight time and the nonexistent
    spring hour as standard time.
    """
    return _from_epoch_seconds(_converted_epoch_seconds(wall_time, to_utc_timestamp))


def to_utc_hour(wall_time: Column) -> Column:
    """Convert as in :func:`to_utc` and truncate to the hour."""
    return _from_epoch_seconds(
        floor(_converted_epoch_seconds(wall_time, to_utc_timestamp) / 3600) * 3600
    )


def to_wall_clock(utc_time: Column) -> Column:
    """Convert from UTC to ``LOAD_TIME_ZONE`` with second precision."""
    return _from_epoch_seconds(_converted_epoch_seconds(utc_time, from_utc_timestamp))


def week_slot(time: Column | str = "timestamp") -> dict[str, Column]:
    """Extract ``day_of_week`` (Monday is 0) and ``hour`` from a timestamp."""
    return {"day_of_week": weekday(time), "hour": F.hour(time)}


def year_month(time: Column | str = "timestamp") -> dict[str, Column]:
    """Extract ``year`` and ``month`` from a timestamp."""
    return {"year": F.year(time), "month": F.month(time)}


def day_label(day: Column) -> Column:
    """Format a date like ``11-12`` for forecast output names."""
    return substring(day.cast("string"), -5, 5)


def month_label(day: Column) -> Column:
    """Format a date's month like ``2025_nov`` for weather output names."""
    return concat(F.year(day).cast("string"), lit("_"), lower(monthname(day)))


def as_date(day: dt.date | str) -> dt.date:
    """Convert a job argument to a date, discarding any time component."""
    if isinstance(day, str):
        day = dt.datetime.fromisoformat(day.strip())
    return day.date() if isinstance(day, dt.datetime) else day


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``first`` to ``last``."""

    first: dt.date
    last: dt.date

    @classmethod
    def of_month(cls, year: int, month: int) -> "DateRange":
        """Return the range for one calendar month. Raise ``ValueError`` if the month is invalid."""
        first = dt.date(year, month, 1)
        return cls(first, first.replace(day=calendar.monthrange(year, month)[1]))

    def dates(self) -> list[dt.date]:
        """List every date in the range."""
        return [
            self.first + dt.timedelta(n)
            for n in range((self.last - self.first).days + 1)
        ]

    def contains(self, time: Column) -> Column:
        """Check whether a timestamp is in range, using constant bounds for predicate pushdown."""
        end = midnight(date_add(date_literal(self.last), 1))
        return (time >= midnight(self.first)) & (time < end)

    def __str__(self) -> str:
        return f"{self.first} to {self.last}"
