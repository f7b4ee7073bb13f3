"""Scalar column expressions.

All of them are native Catalyst expressions, so they run inside whole-stage code
generation. Times are epoch milliseconds in UTC; every calendar value is derived
by integer arithmetic or from a ``TIMESTAMP_NTZ`` so that the session time zone
never changes a result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MS_PER_DAY = 86_400_000
_MS_PER_HOUR = 3_600_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def concat_key(*cols: Column | str) -> Column:
    """Concatenate text with no separator; any NULL part makes the key NULL."""
    return F.concat(*[_c(c) for c in cols])


def cast_int(col: Column | str) -> Column:
    """Text to 32-bit int; under ANSI mode bad text fails the job."""
    return _c(col).cast("int")


def cast_long(col: Column | str) -> Column:
    """Text to 64-bit bigint; under ANSI mode bad text fails the job."""
    return _c(col).cast("bigint")


def cast_coordinate(col: Column | str) -> Column:
    """Latitude or longitude text to a 64-bit double; NULL stays NULL."""
    return _c(col).cast("double")


def round_duration(col: Column | str) -> Column:
    """Round a duration to hundredths, halves up, and store it as a double.

    The value goes through its shortest decimal spelling first, so 1.005 gives
    1.01 even though the nearest double lies just below 1.005.
    """
    return _c(col).cast("string").cast("decimal(8,2)").cast("double")


def floor_div(col: Column | str, n: int) -> Column:
    """Integer floor division that is exact for negative values too."""
    c = _c(col)
    return ((c - F.pmod(c, F.lit(n))) / F.lit(n)).cast("bigint")


def utc_date(ms: Column | str) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.date_from_unix_date(floor_div(ms, _MS_PER_DAY).cast("int"))


def utc_hour(ms: Column | str) -> Column:
    """UTC hour of day (0-23) of epoch milliseconds."""
    return F.pmod(floor_div(ms, _MS_PER_HOUR), F.lit(24)).cast("int")


def utc_hour_start(ms: Column | str) -> Column:
    """Start of the UTC hour holding epoch milliseconds, as an instant."""
    return F.timestamp_millis(floor_div(ms, _MS_PER_HOUR) * F.lit(_MS_PER_HOUR))


def utc_seconds_ntz(ms: Column | str) -> Column:
    """UTC wall clock of floor(ms / 1000) seconds after the epoch, milliseconds dropped."""
    return F.timestamp_add("SECOND", floor_div(ms, 1000), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def iso_day_of_week(date: Column | str) -> Column:
    """ISO day of week: Monday = 1 to Sunday = 7."""
    return (F.pmod(F.dayofweek(_c(date)) + F.lit(5), F.lit(7)) + F.lit(1)).cast("int")


def iso_week_start(date: Column | str) -> Column:
    """The Monday that starts the ISO week of a date."""
    d = _c(date)
    return F.date_sub(d, iso_day_of_week(d) - F.lit(1))


def weekday_flag(ts_ntz: Column | str) -> Column:
    """'no' on Saturday and Sunday, 'yes' otherwise."""
    return F.when(F.dayofweek(_c(ts_ntz)).isin(1, 7), F.lit("no")).otherwise(F.lit("yes"))


def calendar_parts(ts_ntz: Column | str) -> list[Column]:
    """hour, day of month, ISO week, month and calendar year as int columns."""
    t = _c(ts_ntz)
    return [
        F.hour(t).cast("int").alias("hour"),
        F.dayofmonth(t).cast("int").alias("day"),
        F.weekofyear(t).cast("int").alias("week"),
        F.month(t).cast("int").alias("month"),
        F.year(t).cast("int").alias("year"),
    ]
