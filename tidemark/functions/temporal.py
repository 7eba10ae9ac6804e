"""Time helpers shared by every job.

All timestamps are ``timestamp_ntz``.  Differences are taken with interval
arithmetic (``b - a``), which is exact to the microsecond and independent of
the session time zone; ``timestampdiff`` and ``unix_micros`` are not, for
wall-clock values that fall into a daylight-saving gap.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinels of a versioned dimension: the open end of a current row and the
# start given to first versions of keys loaded before history was kept.
OPEN_END = dt.datetime(9999, 12, 31, 23, 59, 59)
BEGINNING = dt.datetime(1000, 1, 1, 0, 0, 0)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND


def run_clock() -> dt.datetime:
    """"Now" for one run: the current UTC wall-clock time, read once.

    Jobs take their clock as an argument and turn it into a literal, so every
    task of a run sees the same instant and a rerun with the same clock gives
    the same result.
    """
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def as_datetime(value: str | dt.datetime | dt.date | None) -> dt.datetime:
    """Parse ``YYYY-MM-DD[ HH:MM:SS[.ffffff]]`` (or pass a datetime through).

    ``None`` or ``"now"`` is the run clock.
    """
    if value is None or value == "now":
        return run_clock()
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(value)


def as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def ntz(value: str | dt.datetime | dt.date) -> Column:
    """A ``timestamp_ntz`` literal.

    Built from text, which Spark reads in the proleptic Gregorian calendar, so
    sentinels such as year 1000 keep their exact value.
    """
    return F.lit(as_datetime(value).isoformat(sep=" ")).cast("timestamp_ntz")


def trailing_days(as_of: str | dt.datetime, days: int = 10) -> tuple[dt.datetime, dt.datetime]:
    """Half-open instant range ``[lo, hi)`` covering the ``days`` calendar days
    that end with the day of ``as_of`` (today included).

    Filtering on the instant range instead of ``to_date(ts) BETWEEN ...`` keeps
    the predicate a plain range on the column, so it reaches the Parquet scan.
    """
    if days < 1:
        raise ValueError("days must be at least 1")
    today = as_datetime(as_of).date()
    lo = dt.datetime.combine(today - dt.timedelta(days=days - 1), dt.time())
    hi = dt.datetime.combine(today + dt.timedelta(days=1), dt.time())
    return lo, hi


def in_range(ts: str | Column, lo: dt.datetime, hi: dt.datetime) -> Column:
    """``lo <= ts < hi`` on a timestamp column."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (c >= ntz(lo)) & (c < ntz(hi))


def shift(ts: str | Column, days: int = 0, hours: int = 0, minutes: int = 0, seconds: float = 0) -> Column:
    """``ts`` moved by a day-time interval (negative values move it back)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return c + F.make_dt_interval(F.lit(days), F.lit(hours), F.lit(minutes), F.lit(seconds).cast("decimal(18,6)"))


def elapsed_seconds(start: str | Column, end: str | Column) -> Column:
    """Exact seconds from ``start`` to ``end`` as ``decimal(20,6)``."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return (e - s).cast("decimal(20,6)")


def elapsed_micros(start: str | Column, end: str | Column) -> Column:
    """Exact microseconds from ``start`` to ``end`` as ``bigint`` (may be negative)."""
    return (elapsed_seconds(start, end) * F.lit(MICROS_PER_SECOND)).cast("bigint")


def micros_to_hours(micros: str | Column) -> Column:
    """Microseconds to fractional hours, one division in double precision."""
    m = F.col(micros) if isinstance(micros, str) else micros
    return m.cast("double") / F.lit(float(MICROS_PER_HOUR))


def truncate_to_seconds(micros: str | Column) -> Column:
    """Cut a microsecond duration to whole seconds, toward zero (-2.7 s -> -2 s)."""
    m = (F.col(micros) if isinstance(micros, str) else micros).cast("bigint")
    # The remainder takes the sign of the dividend, so this truncates toward zero.
    return m - (m % F.lit(MICROS_PER_SECOND))
