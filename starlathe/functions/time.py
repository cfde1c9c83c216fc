"""Column functions for encoded times: epoch milliseconds, day offsets,
digit-string dates and calendar parts.  All are built-in expressions, so they
stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(ms: ColumnOrName) -> Column:
    """Epoch milliseconds to a UTC wall-clock ``timestamp_ntz`` keeping milliseconds.

    Adding the offset to the NTZ epoch makes the result independent of the
    session time zone.
    """
    return F.timestamp_add("MILLISECOND", _col(ms),
                           F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def epoch_ms_to_second(ms: ColumnOrName) -> Column:
    """Epoch milliseconds floored to whole seconds, as UTC ``timestamp_ntz``."""
    return epoch_ms_to_timestamp(F.floor(_col(ms) / 1000) * 1000)


def epoch_ms_to_date(ms: ColumnOrName) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.to_date(epoch_ms_to_timestamp(ms))


def day_offset_to_date(days: ColumnOrName, epoch: str = "1960-01-01") -> Column:
    """Whole days since ``epoch`` to a date; 0 and NULL give NULL."""
    d = _col(days)
    return F.when(d.isNull() | (d == 0), F.lit(None).cast("date")).otherwise(
        F.date_add(F.lit(epoch).cast("date"), d.cast("int")))


def parse_date(text: ColumnOrName, fmt: str) -> Column:
    """Parse a digit-string date such as ``yyyyMMdd``; text that does not parse gives NULL."""
    return F.to_date(F.try_to_timestamp(_col(text), F.lit(fmt)))


def weekday_monday_one(ts: ColumnOrName) -> Column:
    """Day of week with Monday = 1 through Sunday = 7."""
    return F.weekday(_col(ts)) + 1


def date_key(ts: ColumnOrName) -> Column:
    """Integer ``yyyyMMdd`` key of a date or timestamp."""
    c = _col(ts)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def time_parts(ts: ColumnOrName) -> list[Column]:
    """hour, day, ISO week, month, year and Monday-first weekday of a timestamp."""
    c = _col(ts)
    return [F.hour(c).alias("hour"), F.dayofmonth(c).alias("day"),
            F.weekofyear(c).alias("week"), F.month(c).alias("month"),
            F.year(c).alias("year"), weekday_monday_one(c).alias("weekday")]


def month_bounds(day: ColumnOrName, offset_months: int = 0) -> tuple[Column, Column]:
    """First and last day of the calendar month ``offset_months`` away from ``day``."""
    first = F.add_months(F.trunc(F.to_date(_col(day)), "month"), offset_months)
    return first, F.last_day(first)


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole days from start to end; NULL if either is NULL."""
    return F.datediff(_col(end), _col(start))
