"""Calendar helpers."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value) -> _dt.date:
    """Accept a date, a datetime or a ``yyyy-MM-dd`` string."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value)[:10])


def as_timestamp(value) -> _dt.datetime:
    if isinstance(value, _dt.datetime):
        return value
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day)
    return _dt.datetime.fromisoformat(str(value))


def months_back(day, months: int, snap_month_end: bool = False) -> Column:
    """``day`` minus ``months`` calendar months, the day clipped to the month's end.

    ``day`` is a Column or a constant (constants fold at planning time). With
    ``snap_month_end`` a month-end date stays on the month's end (2021-02-28 minus
    one month is 2021-01-31), as older Spark releases computed it.
    """
    col = day if isinstance(day, Column) else F.lit(as_date(day))
    shifted = F.add_months(col, -int(months))
    if snap_month_end:
        shifted = F.when(col == F.last_day(col), F.last_day(shifted)).otherwise(shifted)
    return shifted


def day_of(ts) -> Column:
    """Calendar date of a timestamp column."""
    return F.to_date(ts if isinstance(ts, Column) else F.col(ts))


def ts_literal(value) -> Column:
    """A wall-clock timestamp constant (no time zone), from a datetime or ISO text."""
    return F.lit(as_timestamp(value).isoformat(sep=" ")).cast("timestamp_ntz")


def date_literal(value) -> Column:
    return F.lit(as_date(value).isoformat()).cast("date")
