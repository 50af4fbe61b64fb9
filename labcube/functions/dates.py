"""Reporting-month expressions.

Event times are wall-clock ``TIMESTAMP_NTZ`` values, so the month is taken
from the calendar date with no time-zone shift: a specimen taken at 23:59:59
on the last day of a month stays in that month.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_date(ts: Column | str) -> Column:
    return (F.col(ts) if isinstance(ts, str) else ts).cast("date")


def month_start(ts: Column | str) -> Column:
    """First day of the timestamp's month, as DATE (NULL stays NULL)."""
    return F.trunc(_as_date(ts), "month")


def month_end(ts: Column | str) -> Column:
    """Last day of the timestamp's month, as DATE."""
    return F.last_day(_as_date(ts))


def month_label(ts: Column | str) -> Column:
    """``yyyyMM`` text of the timestamp's month."""
    return F.date_format(_as_date(ts), "yyyyMM")


def with_month(df, ts: str = "executiondate", prefix: str = ""):
    """Add ``startdate`` and ``enddate`` month bounds computed from ``ts``."""
    return df.withColumn(prefix + "startdate", month_start(ts)).withColumn(
        prefix + "enddate", month_end(ts)
    )
