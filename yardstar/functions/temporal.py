"""Exact day arithmetic and calendar parts.

Durations are stored as DECIMAL(10,2) days: the difference in seconds over
86,400, rounded half away from zero. They are computed from the exact
microsecond difference in decimal arithmetic, never through doubles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
DAYS = "decimal(10,2)"


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_literal(value: dt.datetime | dt.date) -> Column:
    """A wall-clock timestamp literal. Built from text, so neither the
    Python process's nor the session's time zone can shift it."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def micros_between(start, end) -> Column:
    return F.timestamp_diff("MICROSECOND", as_col(start), as_col(end))


def days_between(start, end) -> Column:
    """(end - start) in days, rounded half away from zero to 2 places."""
    us = micros_between(start, end).cast("decimal(20,0)")
    return F.round(us / F.lit(MICROS_PER_DAY).cast("decimal(20,0)"), 2).cast(DAYS)


def days_between_double(start, end) -> Column:
    """Unrounded (end - start) in days as a double."""
    return micros_between(start, end).cast("double") / float(MICROS_PER_DAY)


def date_key(c) -> Column:
    """Calendar surrogate key yyyymmdd of a date or timestamp."""
    d = as_col(c).cast("date")
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("bigint")


def month_start(c) -> Column:
    return F.trunc(as_col(c).cast("date"), "month")


def percent_of(part, total) -> Column:
    """100 * part / total, exact, rounded half away from zero to 2 places."""
    p = as_col(part).cast("decimal(20,0)")
    t = as_col(total).cast("decimal(20,0)")
    return F.round(p * 100 / t, 2).cast("decimal(10,2)")


def mean_6(c) -> Column:
    """Mean of decimals, rounded half away from zero to 6 places."""
    return F.round(F.avg(as_col(c)), 6).cast("decimal(14,6)")


def mean_cents(total, n: Column) -> Column:
    """``total`` / ``n`` of money, exact, rounded half away from zero to 2 places."""
    cents = (as_col(total) * 100).cast("decimal(30,0)")
    n = n.cast("decimal(20,0)")
    half_up = F.call_function("div", F.abs(cents) * 2 + n, n * 2).cast("decimal(20,0)")
    return (F.when(cents < 0, -half_up).otherwise(half_up) / 100).cast("decimal(20,2)")


# Exact rounding in reference SQL (DuckDB divides decimals as doubles), as
# integer arithmetic on hundredths.
def days_sql(start: str, end: str) -> str:
    us = f"(epoch_us({end}) - epoch_us({start}))"
    return (f"CAST(CAST(sign({us}) * ((abs({us}) + 432000000) // 864000000) AS DECIMAL(18,0))"
            f" / 100 AS DECIMAL(10,2))")


def percent_sql(part: str, total: str) -> str:
    return (f"CAST(CAST((20000 * ({part}) + ({total})) // (2 * ({total})) AS DECIMAL(18,0))"
            f" / 100 AS DECIMAL(10,2))")


def date_key_sql(ts: str) -> str:
    return f"CAST(strftime(CAST({ts} AS DATE), '%Y%m%d') AS BIGINT)"
