"""Calendar arithmetic for daily and monthly report periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def add_months_date(value: str | dt.date, months: int) -> dt.date:
    """A first-of-month parameter moved by whole months."""
    d = as_date(value)
    m = d.year * 12 + d.month - 1 + months
    return dt.date(m // 12, m % 12 + 1, 1)


def month_index(date: Column) -> Column:
    """Months since year 0, so that consecutive calendar months differ by one."""
    return F.year(date) * 12 + F.month(date) - 1


def month_firsts(start: str | dt.date, end: str | dt.date) -> Column:
    """Array of the first days of months that lie in ``[start, end]``."""
    s, e = as_date(start), as_date(end)
    first = s if s.day == 1 else (s.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    if first > e:
        return F.array().cast("array<date>")
    return F.sequence(F.lit(first), F.lit(e.replace(day=1)), F.expr("interval 1 month"))


def month_firsts_list(start: str | dt.date, end: str | dt.date) -> list[dt.date]:
    """The same dates as :func:`month_firsts`, as a short parameter list."""
    s, e = as_date(start), as_date(end)
    d = s if s.day == 1 else (s.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    out = []
    while d <= e:
        out.append(d)
        d = (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return out


def next_month_first(date: Column) -> Column:
    """The smallest first-of-month on or after ``date``."""
    return F.add_months(F.trunc(F.date_sub(date, 1), "MM"), 1)


def publication_date(source: Column, period: Column) -> Column:
    """When a report becomes public: the report day plus the feed's lag for daily feeds, the
    month end plus the lag for monthly ones."""
    from pitlake.sources.feeds import FEEDS

    out = None
    for f in FEEDS.values():
        base = period if f.daily else F.last_day(period)
        expr = F.date_add(base, f.publication_lag_days)
        out = F.when(source == f.source, expr) if out is None else out.when(source == f.source, expr)
    return out
