"""Extract months: ``yyyyMM`` labels and ISO-8601 window bounds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

BOUND_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def period_label(d: Column) -> Column:
    """The ``yyyyMM`` label of a date's month."""
    return F.date_format(d, "yyyyMM")


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def bound_text(d: Column) -> Column:
    """A calendar date as the first instant of its day, ``yyyy-MM-ddT00:00:00.000Z``.

    Dates carry no zone, so the text is built from the date alone.
    """
    return F.concat(F.date_format(d, "yyyy-MM-dd"), F.lit("T00:00:00.000Z"))


def window_start_text(d: Column) -> Column:
    return bound_text(month_start(d))


def window_end_text(d: Column) -> Column:
    return bound_text(F.add_months(month_start(d), 1))


def next_month_instant_utc(d: Column) -> Column:
    """The first instant (UTC) of the month after the date's month."""
    nxt = F.add_months(month_start(d), 1)
    return F.make_timestamp(F.year(nxt), F.month(nxt), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def months(first: str, last: str) -> list[tuple[str, dt.date, dt.date]]:
    """``(yyyyMM, start, end)`` for every month from ``first`` to ``last`` (``yyyy-mm``), inclusive."""
    y, m = (int(x) for x in first.split("-")[:2])
    ly, lm = (int(x) for x in last.split("-")[:2])
    out = []
    while (y, m) <= (ly, lm):
        ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
        out.append((f"{y:04d}{m:02d}", dt.date(y, m, 1), dt.date(ny, nm, 1)))
        y, m = ny, nm
    return out


def month_window(month: str) -> tuple[str, dt.date, dt.date]:
    """``(yyyyMM, start, end)`` of a ``yyyy-mm`` month."""
    return months(month, month)[0]
