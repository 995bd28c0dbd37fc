"""Row filters of the extract and combine jobs.

All are plain comparisons, so Spark pushes them into the parquet scan
(``PushedFilters``) and skips row groups whose statistics rule them out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLOSED = "Closed"


def _date(d: str | dt.date) -> Column:
    return F.lit(dt.date.fromisoformat(d) if isinstance(d, str) else d)


def in_window_expr(date_col: str, start: str | dt.date, end: str | dt.date) -> Column:
    """``start <= date < end``: half-open, so adjacent windows neither overlap nor leave gaps."""
    c = F.col(date_col)
    return (c >= _date(start)) & (c < _date(end))


def in_window(df: DataFrame, date_col: str, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Rows whose ``date_col`` lies in ``[start, end)``; a null date is outside."""
    return df.where(in_window_expr(date_col, start, end))


def status_in_window_expr(status_col: str, status: str, date_col: str,
                          start: str | dt.date, end: str | dt.date) -> Column:
    return (F.col(status_col) == F.lit(status)) & in_window_expr(date_col, start, end)


def status_in_window(df: DataFrame, date_col: str, start: str | dt.date, end: str | dt.date,
                     status: str = CLOSED, status_col: str = "MlsStatus") -> DataFrame:
    """Rows whose status equals ``status`` exactly and whose date lies in ``[start, end)``."""
    return df.where(status_in_window_expr(status_col, status, date_col, start, end))


def keep_category(df: DataFrame, column: str = "PropertyType", value: str = "Residential") -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly: no trimming or case folding; nulls drop."""
    return df.where(F.col(column) == F.lit(value))
