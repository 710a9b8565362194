"""Calendar helpers for month-grained ledgers."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_RUN_DATE = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def month_start(col: Column | str) -> Column:
    """First day of the calendar month of a timestamp or date, as a DATE.

    ``trunc`` keeps a wall-clock (NTZ) time free of any session zone, unlike
    ``date_trunc``, which returns a zoned timestamp.
    """
    return F.trunc(F.col(col) if isinstance(col, str) else col, "month")


def parse_run_date(run_date: str | None) -> dt.date:
    """Validate a ``YYYY-MM-DD`` run date; a missing or malformed one is an error."""
    if run_date is None or not isinstance(run_date, str) or not _RUN_DATE.match(run_date):
        raise ValueError(f"run date must be a YYYY-MM-DD string, got {run_date!r}")
    return dt.datetime.strptime(run_date, "%Y-%m-%d").date()


def first_of_month(day: dt.date) -> dt.date:
    return day.replace(day=1)


def add_months(month: dt.date, n: int) -> dt.date:
    """Shift a first-of-month date by ``n`` calendar months."""
    index = month.year * 12 + (month.month - 1) + n
    return dt.date(index // 12, index % 12 + 1, 1)


def month_bounds(first_month: dt.date, last_month: dt.date) -> tuple[dt.datetime, dt.datetime]:
    """Half-open wall-clock range covering whole months ``first_month .. last_month``.

    A plain range on the raw column lets Parquet skip row groups by their
    min/max statistics, which a filter on a truncated month cannot.
    """
    start = dt.datetime.combine(first_of_month(first_month), dt.time())
    end = dt.datetime.combine(add_months(first_of_month(last_month), 1), dt.time())
    return start, end


def months_between(first_month: dt.date, last_month: dt.date) -> list[dt.date]:
    """Every first-of-month date from ``first_month`` to ``last_month`` inclusive."""
    months = []
    m = first_of_month(first_month)
    while m <= last_month:
        months.append(m)
        m = add_months(m, 1)
    return months


def in_range(col: Column | str, start: dt.datetime, end: dt.datetime) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return (c >= ntz_literal(start)) & (c < ntz_literal(end))


def ntz_literal(value: dt.datetime) -> Column:
    """A wall-clock timestamp literal, independent of any session or machine zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def date_literal(value: dt.date) -> Column:
    return F.lit(value.isoformat()).cast("date")
