"""SAS day numbers (days since 1960-01-01) and calendar dates.

All conversions are native expressions; none can throw.  A day number is
*valid* when it lies within ``[0, upper]`` (both ends inclusive).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = _dt.date(1960, 1, 1)

VALID = "valid"
MISSING = "missing"
INVALID = "invalid"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def sas_day_of(day: _dt.date) -> int:
    """Day number of a calendar date, e.g. 2017-01-01 -> 20820."""
    return (day - EPOCH).days


def _in_bounds(n: Column, upper: int) -> Column:
    return (n >= F.lit(0)) & (n <= F.lit(upper))


def sas_day_flag(day: Column | str, upper: int) -> Column:
    """Three-state check: -1 when NULL, 1 when within ``[0, upper]``, else NULL."""
    n = _c(day)
    return F.when(n.isNull(), F.lit(-1)).when(_in_bounds(n, upper), F.lit(1)).otherwise(F.lit(None).cast("int"))


def sas_day_status(day: Column | str, upper: int) -> Column:
    """'missing', 'valid' or 'invalid' for a day number and an upper bound."""
    n = _c(day)
    return F.when(n.isNull(), F.lit(MISSING)).when(_in_bounds(n, upper), F.lit(VALID)).otherwise(F.lit(INVALID))


def sas_to_date(day: Column | str) -> Column:
    """1960-01-01 plus ``day`` days, without a range check."""
    return F.date_add(F.lit(EPOCH), _c(day))


def month_start(year: Column | str, month: Column | str) -> Column:
    """First day of (year, month); NULL when either part is NULL or out of range."""
    y, m = _c(year), _c(month)
    ok = y.between(1, 9999) & m.between(1, 12)
    return F.when(ok, F.make_date(y, m, F.lit(1)))


def sas_to_date_or_month_start(day: Column | str, year: Column | str, month: Column | str, upper: int) -> Column:
    """Arrival policy: the day's date when valid, else the first of the reporting month."""
    n = _c(day)
    return F.when(_in_bounds(n, upper), sas_to_date(n)).otherwise(month_start(year, month))


def sas_to_date_or_null(day: Column | str, upper: int) -> Column:
    """Departure policy: the day's date when valid, else NULL."""
    n = _c(day)
    return F.when(_in_bounds(n, upper), sas_to_date(n))


def date_to_sas_day(date: Column | str) -> Column:
    """Days from 1960-01-01 to ``date`` (negative before it)."""
    return F.datediff(_c(date), F.lit(EPOCH))
