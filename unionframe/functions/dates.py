"""Date parsing and formatting expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from unionframe.functions.text import _col

_MDY = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
_ISO = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"


def _ymd(y: Column, m: Column, d: Column) -> Column:
    text = F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    return F.try_to_date(text, "yyyy-MM-dd")


def parse_mdy_date(c: Column | str) -> Column:
    """``M/d/yyyy`` (one- or two-digit month and day) as a date; NULL when invalid."""
    col = _col(c)
    ok = col.rlike(_MDY)
    parsed = _ymd(
        F.regexp_extract(col, _MDY, 3), F.regexp_extract(col, _MDY, 1), F.regexp_extract(col, _MDY, 2)
    )
    return F.when(ok, parsed)


def parse_iso_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` as a date; NULL when invalid."""
    col = _col(c)
    ok = col.rlike(_ISO)
    parsed = _ymd(
        F.regexp_extract(col, _ISO, 1), F.regexp_extract(col, _ISO, 2), F.regexp_extract(col, _ISO, 3)
    )
    return F.when(ok, parsed)


def parse_roster_date(c: Column | str) -> Column:
    """Dates as employers send them: ``M/d/yyyy`` or ``yyyy-MM-dd``."""
    return F.coalesce(parse_mdy_date(c), parse_iso_date(c))


def period_start(cycle_code: Column | str) -> Column:
    """First day of the month of a ``yyyyMM_c`` pay-cycle code."""
    return F.try_to_date(F.concat(F.substring(_col(cycle_code), 1, 6), F.lit("01")), "yyyyMMdd")


def cycle_of(cycle_code: Column | str) -> Column:
    """The one-character pay cycle at the end of a ``yyyyMM_c`` code."""
    return F.substring(_col(cycle_code), -1, 1)


def format_run_date(c: Column | str) -> Column:
    """A run date as ``yyyyMMdd`` (pass the date in so reruns repeat)."""
    return F.date_format(_col(c), "yyyyMMdd")


def format_percent(c: Column | str) -> Column:
    """A percentage with two decimals and a ``%`` sign; NULL stays NULL."""
    col = _col(c)
    return F.when(col.isNotNull(), F.format_string("%.2f%%", col))
