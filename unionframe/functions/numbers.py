"""Numeric parsing expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from unionframe.functions.text import _col


def is_digit_string(c: Column | str) -> Column:
    """True when the value is one or more of the digits 0-9 and nothing else."""
    return F.coalesce(_col(c).rlike(r"^[0-9]+$"), F.lit(False))


def implied_decimal(c: Column | str, scale: int = 2, precision: int = 19) -> Column:
    """Digits with ``scale`` implied decimal places as an exact decimal.

    ``0250075`` -> ``2500.75``.  The value goes through ``bigint`` first, so
    in ANSI mode ``12.5`` or text is an error (a decimal cast would round
    it), which is what a load wants.
    """
    whole = _col(c).cast("bigint").cast(f"decimal({precision},0)")
    return (whole / F.lit(10**scale)).cast(f"decimal({precision},{scale})")


def parse_int(c: Column | str) -> Column:
    """Strict conversion of a digit string to a 32-bit integer."""
    return _col(c).cast("int")


def first_decimal_number(c: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """The first unsigned decimal number in a text (``$23.50/hr`` -> 23.50), else NULL."""
    found = F.regexp_extract(_col(c), r"([0-9]+(\.[0-9]+)?|\.[0-9]+)", 1)
    return F.nullif(found, F.lit("")).try_cast(f"decimal({precision},{scale})")
