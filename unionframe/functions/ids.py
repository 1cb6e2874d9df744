"""Identifier and phone-number normalisation.

Member ids travel between systems as numbers and as text ('0123', '123.0'),
so joins need an explicit rule for when two ids are the same.  Each rule is
one expression applied once per side, so the join itself stays a plain
equi-join on a ``bigint`` or ``string`` key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from unionframe.functions.text import _col


def id_as_text(c: Column | str) -> Column:
    """A numeric id written as plain decimal digits (``123`` -> ``'123'``)."""
    return _col(c).cast("string")


def numeric_member_ref(c: Column | str) -> Column:
    """The member id a text refers to when read as a number.

    Spaces around the value are ignored; ``'0123'`` and ``'123.0'`` both give
    123.  Text that is not a number, or a number that is not a whole value
    within ``bigint`` range, refers to nobody (NULL).  ``decimal(38,9)`` is
    used rather than ``double`` so ids above 2^53 stay distinct.
    """
    as_decimal = F.trim(_col(c)).try_cast("decimal(38,9)")
    whole = as_decimal == F.floor(as_decimal)
    return F.when(whole, as_decimal.try_cast("bigint"))


def normalize_phone(c: Column | str) -> Column:
    """Ten-digit North American number, or NULL.

    Keeps only digits, drops the leading 1 of an 11-digit number, and gives
    NULL for anything that is not then exactly ten digits.
    """
    digits = F.regexp_replace(_col(c).cast("string"), r"[^0-9]", "")
    ten = F.when(
        (F.length(digits) == 11) & digits.startswith("1"), F.substring(digits, 2, 10)
    ).otherwise(digits)
    return F.when(F.length(ten) == 10, ten)


def normalize_email(c: Column | str) -> Column:
    """Trimmed, lower-case e-mail address; NULL for empty."""
    return F.nullif(F.lower(F.trim(_col(c))), F.lit(""))
