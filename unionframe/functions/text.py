"""Text cleaning expressions.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation (``title_case`` uses a higher-order function, which is
interpreted but still stays in the JVM).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as whitespace when stripping a value: the same set that
# Python's str.strip() removes (ASCII controls 9-13 and 28-31, space, NEL,
# no-break space and the Unicode space separators).
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove every kind of whitespace from both ends (plain ``trim`` keeps tabs)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def collapse_spaces(c: Column | str) -> Column:
    """Turn runs of spaces into one space; tabs are left alone.

    The regular expression runs only on values that hold a double space.
    """
    col = _col(c)
    return F.when(F.instr(col, "  ") > 0, F.regexp_replace(col, " {2,}", " ")).otherwise(col)


def blank_to_null(c: Column | str) -> Column:
    """NULL for the empty string."""
    return F.nullif(_col(c), F.lit(""))


def clean_text(c: Column | str) -> Column:
    """Strip, collapse runs of spaces, and make an empty result NULL."""
    return blank_to_null(collapse_spaces(strip_whitespace(c)))


def split_last(c: Column | str, sep: str) -> tuple[Column, Column]:
    """Split once at the last ``sep``: (before, after).

    With no separator the result is (whole value, NULL).
    """
    col = _col(c)
    after = F.substring_index(col, sep, -1)
    before = col.substr(F.lit(1), F.length(col) - F.length(after) - F.lit(len(sep)))
    has_sep = F.instr(col, sep) > 0
    return (
        F.when(has_sep, before).otherwise(col),
        F.when(has_sep, after),
    )


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter after any non-letter, lower-case the rest.

    ``O'BRIEN`` -> ``O'Brien``, ``SMITH-JONES`` -> ``Smith-Jones``,
    ``12TH ST`` -> ``12Th St``.  The value is cut after every non-letter and
    each piece is capitalised with ``initcap``.
    """
    col = _col(c)
    pieces = F.split(col, r"(?<=[^\p{L}])")
    general = F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")
    # Values made of letters and spaces only (most names) need no split:
    # initcap capitalises after spaces, which are then the only non-letters.
    return F.when(col.rlike(r"[^\p{L} ]"), general).otherwise(F.initcap(col))


def count_non_ascii(c: Column | str) -> Column:
    """Number of characters whose code point is above 127."""
    col = _col(c)
    return (F.length(col) - F.length(F.regexp_replace(col, r"[^\x00-\x7F]", ""))).cast("bigint")


def has_non_ascii(c: Column | str) -> Column:
    return _col(c).rlike(r"[^\x00-\x7F]")


def canonical_value(c: Column | str, values: list[str]) -> Column:
    """Map a value to the member of ``values`` it equals, ignoring case and
    surrounding whitespace; anything else gives NULL."""
    key = F.lower(strip_whitespace(c))
    expr = F.lit(None).cast("string")
    for v in reversed(values):
        expr = F.when(key == F.lit(v.lower()), F.lit(v)).otherwise(expr)
    return expr
