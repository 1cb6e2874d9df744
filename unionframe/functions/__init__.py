"""Column expressions made from Spark's built-in functions."""

from unionframe.functions.dates import (
    cycle_of,
    format_percent,
    format_run_date,
    parse_iso_date,
    parse_mdy_date,
    parse_roster_date,
    period_start,
)
from unionframe.functions.ids import id_as_text, normalize_email, normalize_phone, numeric_member_ref
from unionframe.functions.numbers import first_decimal_number, implied_decimal, is_digit_string, parse_int
from unionframe.functions.text import (
    WHITESPACE,
    blank_to_null,
    canonical_value,
    clean_text,
    collapse_spaces,
    count_non_ascii,
    has_non_ascii,
    split_last,
    strip_whitespace,
    title_case,
)

__all__ = [
    "WHITESPACE",
    "blank_to_null",
    "canonical_value",
    "clean_text",
    "collapse_spaces",
    "count_non_ascii",
    "cycle_of",
    "first_decimal_number",
    "format_percent",
    "format_run_date",
    "has_non_ascii",
    "id_as_text",
    "implied_decimal",
    "is_digit_string",
    "normalize_email",
    "normalize_phone",
    "numeric_member_ref",
    "parse_int",
    "parse_iso_date",
    "parse_mdy_date",
    "parse_roster_date",
    "period_start",
    "split_last",
    "strip_whitespace",
    "title_case",
]
