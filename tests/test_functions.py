"""Edge cases of the column expressions, on rows the tests build."""

import pytest
from pyspark.sql import functions as F

from unionframe.functions import (
    clean_text,
    count_non_ascii,
    implied_decimal,
    normalize_phone,
    numeric_member_ref,
    parse_mdy_date,
    parse_roster_date,
    split_last,
    strip_whitespace,
    title_case,
)


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("raw,expected", [("\t A   B ", "A B"), ("   ", None), ("NA", "NA"), (" x　", "x"), (None, None)])
def test_clean_text(spark, raw, expected):
    assert one(spark, clean_text, raw) == expected


def test_strip_keeps_inner_tabs(spark):
    assert one(spark, strip_whitespace, "\x1c a\tb \x1f") == "a\tb"


@pytest.mark.parametrize("raw,expected", [("A,B,C", ("A,B", "C")), ("A", ("A", None)), ("A,", ("A", "")), (None, (None, None))])
def test_split_last_comma(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "v string")
    a, b = split_last(F.col("v"), ",")
    r = df.select(a.alias("a"), b.alias("b")).first()
    assert (r.a, r.b) == expected


@pytest.mark.parametrize("raw,expected", [("O'BRIEN", "O'Brien"), ("SMITH-JONES", "Smith-Jones"), ("12TH ST", "12Th St"), ("mcdonald", "Mcdonald"), ("", "")])
def test_title_case(spark, raw, expected):
    assert one(spark, title_case, raw) == expected


@pytest.mark.parametrize("raw,expected", [("0123", "1.23"), ("0250075", "2500.75"), ("0", "0.00")])
def test_implied_decimal(spark, raw, expected):
    assert str(one(spark, implied_decimal, raw)) == expected


def test_implied_decimal_rejects_text(spark):
    with pytest.raises(Exception):
        one(spark, implied_decimal, "12.5")


@pytest.mark.parametrize("raw,expected", [("0123", 123), ("123.0", 123), (" 12 ", 12), ("12.5", None), ("x1", None), ("", None), (None, None)])
def test_numeric_member_ref(spark, raw, expected):
    assert one(spark, numeric_member_ref, raw) == expected


@pytest.mark.parametrize("raw,expected", [("(331) 555-4941", "3315554941"), ("1-331-555-4941", "3315554941"), ("555-4941", None), ("23315554941", None), (None, None)])
def test_normalize_phone(spark, raw, expected):
    assert one(spark, normalize_phone, raw) == expected


def test_dates(spark):
    import datetime as dt

    assert one(spark, parse_mdy_date, "5/4/2017") == dt.date(2017, 5, 4)
    assert one(spark, parse_mdy_date, "02/30/2017") is None
    assert one(spark, parse_mdy_date, "2017-05-04") is None
    assert one(spark, parse_roster_date, "2017-05-04") == dt.date(2017, 5, 4)
    assert one(spark, parse_roster_date, "13/01/2017") is None


def test_non_ascii_count(spark):
    assert one(spark, count_non_ascii, "café é\t") == 2
    assert one(spark, count_non_ascii, "plain\ttext") == 0
