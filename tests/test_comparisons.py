"""Arrears, pay comparisons, and names matched despite misspellings."""

import datetime as dt
from decimal import Decimal

import pytest
from unionframe.plans.contacts import name_match
from unionframe.plans.dues import reports
from unionframe.plans.rosters import pay

CONTACTS, DUES, ROSTERS = (f"unionframe.plans.{p}" for p in ("contacts", "dues", "rosters"))


def test_payments_settle_the_oldest_dues_first(spark):
    may, june = dt.date(2018, 5, 1), dt.date(2018, 6, 1)
    rows = [("late payer", may, "1", 10, 0), ("late payer", may, "2", 10, 0), ("late payer", june, "1", 10, 25),
            ("two units", may, "1", 5, 5), ("two units", may, "1", 5, 6), ("never paid", june, "1", 7, 0)]
    rows = [(u, t, c, Decimal(due), Decimal(paid)) for u, t, c, due, paid in rows]
    df = spark.createDataFrame(rows, "uuid string, time_period date, cycle string, dues_rate decimal(19,2), paid_dues decimal(19,2)")
    out = {r.uuid: (r.arrears, r.paid_through_period, r.paid_through_cycle, r.unpaid_cycles) for r in reports.dues_paid_through(df).collect()}
    assert out == {"late payer": (5, may, "2", 1), "two units": (-1, may, "1", 0), "never paid": (7, None, None, 1)}


def test_pay_of_others_leaves_out_the_employer(spark):
    # Made-up rates: many ties, employers of very different size.
    people = [(f"e{e}", "Clerk" if i % 3 else "  clerk ".strip().upper(), (i * 7 + e * 3) % 11 + (e == 4) * 20) for e in range(6) for i in range(e * e)]
    rows = [(e, t, Decimal(p), None) for e, t, p in people]
    df = spark.createDataFrame(rows, "employer_code string, job_title string, rate_of_pay decimal(10,2), valid_to date")
    for r in pay.roster_pay_comparison(df).collect():
        rest = sorted(p for e, _, p in people if e != r.employer_code)
        assert r.other_people == len(rest)
        assert r.other_median_pay == Decimal(rest[(len(rest) - 1) // 2] + rest[len(rest) // 2]) / 2


def test_one_edit_anywhere_matches_and_two_do_not(spark):
    # Invented names.
    names = [("a", "Ana", "Núñez"), ("b", "An", "núñez"), ("c", "Anna", "Nuñez"), ("d", " ANA", "Núñex "), ("e", "naA", "Núñez"), ("f", "Ana", None)]
    subscribers = spark.createDataFrame([(f"{e}@x", f, l, "md") for e, f, l in names], "email string, first_name string, last_name string, state string")
    members = spark.createDataFrame([(1, "Ana", "Núñez", "MD ", "A@x")], "affiliate_id long, firstname string, lastname string, state string, personal_email string")
    out = {r.email: (r.edits, r.same_email) for r in name_match.subscriber_name_match(subscribers, members).collect()}
    assert out == {"a@x": (0, True), "b@x": (1, False), "d@x": (1, False)}
