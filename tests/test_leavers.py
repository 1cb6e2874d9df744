"""Chances that dues payers stop paying, on invented members."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from pyspark.sql import Observation
from pyspark.sql import functions as F

from unionframe.plans.dues import leavers

CYCLES = [(dt.date(2017 + m // 12, m % 12 + 1, 1), c) for m in range(13) for c in "12"]
SCHEMA = "uuid string, pu string, time_period date, cycle string, dues_rate decimal(19,2), paid_dues decimal(19,2), not_in_pay_status string"


def invented_rows(upto=len(CYCLES)):
    """Members join at any time; those who start to pay short stop paying two cycles later."""
    rng, rows = random.Random(5), []
    for m in range(400):
        start, end = rng.randrange(12), rng.randrange(12, 60)
        for nr in range(start, min(end, len(CYCLES))):
            if rng.random() < 0.95 and nr < upto:
                rows.append((f"m{m}", f"u{m % 3}", *CYCLES[nr], Decimal(10), Decimal(4 if end - nr <= 2 else 10), ""))
    return rows


@pytest.fixture(scope="module")
def scored(spark):
    return leavers.dues_leaver_risk(spark.createDataFrame(invented_rows(), SCHEMA)).collect()


def test_outcomes_equal_a_plain_search(scored):
    there = {(r[0], CYCLES.index(r[2:4])) for r in invented_rows()}
    last = len(CYCLES) - 1
    expected = {(m, nr): None if nr == last else not any((m, nr + k) in there for k in (4, 5, 6)) for m, nr in there if nr in (last, last - 6)}
    assert {(r.uuid, CYCLES.index((r.time_period, r.cycle))): r.has_left for r in scored} == expected
    assert len(scored) == len(expected)


def test_later_rows_do_not_change_scores(spark, scored):
    upto = len(CYCLES) - 6
    earlier = leavers.dues_leaver_risk(spark.createDataFrame(invented_rows(upto), SCHEMA)).collect()
    now = {r.uuid: r.risk for r in scored if (r.time_period, r.cycle) == CYCLES[upto - 1]}
    then = {r.uuid: r.risk for r in earlier if (r.time_period, r.cycle) == CYCLES[upto - 1]}
    assert now.keys() == then.keys()
    assert all(abs(now[m] - then[m]) < 1e-6 for m in now)


def test_leavers_stand_out(scored):
    left, stayed = ([r.risk for r in scored if r.has_left is x] for x in (True, False))
    assert sum(left) / len(left) > 2 * sum(stayed) / len(stayed)


@pytest.mark.parametrize("rows", [[], [("a", "u", *CYCLES[0], None, None, None)]])
def test_too_little_history(spark, rows):
    out = leavers.dues_leaver_risk(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r.risk for r in out] == pytest.approx([0.5] * len(rows))


def test_scores_in_a_session_that_observed_metrics(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get == {"n": 3}
    out = leavers.dues_leaver_risk(spark.createDataFrame([("a", "u", *CYCLES[0], None, None, None)], SCHEMA)).collect()
    assert [r.risk for r in out] == pytest.approx([0.5])
