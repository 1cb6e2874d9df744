import pytest
from unionframe.plans.contacts import name_match

PKG = "unionframe.plans.contacts"


def test_spellings_of_names_are_never_broadcast(spark):
    people = spark.createDataFrame([("OH", "Ann", "Lee", "a@example.net")], "state string, first_name string, last_name string, email string")
    known = spark.createDataFrame([(1, "OH", "Anne", "Lee", None)], "affiliate_id long, state string, firstname string, lastname string, personal_email string")
    found = name_match.subscriber_name_match(people, known)
    plan = found._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "spelling" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
    assert [tuple(r) for r in found.collect()] == [("a@example.net", 1, 1, False, 1)]
