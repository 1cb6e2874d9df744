"""E-mail subscribers matched to members by name and state, one misspelling allowed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unionframe.functions.text import blank_to_null, strip_whitespace
from unionframe.plans.contacts.members import dedupe_members
from unionframe.sources.tables import read_table


def _plain(c: str) -> Column:
    return blank_to_null(F.lower(strip_whitespace(c)))


def _named(people: DataFrame, first: str, last: str, **others: Column) -> DataFrame:
    """People with a state and a whole name; the rest match nobody."""
    parts = people.select(_plain("state").alias("state"), _plain(first).alias("f"), _plain(last).alias("l"), *[c.alias(k) for k, c in others.items()])
    return parts.dropna(subset=["state", "f", "l"]).withColumn("name", F.concat_ws(" ", "f", "l")).drop("f", "l")


def _with_one_letter_less(people: DataFrame) -> DataFrame:
    """Distinct names with each spelling left by dropping at most one character."""
    places = F.sequence(F.lit(0), F.length("name"))  # 0 drops nothing
    shorter = F.transform(places, lambda i: F.concat(F.col("name").substr(F.lit(1), i - 1), F.col("name").substr(i + 1, F.length("name"))))
    return people.select("state", "name").distinct().select("state", "name", F.explode(F.array_distinct(shorter)).alias("spelling"))


def subscriber_name_match(subscribers: DataFrame, members: DataFrame) -> DataFrame:
    """Pairs of subscriber e-mail and member whose states agree and whose names differ by at most one edit.

    Two names within one edit share a spelling once at most one character is
    dropped from each, so distinct names meet on those spellings and are then
    verified; subscribers and members join only to the confirmed name pairs.
    ``members`` holds one row per ``affiliate_id``.
    """
    asked = _named(subscribers, "first_name", "last_name", email=_plain("email")).dropna(subset=["email"]).distinct()
    known = _named(members, "firstname", "lastname", affiliate_id=F.col("affiliate_id"), member_email=_plain("personal_email"))
    a = _with_one_letter_less(asked)
    b = _with_one_letter_less(known).withColumnRenamed("name", "member_name")
    # The spellings of a name take many times its bytes, more than Spark reckons when it looks for a side to broadcast.
    pairs = a.join(b.hint("merge"), ["state", "spelling"]).select("state", "name", "member_name").withColumn(
        "edits", F.levenshtein("name", "member_name")
    ).where("edits <= 1").distinct()
    matches = asked.join(pairs, ["state", "name"]).join(known.withColumnRenamed("name", "member_name"), ["state", "member_name"])
    found = matches.groupBy("email", "affiliate_id").agg(
        F.min("edits").alias("edits"), F.max(F.coalesce(F.col("member_email") == F.col("email"), F.lit(False))).alias("same_email")
    )
    return found.join(found.groupBy("email").agg(F.count("*").alias("members")), "email").select(
        "email", "affiliate_id", "edits", "same_email", "members"
    )


def run_subscriber_name_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    members = dedupe_members(read_table(spark, tables_dir, "member_match"))
    return subscriber_name_match(read_table(spark, tables_dir, "email_subscribers"), members)
