"""Employer rosters: checks against the requested template, standardisation,
and changes between consecutive submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from unionframe.functions.dates import parse_roster_date
from unionframe.functions.numbers import first_decimal_number
from unionframe.functions.text import canonical_value, clean_text, strip_whitespace, title_case
from unionframe.operators.changes import set_changes
from unionframe.operators.joins import small_side
from unionframe.sources.tables import read_table

# The 20 columns employers are asked to send, in the template's order.
TEMPLATE_COLUMNS = [
    "id_value", "first_name", "middle_name", "last_name", "member_status", "dues_deducted",
    "no_dues_reason", "rate_of_pay", "job_title", "work_location", "reporting_location", "shift",
    "mail_address_line_1", "city", "state", "zip", "hire_date", "local_number", "birth_date",
    "employment_status",
]
# Member-status values the template allows.
MEMBER_STATUSES = ["Active", "AFP", "Non-Member"]


def missing_template_columns(roster: DataFrame) -> list[str]:
    """Template columns absent from a roster's schema (a schema check, no data read)."""
    return [c for c in TEMPLATE_COLUMNS if c not in roster.columns]


def roster_check(roster: DataFrame) -> DataFrame:
    """Per submission: rows, bad member statuses, template columns empty in
    every row, and whether it passed.  One aggregate pass."""
    missing = missing_template_columns(roster)
    if missing:
        raise ValueError(f"roster lacks template columns: {missing}")
    counts = [F.count(c).alias(f"__n_{i}") for i, c in enumerate(TEMPLATE_COLUMNS)]
    per = roster.groupBy("employer_code", "submitted_on").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.coalesce(F.col("member_status").isin(MEMBER_STATUSES), F.lit(False))).alias("bad_member_status"),
        *counts,
    )
    empty = F.array_compact(
        F.array(*[F.when(F.col(f"__n_{i}") == 0, F.lit(c)) for i, c in enumerate(TEMPLATE_COLUMNS)])
    )
    return per.select(
        "employer_code", "submitted_on", "rows", "bad_member_status",
        F.array_sort(empty).alias("empty_columns"),
    ).withColumn("passed", (F.col("bad_member_status") == 0) & (F.size("empty_columns") == 0))


def _name(c: str):
    return F.nullif(title_case(clean_text(c)), F.lit(""))


def roster_standardize(roster: DataFrame) -> DataFrame:
    """Clean names, member status, pay rate, dates and ZIP codes, row by row."""
    zip_trim = F.trim(F.col("zip"))
    return roster.select(
        "employer_code", "submitted_on", "id_value",
        _name("first_name").alias("first_name"),
        _name("middle_name").alias("middle_name"),
        _name("last_name").alias("last_name"),
        canonical_value("member_status", MEMBER_STATUSES).alias("member_status"),
        first_decimal_number(F.col("rate_of_pay")).alias("rate_of_pay"),
        parse_roster_date("hire_date").alias("hire_date"),
        parse_roster_date("birth_date").alias("birth_date"),
        F.when(zip_trim.rlike(r"^[0-9]{3,4}$"), F.lpad(zip_trim, 5, "0")).otherwise(zip_trim).alias("zip"),
    )


def roster_active_without_dues(roster: DataFrame) -> DataFrame:
    """Active members (any case, trimmed) whose dues are not deducted."""
    active = F.lower(strip_whitespace("member_status")) == "active"
    deducted = F.coalesce(F.lower(strip_whitespace("dues_deducted")) == "yes", F.lit(False))
    return roster.where(active & ~deducted).select(
        "employer_code", "submitted_on", "id_value", "member_status", "dues_deducted", "no_dues_reason"
    )


def roster_changes(roster: DataFrame) -> DataFrame:
    """People added and removed between an employer's consecutive rosters."""
    return set_changes(roster, "employer_code", "submitted_on", "id_value", "added", "removed")


def roster_employment_history(roster: DataFrame) -> DataFrame:
    """Dated spells in which an employer's consecutive rosters list a person unchanged.

    Windows run per person, over at most one row per roster; the order of an
    employer's rosters comes from their distinct dates.
    """
    state = ["member_status", "employment_status", "job_title", "rate_of_pay"]
    values = F.struct(
        canonical_value("member_status", MEMBER_STATUSES).alias("member_status"),
        F.nullif(strip_whitespace("employment_status"), F.lit("")).alias("employment_status"),
        F.nullif(strip_whitespace("job_title"), F.lit("")).alias("job_title"),
        first_decimal_number(F.col("rate_of_pay")).alias("rate_of_pay"),
    )
    listed = roster.groupBy("employer_code", "id_value", "submitted_on").agg(F.min(values).alias("state"))
    by_date = W.partitionBy("employer_code").orderBy("submitted_on")
    rosters = roster.select("employer_code", "submitted_on").distinct().select(
        "*", F.row_number().over(by_date).alias("nr"), F.lead("submitted_on").over(by_date).alias("next_on")
    )
    person = W.partitionBy("employer_code", "id_value").orderBy("nr")
    follows = (F.lag("nr").over(person) == F.col("nr") - 1) & F.lag("state").over(person).eqNullSafe(F.col("state"))
    steps = listed.join(small_side(rosters), ["employer_code", "submitted_on"]).select(
        "*", F.when(follows, 0).otherwise(1).alias("starts"), F.lead("nr").over(person).alias("next_nr")
    )
    spells = steps.withColumn("spell", F.sum("starts").over(person)).groupBy("employer_code", "id_value", "spell").agg(
        F.min("submitted_on").alias("valid_from"), F.max_by("next_on", "nr").alias("valid_to"),
        F.first("state").alias("state"), F.count("*").alias("submissions"),
        (F.max_by("next_nr", "nr") == F.max("nr") + 1).alias("listed_next"),
    )
    reason = F.when(F.col("valid_to").isNotNull(), F.when(F.col("listed_next"), "changed").otherwise("left"))
    return spells.select(
        "employer_code", "id_value", "valid_from", "valid_to", *[F.col(f"state.{c}").alias(c) for c in state],
        "submissions", reason.alias("end_reason"),
    )


def run_roster_employment_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roster_employment_history(read_table(spark, tables_dir, "employer_roster"))


def run_roster_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roster_check(read_table(spark, tables_dir, "employer_roster"))


def run_roster_standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roster_standardize(read_table(spark, tables_dir, "employer_roster"))


def run_roster_active_without_dues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roster_active_without_dues(read_table(spark, tables_dir, "employer_roster"))


def run_roster_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roster_changes(read_table(spark, tables_dir, "employer_roster"))
