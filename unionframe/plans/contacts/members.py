"""Member records: one surviving row per member."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unionframe.sources.tables import read_table

MEMBER_COLUMNS = [
    "affiliate_id", "firstname", "lastname", "personal_email", "phone", "district_or_region",
    "union_local", "regaddrline1", "regaddrline2", "regaddrcity", "regaddrstate", "regaddrzip",
    "countyname", "congressionaldistrict", "state", "partisanscore", "updated_at",
]


def dedupe_members(members: DataFrame) -> DataFrame:
    """One row per member id: the most recently updated row.

    A NULL ``updated_at`` counts as earliest; exact repeated rows are one
    row; among distinct rows tied on the latest time, the smallest row
    (column by column in table order, NULL first) survives.  Two grouped
    aggregates do this -- the smallest row per (id, time), then the latest
    time per id -- so no member's rows are ever sorted or gathered in one
    task, however many there are.
    """
    rest = [c for c in MEMBER_COLUMNS if c != "affiliate_id"]
    per_time = members.groupBy("affiliate_id", "updated_at").agg(
        F.min(F.struct(*[F.col(c) for c in rest])).alias("row")
    )
    latest = per_time.groupBy("affiliate_id").agg(
        F.max_by("row", F.struct(F.col("updated_at"))).alias("row")
    )
    return latest.select("affiliate_id", *[F.col(f"row.{c}").alias(c) for c in rest])


def run_dedupe_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe_members(read_table(spark, tables_dir, "member_match"))
