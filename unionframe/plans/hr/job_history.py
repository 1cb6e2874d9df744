"""Job-code history from an employer's HR feed.

The history is the feed with repeated loads of a record removed, invalid
dates left out and codes trimmed.  Each person's records are ordered by
date, then record id, and carry the previous record's code.  The records are
sorted in ranges over all tasks, so a placeholder id that stands on a large share
of the feed does not fall to one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unionframe.functions.dates import parse_mdy_date
from unionframe.functions.text import strip_whitespace
from unionframe.operators.columns import filter_date_range
from unionframe.operators.ordering import with_previous
from unionframe.session import run_folder
from unionframe.sources.files import write_csv
from unionframe.sources.tables import read_table
from unionframe.staging import Scratch

EXTRACT_START = dt.date(2017, 6, 1)
EXTRACT_END = dt.date(2017, 7, 1)


def job_history(feed: DataFrame) -> DataFrame:
    """One row per record with a valid ``M/d/yyyy`` date, prior code attached."""
    records = (
        feed.dropDuplicates(["record_id"])
        .select(
            "record_id", "pernr", "work_state", "loaded_at",
            parse_mdy_date("effective_date").alias("effective_date"),
            strip_whitespace("job_code").alias("job_code"),
        )
        .where(F.col("effective_date").isNotNull())
    )
    return with_previous(records, "pernr", ["effective_date", "record_id"], "job_code", "prior_job_code")


def is_change(df: DataFrame):
    return F.coalesce(F.col("prior_job_code") != F.col("job_code"), F.lit(False))


def job_code_history(feed: DataFrame) -> DataFrame:
    h = job_history(feed)
    return h.select("record_id", "pernr", "effective_date", "job_code", "prior_job_code", is_change(h).alias("changed"))


def job_change_extract(feed: DataFrame, start: dt.date = EXTRACT_START, end: dt.date = EXTRACT_END) -> DataFrame:
    """One period's records with prior codes from the full history; unchanged codes stay."""
    h = filter_date_range(job_history(feed), "effective_date", start, end)
    return h.select("record_id", "pernr", "job_code", "prior_job_code", F.col("effective_date").alias("job_change_date"))


def export_job_change_extract(extract: DataFrame, path: str) -> None:
    """Export the period as CSV with a header, dates as ``MM/dd/yyyy``."""
    write_csv(extract.withColumn("job_change_date", F.date_format("job_change_date", "MM/dd/yyyy")), path)


def job_change_month_counts(feed: DataFrame) -> DataFrame:
    """Records, real code changes and people per month and work state."""
    h = job_history(feed)
    return (
        h.groupBy(F.trunc("effective_date", "month").alias("month"), "work_state")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(is_change(h)).alias("code_changes"),
            F.count_distinct("pernr").alias("persons"),
        )
    )


def run_job_code_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return job_code_history(read_table(spark, tables_dir, "job_history"))


def run_job_change_extract(spark: SparkSession, tables_dir: str, start: dt.date = EXTRACT_START, end: dt.date = EXTRACT_END) -> DataFrame:
    return job_change_extract(read_table(spark, tables_dir, "job_history"), start, end)


def deliver_job_change_extract(spark: SparkSession, tables_dir: str, csv_path: str | None = None) -> DataFrame:
    """The period's extract, also exported as CSV to a new folder."""
    extract = Scratch(spark, "job-changes").write(run_job_change_extract(spark, tables_dir), "extract")
    export_job_change_extract(extract, csv_path or f"{run_folder(spark, 'deliveries')}/job-changes")
    return extract


def run_job_change_month_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return job_change_month_counts(read_table(spark, tables_dir, "job_history"))
