"""Follow-up on loaded dues: outstanding cycles, retention of members, arrears,
and the payments that employers report beside those in the dues files."""

from __future__ import annotations

import logging
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from unionframe.functions.dates import period_start
from unionframe.operators.joins import small_side
from unionframe.plans.dues.ingest import DUES_COLUMNS, ingest_rows
from unionframe.session import run_folder
from unionframe.sources.files import write_csv
from unionframe.sources.tables import read_table
from unionframe.staging import Scratch

MONEY = "decimal(29,2)"
log = logging.getLogger(__name__)


def dues_missing_files(lines: DataFrame, rows: DataFrame) -> DataFrame:
    """Pay cycles without loaded dues, per payroll unit.

    A unit owes every cycle (two a month) from its own first one to the latest
    of any unit.  Each outstanding cycle shows whether files came and were all
    rejected, and the unit's last loaded cycle before it.  Lines are reduced to
    one row per file first; windows then run over a unit's cycles.
    """
    loaded = rows.groupBy("file_name").agg(F.count("*").alias("records"), F.sum("paid_dues").alias("paid"))
    batches = (
        lines.select("pay_unit", "dues_cycle", "file_name").distinct().join(loaded, "file_name", "left")
        .groupBy("pay_unit", "dues_cycle")
        .agg(F.count("*").alias("files"), F.sum("records").alias("records"), F.sum("paid").cast(MONEY).alias("paid"))
    )
    spans = batches.groupBy("pay_unit").agg(F.min("dues_cycle").alias("first"), F.max("dues_cycle").alias("last"))
    spans = spans.withColumn("last", F.max("last").over(W.partitionBy()))
    months = F.explode(F.sequence(period_start("first"), period_start("last"), F.expr("INTERVAL 1 MONTH")))
    expected = (
        spans.select("*", months.alias("month"))
        .select("*", F.explode(F.array(F.lit("1"), F.lit("2"))).alias("part"))
        .select("pay_unit", "first", "last", F.concat_ws("_", F.date_format("month", "yyyyMM"), "part").alias("dues_cycle"))
        .where(F.col("dues_cycle").between(F.col("first"), F.col("last")))
    )
    earlier = W.partitionBy("pay_unit").orderBy("dues_cycle").rowsBetween(W.unboundedPreceding, -1)
    newest = F.when(F.col("records") > 0, F.struct("dues_cycle", "records", "paid"))
    owed = expected.join(batches, ["pay_unit", "dues_cycle"], "left").withColumn("newest", F.last(newest, ignorenulls=True).over(earlier))
    return owed.where(F.col("records").isNull()).select(
        "pay_unit", "dues_cycle",
        F.when(F.col("files") > 0, "rejected").otherwise("missing").alias("status"),
        F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        F.col("newest.dues_cycle").alias("last_loaded_cycle"),
        F.col("newest.records").alias("last_records"),
        F.col("newest.paid").alias("last_paid_dues"),
    )


def dues_retention_cohorts(rows: DataFrame) -> DataFrame:
    """Members by the month they first appear, and how many remain in each later month.

    A member remains until their last month, gaps included.  Members are
    counted by first and last month before any month is spread out, so only
    month pairs are expanded.
    """
    members = rows.groupBy("uuid").agg(F.min("time_period").alias("cohort"), F.max("time_period").alias("last"))
    spans = members.groupBy("cohort", "last").agg(F.count("*").alias("n"))
    end = F.max("last").over(W.partitionBy())
    spread = spans.withColumn("end", end).select(
        "cohort", "last", "n", F.explode(F.sequence("cohort", "end", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    months = rows.select(F.col("time_period").alias("month")).distinct()
    counted = spread.join(months, "month", "left_semi").groupBy("cohort", "month").agg(
        F.sum("n").alias("members"),
        F.sum(F.when(F.col("last") >= F.col("month"), F.col("n")).otherwise(0)).alias("remaining"),
    )
    return counted.select(
        "cohort", "month", F.months_between("month", "cohort").cast("int").alias("months_since"),
        "members", "remaining", (F.col("remaining") / F.col("members")).alias("retention"),
    )


def dues_paid_through(rows: DataFrame) -> DataFrame:
    """Each dues payer's balance, and the pay cycle through which their dues are paid.

    Payments settle the oldest dues first, whenever they were made.  Rows are
    summed per member and cycle before any window, so a window holds at most one
    row for each pay cycle.
    """
    cycles = rows.groupBy("uuid", "time_period", "cycle").agg(
        F.coalesce(F.sum("dues_rate"), F.lit(0)).cast(MONEY).alias("dues"),
        F.coalesce(F.sum("paid_dues"), F.lit(0)).cast(MONEY).alias("paid"),
    )
    member = W.partitionBy("uuid")
    balance = cycles.select(
        "uuid", "time_period", "cycle",
        F.sum("dues").over(member.orderBy("time_period", "cycle")).cast(MONEY).alias("due"),
        F.sum("paid").over(member).cast(MONEY).alias("paid_total"),
    )
    settled = F.col("due") <= F.col("paid_total")
    members = balance.groupBy("uuid").agg(
        F.max("due").alias("dues_total"), F.max("paid_total").alias("paid_total"),
        F.max(F.when(settled, F.struct("time_period", "cycle"))).alias("through"),
        F.count_if(~settled).alias("unpaid_cycles"),
    )
    return members.select(
        "uuid", "dues_total", "paid_total", (F.col("dues_total") - F.col("paid_total")).cast(MONEY).alias("arrears"),
        F.col("through.time_period").alias("paid_through_period"), F.col("through.cycle").alias("paid_through_cycle"),
        "unpaid_cycles",
    )


def _reported(reports: DataFrame) -> DataFrame:
    return reports.distinct().withColumn("__id", F.regexp_replace("id_value", r"(?U)[\s-]", ""))


def reports_without_id(reports: DataFrame) -> int:
    """Distinct reported deductions that name nobody."""
    return _reported(reports).where(F.coalesce("__id", F.lit("")) == "").count()


def roster_dues_reconciliation(reports: DataFrame, rows: DataFrame) -> DataFrame:
    """Reported deductions beside the dues files, per month and person.

    Both sides are stacked and summed in one aggregate.  People are known by the
    MD5 of their id; reports without an id are left out (``reports_without_id``
    counts them).
    """
    reported = _reported(reports).where(F.col("__id") != "").select(
        F.col("report_month").alias("month"), F.md5("__id").alias("id_hash"), F.substring("pay_unit", 2, 1 << 20).alias("pu"),
        F.coalesce("deducted_cents", F.lit(0)).alias("cents"),
    )
    paid = rows.select(F.col("time_period").alias("month"), F.col("uuid").alias("id_hash"), "pu", "paid_dues", "cycle")
    sums = reported.unionByName(paid, allowMissingColumns=True).groupBy("month", "id_hash").agg(
        F.array_sort(F.collect_set("pu")).alias("pay_units"),
        (F.sum("cents").cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast(MONEY).alias("reported_dues"),
        F.sum("paid_dues").cast(MONEY).alias("paid_dues"),
        F.size(F.collect_set("cycle")).cast("bigint").alias("cycles"),
    )
    outcome = (
        F.when(F.col("paid_dues").isNull(), "not in dues files")
        .when(F.col("reported_dues").isNull(), "not reported")
        .when(F.col("reported_dues") == F.col("paid_dues"), "agrees")
        .otherwise("differs")
    )
    return sums.withColumn("outcome", outcome)


def _batch_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("folder", "pu", "time_period", "cycle").agg(
        F.count_distinct("file_name").alias("files"), F.count("*").alias("records"),
        F.sum("paid_dues").cast(MONEY).alias("paid_dues_total"), F.sum("biweekly_wage").cast(MONEY).alias("biweekly_wage_total"),
    )


def export_dues_batches(lines: DataFrame, rows: DataFrame, path: str, run_date: str, project: str) -> DataFrame:
    """Export each unit's cycle to its own CSV folder under ``path`` and list the exports.

    Counts and totals are taken from the exported files.  Raises if they differ
    from those of ``rows``, the loaded table.
    """
    name = F.concat_ws("_", F.lit(run_date), F.lit(project), "pay_unit", F.lit("dues"), "dues_cycle", F.lit("postgres.csv"))
    folders = lines.select("file_name", name.alias("folder")).distinct()
    named = rows.join(small_side(folders), "file_name")
    write_csv(named, path, partition_by=["folder"])
    # A field holds no line feed, but may hold a carriage return.
    reader = rows.sparkSession.read.schema(named.schema).options(header=True, escape='"', nullValue="\\N", lineSep="\n")
    files = reader.csv(path)
    # Stored, so that the many small exports are opened once.
    totals = Scratch(rows.sparkSession, "dues-export-totals")
    exported, loaded = totals.write(_batch_totals(files), "exported"), totals.write(_batch_totals(named), "loaded")
    if not (exported.exceptAll(loaded).isEmpty() and loaded.exceptAll(exported).isEmpty()):
        raise ValueError(f"exports under {path} disagree with the loaded table")
    return exported


def run_dues_export_manifest(spark: SparkSession, tables_dir: str, run_date: str = "20190701", project: str = "payroll") -> DataFrame:
    lines = read_table(spark, tables_dir, "dues_lines")
    rows = Scratch(spark, "dues-export").write(ingest_rows(lines).select(*DUES_COLUMNS), "rows")
    return export_dues_batches(lines, rows, f"{run_folder(spark, 'exports')}/dues", run_date, project)


def run_dues_missing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_table(spark, tables_dir, "dues_lines")
    return dues_missing_files(lines, ingest_rows(lines))


def run_dues_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dues_retention_cohorts(ingest_rows(read_table(spark, tables_dir, "dues_lines")))


def run_dues_paid_through(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dues_paid_through(ingest_rows(read_table(spark, tables_dir, "dues_lines")))


def run_roster_dues_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    reports = read_table(spark, tables_dir, "deduction_reports")
    log.warning("%d reported deductions have no id and are left out", reports_without_id(reports))
    return roster_dues_reconciliation(reports, ingest_rows(read_table(spark, tables_dir, "dues_lines")))
