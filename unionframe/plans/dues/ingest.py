"""Dues ingest: raw fixed-width lines to a clean, typed, validated table,
and the reports built on it.

Order matters and follows the file's structure: the trailer goes before any
numeric conversion, spaces collapse before names are split, and the id is
stripped before it is hashed.  Parsing and cleaning are one projection (one
narrow stage on the executors); only the per-file gate needs a shuffle.

Storing the rows, exports and reports of a delivery is the work of
``plans.dues.load``.  Raw member ids never leave the executors -- outputs carry
the MD5 of the id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unionframe.functions.dates import cycle_of, period_start
from unionframe.functions.numbers import implied_decimal
from unionframe.functions.text import clean_text, split_last, strip_whitespace, title_case
from unionframe.operators.joins import small_side
from unionframe.operators.quality import null_profile
from unionframe.operators.changes import set_changes
from unionframe.plans.dues.checks import DUES_LAYOUT, FIELD_NAMES, file_gate
from unionframe.sources.files import cut_fields
from unionframe.sources.tables import read_table

# One row per physical line of a delivered file.
DUES_LINES_SCHEMA = (
    "pay_unit string, dues_cycle string, file_name string, line_no long, record string, received_at timestamp"
)

# Bargaining-unit code -> (bargaining unit, branch).  Codes &, V, X and Y are
# allowed but have no labels.
BU_LABELS = {
    "A": ("Administrative and Clerical", "Executive"),
    "R": ("Primary Level Supervisor", "Executive"),
    "P": ("Professional", "Executive"),
    "S": ("Secondary Level Supervisor", "Executive"),
    "G": ("Judiciary", "Judicial"),
    "U": ("Judiciary", "Judicial"),
    "6": ("Judiciary", "Judicial"),
    "7": ("Judiciary", "Judicial"),
}
MONEY_FIELDS = ["dues_rate", "paid_dues", "biweekly_wage"]
DUES_COLUMNS = [
    "file_name", "pu", "time_period", "cycle", "uuid", "key_type", "filler1", "auth_dept_code", "loc_code",
    "last_name", "first_name", "middle_name", "class", "whitespace1", "dues_rate", "home_address", "home_city",
    "home_state", "home_zip5", "home_zip4", "member_type", "bu", "job_title_code", "paid_dues", "biweekly_wage",
    "filler3", "gender", "filler4", "anniversary", "increment_step", "filler5", "not_in_pay_status", "filler6",
    "misc_deduct", "barg_unit", "branch",
]
PARTITION_COLUMNS = ["pu", "time_period", "cycle"]


def _label_map(index: int):
    pairs = []
    for code, labels in BU_LABELS.items():
        pairs += [F.lit(code), F.lit(labels[index])]
    return F.create_map(*pairs)


def clean_records(records: DataFrame) -> DataFrame:
    """Cut, clean and type data records of passing files (one projection).

    Every field is stripped, runs of spaces become one, and empty becomes
    NULL.  ``last_name`` (``LAST,FIRST M``) splits at its last comma, both
    parts trimmed, then the first name at its last space; ``home_city``
    splits at its last space into city and state.  Names, city, state and
    address are title-cased.  Money is digits / 100, the id is replaced by
    the MD5 of the stripped id, and the batch comes from the file's unit and
    cycle code.
    """
    raw = records.select(
        "file_name", "pay_unit", "dues_cycle", "received_at", *cut_fields(F.col("record"), DUES_LAYOUT)
    )
    clean = {n: clean_text(n) for n in FIELD_NAMES}
    last, first_rest = split_last(clean["last_name"], ",")
    first_trimmed = strip_whitespace(first_rest)
    first, middle = split_last(first_trimmed, " ")
    city, state = split_last(clean["home_city"], " ")
    out = {
        "file_name": F.col("file_name"),
        "pu": F.substring("pay_unit", 2, 1 << 20),
        "time_period": period_start("dues_cycle"),
        "cycle": cycle_of("dues_cycle"),
        "uuid": F.md5(strip_whitespace("uuid")),
        "last_name": title_case(strip_whitespace(last)),
        "first_name": title_case(first),
        "middle_name": title_case(middle),
        "home_address": title_case(clean["home_address"]),
        "home_city": title_case(city),
        "home_state": title_case(state),
        "misc_deduct": clean["misc_deduct"].cast("int"),
        "barg_unit": F.element_at(_label_map(0), clean["bu"]),
        "branch": F.element_at(_label_map(1), clean["bu"]),
    }
    for m in MONEY_FIELDS:
        out[m] = implied_decimal(clean[m])
    columns = [out.get(c, clean.get(c)).alias(c) for c in DUES_COLUMNS]
    return raw.select(*columns, "received_at")


def passing_records(lines: DataFrame, gate: DataFrame) -> DataFrame:
    """Data records of the files the gate passed, with the file's arrival time."""
    # A passing file ends in a trailer, so its last non-empty line is no data record.
    passed = small_side(gate.where("passed").select("file_name", "received_at", F.col("last_line_no").alias("__trailer")))
    records = lines.where(F.col("record") != "").drop("received_at").join(passed, "file_name")
    return records.where(~F.col("line_no").eqNullSafe(F.col("__trailer"))).drop("__trailer")


def ingest_rows(lines: DataFrame) -> DataFrame:
    """Clean dues rows of passing files, plus each file's ``received_at``."""
    return clean_records(passing_records(lines, file_gate(lines)))


def dues_ingest(lines: DataFrame) -> DataFrame:
    return ingest_rows(lines).select(*DUES_COLUMNS)


def dues_null_profile(rows: DataFrame) -> DataFrame:
    return null_profile(rows.select(*DUES_COLUMNS), DUES_COLUMNS)


def dues_totals_by_unit(rows: DataFrame) -> DataFrame:
    """Members, records and exact decimal sums per unit, cycle and bargaining unit."""
    return rows.groupBy("pu", "time_period", "cycle", "barg_unit").agg(
        F.count_distinct("uuid").alias("members"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("not_in_pay_status") == "Y").alias("not_in_pay_status_records"),
        F.sum("paid_dues").alias("paid_dues_total"),
        F.sum("biweekly_wage").alias("biweekly_wage_total"),
    )


CURRENT_COLUMNS = [
    "uuid", "pu", "time_period", "cycle", "file_name", "last_name", "first_name", "middle_name",
    "home_address", "home_city", "home_state", "home_zip5", "bu", "barg_unit", "dues_rate", "paid_dues",
    "biweekly_wage",
]


def current_member_state(rows: DataFrame) -> DataFrame:
    """Mergeable per-member state: the newest record, its ordering key, the
    first period and the set of (period, cycle) pairs seen.

    Newest means the latest (time_period, cycle), then the file with the
    latest ``received_at``, then the greatest file name.  The pair set is
    bounded by the number of pay cycles, and is built from distinct pairs.
    """
    order = F.struct("time_period", "cycle", "received_at", "file_name")
    values = [c for c in CURRENT_COLUMNS if c != "uuid"]
    newest = rows.groupBy("uuid").agg(
        F.max_by(F.struct(*values), order).alias("record"),
        F.max(order).alias("order_key"),
        F.min("time_period").alias("first_period"),
    )
    pairs = (
        rows.select("uuid", F.struct("time_period", "cycle").alias("pair"))
        .distinct()
        .groupBy("uuid")
        .agg(F.collect_list("pair").alias("periods"))
    )
    return newest.join(pairs, "uuid")


def merge_current_member_state(state: DataFrame, batch_rows: DataFrame) -> DataFrame:
    """Fold a batch into the state.  Idempotent and order-independent: a
    record of an earlier cycle arriving late never replaces a later one, and
    applying a batch twice changes nothing."""
    both = state.unionByName(current_member_state(batch_rows))
    return both.groupBy("uuid").agg(
        F.max_by("record", "order_key").alias("record"),
        F.max("order_key").alias("order_key"),
        F.min("first_period").alias("first_period"),
        F.array_distinct(F.flatten(F.collect_list("periods"))).alias("periods"),
    )


def current_members(state: DataFrame) -> DataFrame:
    values = [c for c in CURRENT_COLUMNS if c != "uuid"]
    return state.select(
        "uuid", *[F.col(f"record.{c}").alias(c) for c in values],
        "first_period", F.size("periods").cast("bigint").alias("cycles_seen"),
    )


def upsert_current_members(batch_rows: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Merge one batch into the stored current-member table by uuid.

    Version ``batch_id`` is built from the latest committed version below it.
    A committed version is never rewritten, so rerunning a batch that already
    committed changes nothing, and one that died mid-write is simply redone.
    """
    from unionframe.sources import snapshots

    spark = batch_rows.sparkSession
    if batch_id in snapshots.committed_versions(spark, root):
        return current_members(snapshots.read_version(spark, root, batch_id))
    base = snapshots.latest_version(spark, root, below=batch_id)
    if base is None:
        merged = merge_current_member_state(current_member_state(batch_rows.limit(0)), batch_rows)
    else:
        merged = merge_current_member_state(snapshots.read_version(spark, root, base), batch_rows)
    snapshots.write_version(merged, root, batch_id)
    return current_members(snapshots.read_version(spark, root, batch_id))


def dues_member_current(rows: DataFrame) -> DataFrame:
    return current_members(current_member_state(rows))


def dues_membership_changes(rows: DataFrame) -> DataFrame:
    """Members joining or leaving each unit's file between consecutive loaded cycles."""
    pairs = rows.select("pu", F.struct("time_period", "cycle").alias("__pair"), "uuid")
    changes = set_changes(pairs, "pu", "__pair", "uuid", "joined", "left")
    return changes.select(
        "pu", F.col("__pair.time_period").alias("time_period"), F.col("__pair.cycle").alias("cycle"), "uuid", "change"
    )


def dues_rate_changes(rows: DataFrame) -> DataFrame:
    """Members whose dues rate differs from their previous loaded cycle.

    (uuid, period, cycle) combinations with more than one row are dropped
    first.  The window is per member, whose rows are bounded by the number
    of pay cycles.
    """
    from pyspark.sql import Window as W

    single = (
        rows.groupBy("uuid", "time_period", "cycle")
        .agg(F.count(F.lit(1)).alias("__n"), F.min("dues_rate").alias("dues_rate"))
        .where(F.col("__n") == 1)
    )
    prior = F.lag(F.struct("time_period", "cycle", "dues_rate")).over(W.partitionBy("uuid").orderBy("time_period", "cycle"))
    with_prior = single.withColumn("__prior", prior)
    return with_prior.where(
        F.col("__prior").isNotNull() & (F.col("__prior.dues_rate") != F.col("dues_rate"))
    ).select(
        "uuid", "time_period", "cycle",
        F.col("__prior.time_period").alias("prior_time_period"),
        F.col("__prior.cycle").alias("prior_cycle"),
        F.col("__prior.dues_rate").alias("prior_dues_rate"),
        "dues_rate",
    )


def dues_wage_quantiles(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate wage quartiles per unit and bargaining unit (rank error 1/accuracy)."""
    q = F.percentile_approx(F.col("biweekly_wage").cast("double"), [0.25, 0.5, 0.75], accuracy)
    return rows.groupBy("pu", "barg_unit").agg(F.count(F.lit(1)).alias("records"), q.alias("__q")).select(
        "pu", "barg_unit", "records",
        F.col("__q")[0].alias("wage_p25"), F.col("__q")[1].alias("wage_p50"), F.col("__q")[2].alias("wage_p75"),
    )


def dues_approx_members(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct members per unit and month."""
    return rows.groupBy("pu", "time_period").agg(
        F.approx_count_distinct("uuid", rsd).cast("double").alias("approx_members")
    )


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_rows(read_table(spark, tables_dir, "dues_lines"))


def run_dues_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dues_null_profile(_rows(spark, tables_dir))


def run_dues_totals_by_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dues_totals_by_unit(_rows(spark, tables_dir))


def run_dues_member_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dues_member_current(_rows(spark, tables_dir))


def run_dues_membership_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dues_membership_changes(_rows(spark, tables_dir))


def run_dues_rate_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dues_rate_changes(_rows(spark, tables_dir))


def run_dues_wage_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dues_wage_quantiles(_rows(spark, tables_dir))


def run_dues_approx_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dues_approx_members(_rows(spark, tables_dir))
