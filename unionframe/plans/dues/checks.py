"""Payroll dues files: layout, file-level checks and the load gate.

``dues_lines`` holds one row per physical line of each delivered
fixed-width file (``file_name``, ``line_no``, ``record``).  A file normally
ends with one trailer record starting with ``Z``.

* A *data record* is a non-empty line other than the file's trailer (its
  last non-empty line, when that starts with ``Z``).
* Checks never show raw member ids; repeated ids are reported by MD5.

Plan shape: one aggregate over the lines gives every per-file count, with
the last non-empty line found as ``max(struct(line_no, ...))`` -- no
window, so a very large file is still combined map-side.  The trailers, one
row per file, are then broadcast behind a size check, so removing them does not
shuffle the lines.  The gate reads the lines twice: once for that summary and
once for all record checks together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unionframe.functions.numbers import is_digit_string
from unionframe.functions.text import count_non_ascii, strip_whitespace
from unionframe.operators.joins import small_side
from unionframe.operators.quality import outside_domain
from unionframe.sources.files import Field, cut_fields
from unionframe.sources.tables import read_table

# Record layout of a dues line: field name, 0-based start, width.  Offset
# 107 is not part of any field.
DUES_LAYOUT = [
    Field("uuid", 0, 9),
    Field("key_type", 9, 1),
    Field("filler1", 10, 3),
    Field("auth_dept_code", 13, 3),
    Field("loc_code", 16, 2),
    Field("last_name", 18, 20),
    Field("class", 38, 2),
    Field("whitespace1", 40, 8),
    Field("dues_rate", 48, 4),
    Field("home_address", 52, 25),
    Field("home_city", 77, 25),
    Field("home_zip5", 102, 5),
    Field("home_zip4", 108, 4),
    Field("member_type", 112, 1),
    Field("bu", 113, 1),
    Field("job_title_code", 114, 5),
    Field("paid_dues", 119, 4),
    Field("biweekly_wage", 123, 7),
    Field("filler3", 130, 3),
    Field("gender", 133, 1),
    Field("filler4", 134, 9),
    Field("anniversary", 143, 6),
    Field("increment_step", 149, 4),
    Field("filler5", 153, 10),
    Field("not_in_pay_status", 163, 1),
    Field("filler6", 164, 4),
    Field("misc_deduct", 168, 5),
]
FIELD_NAMES = [f.name for f in DUES_LAYOUT]
# Allowed values of the class field.
CLASS_VALUES = ["RF", "RP"]
# Allowed bargaining-unit codes.
BU_CODES = ["A", "R", "P", "S", "G", "U", "6", "7", "&", "V", "X", "Y"]
# Fields that must be whole digit strings (money with two implied decimals,
# and the miscellaneous deduction).
NUMBER_FIELDS = ["dues_rate", "paid_dues", "biweekly_wage", "misc_deduct"]
TRAILER_PREFIX = "Z"
LINE_KEYS = ["file_name", "line_no"]
FILE_KEYS = ["file_name", "pay_unit", "dues_cycle"]


def _nonempty() -> Column:
    return F.col("record") != ""


def file_summary(lines: DataFrame) -> DataFrame:
    """Per file: line counts, the last non-empty line and whether it is a trailer."""
    last = F.max(F.when(_nonempty(), F.struct(F.col("line_no"), F.col("record").startswith(TRAILER_PREFIX).alias("z"))))
    agg = lines.groupBy(*FILE_KEYS).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(_nonempty()).alias("nonempty_lines"),
        last.alias("__last"),
        F.count_if(_nonempty() & F.col("record").startswith(TRAILER_PREFIX)).alias("z_records"),
        F.count_if(count_non_ascii("record") > 0).alias("non_ascii_lines"),
        F.max("received_at").alias("received_at"),
    )
    trailer_ok = F.coalesce(F.col("__last.z"), F.lit(False))
    return agg.select(
        *FILE_KEYS, "lines", "nonempty_lines", "z_records", "non_ascii_lines", "received_at",
        F.col("__last.line_no").alias("last_line_no"),
        trailer_ok.alias("trailer_ok"),
        (F.col("nonempty_lines") - F.when(trailer_ok, 1).otherwise(0)).cast("bigint").alias("data_records"),
    )


def data_records(lines: DataFrame, summary: DataFrame) -> DataFrame:
    """Non-empty lines without the file's trailer."""
    trailers = summary.where("trailer_ok").select("file_name", F.col("last_line_no").alias("line_no"))
    return lines.where(_nonempty()).join(small_side(trailers), LINE_KEYS, "left_anti")


def line_counts(summary: DataFrame) -> DataFrame:
    return summary.select(*FILE_KEYS, "lines", "nonempty_lines", "data_records")


def trailer_check(summary: DataFrame) -> DataFrame:
    return summary.select("file_name", "last_line_no", "trailer_ok", "z_records")


def non_ascii_lines(lines: DataFrame) -> DataFrame:
    """Position of every line holding a character above code point 127."""
    counted = lines.select(*LINE_KEYS, count_non_ascii("record").alias("non_ascii_chars"))
    return counted.where(F.col("non_ascii_chars") > 0)


def fixed_width_fields(lines: DataFrame) -> DataFrame:
    """Every non-empty line cut into its 27 raw fields, untouched."""
    return lines.where(_nonempty()).select(
        "file_name", "line_no", "pay_unit", "dues_cycle", *cut_fields(F.col("record"), DUES_LAYOUT)
    )


def stripped_fields(records: DataFrame, names: list[str]) -> list[Column]:
    by_name = {f.name: f for f in DUES_LAYOUT}
    return [strip_whitespace(F.substring("record", by_name[n].start + 1, by_name[n].width)).alias(n) for n in names]


def record_checks(records: DataFrame) -> DataFrame:
    """Per data record: the stripped id and one flag per kind of failure."""
    cut = records.select(*LINE_KEYS, *stripped_fields(records, ["uuid", "class", "bu"] + NUMBER_FIELDS))
    bad_number = [~is_digit_string(n) for n in NUMBER_FIELDS]
    return cut.select(
        *LINE_KEYS,
        F.col("uuid").alias("id"),
        (outside_domain(F.nullif("class", F.lit("")), CLASS_VALUES) | outside_domain(F.nullif("bu", F.lit("")), BU_CODES)).alias("domain_bad"),
        F.array(*[F.struct(F.lit(n).alias("field"), F.nullif(F.col(n), F.lit("")).alias("value"), b.alias("bad")) for n, b in zip(NUMBER_FIELDS, bad_number)]).alias("__numbers"),
        F.array(
            F.struct(F.lit("class").alias("field"), F.nullif("class", F.lit("")).alias("value"), outside_domain(F.nullif("class", F.lit("")), CLASS_VALUES).alias("bad")),
            F.struct(F.lit("bu").alias("field"), F.nullif("bu", F.lit("")).alias("value"), outside_domain(F.nullif("bu", F.lit("")), BU_CODES).alias("bad")),
        ).alias("__domain"),
        F.exists(F.array(*bad_number), lambda x: x).alias("number_bad"),
        (F.col("uuid") == "").alias("id_missing"),
    )


def _explode_findings(checks: DataFrame, col: str) -> DataFrame:
    return (
        checks.select(*LINE_KEYS, F.inline(col))
        .where("bad")
        .select(*LINE_KEYS, "field", "value")
    )


def domain_violations(checks: DataFrame) -> DataFrame:
    """One row per data record and field ('class', 'bu') outside its allowed set."""
    return _explode_findings(checks, "__domain")


def bad_numbers(checks: DataFrame) -> DataFrame:
    """One row per data record and number field that is blank or not all digits."""
    return _explode_findings(checks, "__numbers")


def repeated_ids(checks: DataFrame) -> DataFrame:
    """(file, id, records) for non-empty ids on two or more of a file's records."""
    return (
        checks.where(~F.col("id_missing"))
        .groupBy("file_name", "id")
        .agg(F.count(F.lit(1)).alias("records"))
        .where(F.col("records") >= 2)
    )


def key_check(checks: DataFrame) -> DataFrame:
    """Missing ids per file, and ids repeated within a file (shown as MD5)."""
    missing = (
        checks.groupBy("file_name")
        .agg(F.count_if("id_missing").alias("records"))
        .where(F.col("records") > 0)
        .select("file_name", F.lit("missing").alias("problem"), F.lit(None).cast("string").alias("id_hash"), "records")
    )
    repeated = repeated_ids(checks).select(
        "file_name", F.lit("repeated").alias("problem"), F.md5("id").alias("id_hash"), "records"
    )
    return missing.unionByName(repeated)


GATE_COUNTS = ["non_ascii_lines", "domain_violation_records", "bad_number_records", "missing_id_records", "repeated_id_records"]


def file_gate(lines: DataFrame) -> DataFrame:
    """Per file: every check's count and whether the file may load.

    A file passes when it ends in a trailer, has data records, and every
    count is zero.  Only counts appear, never ids.  Records are counted per
    file and id first, which gives every count, repeated ids included, in one pass.
    """
    summary = file_summary(lines).persist()
    per_id = record_checks(data_records(lines, summary)).groupBy("file_name", "id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("domain_bad").alias("domain_bad"),
        F.count_if("number_bad").alias("number_bad"),
    )
    missing = F.col("id") == ""
    counts = per_id.groupBy("file_name").agg(
        F.sum("domain_bad").alias("domain_violation_records"),
        F.sum("number_bad").alias("bad_number_records"),
        F.sum(F.when(missing, F.col("records"))).alias("missing_id_records"),
        F.sum(F.when(~missing & (F.col("records") >= 2), F.col("records"))).alias("repeated_id_records"),
    )
    gate = summary.join(counts, "file_name", "left")
    filled = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in GATE_COUNTS}
    gate = gate.withColumns(filled)
    all_zero = F.lit(True)
    for c in GATE_COUNTS:
        all_zero = all_zero & (F.col(c) == 0)
    passed = F.col("trailer_ok") & (F.col("data_records") > 0) & all_zero
    return gate.select(
        *FILE_KEYS, "data_records", "trailer_ok", *GATE_COUNTS, passed.alias("passed"), "received_at", "last_line_no", "lines"
    )


def failed_checks(gate: DataFrame) -> DataFrame:
    """Rejected files with the names of the checks they failed."""
    reasons = F.array_compact(
        F.array(
            F.when(~F.col("trailer_ok"), F.lit("no_trailer")),
            F.when(F.col("data_records") == 0, F.lit("no_data_records")),
            *[F.when(F.col(c) > 0, F.lit(c)) for c in GATE_COUNTS],
        )
    )
    return gate.where(~F.col("passed")).select(*FILE_KEYS, *GATE_COUNTS, reasons.alias("failed_checks"))


def run_dues_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_counts(file_summary(read_table(spark, tables_dir, "dues_lines")))


def run_dues_trailer_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trailer_check(file_summary(read_table(spark, tables_dir, "dues_lines")))


def run_dues_non_ascii_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return non_ascii_lines(read_table(spark, tables_dir, "dues_lines"))


def run_dues_fixed_width_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fixed_width_fields(read_table(spark, tables_dir, "dues_lines"))


def _checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_table(spark, tables_dir, "dues_lines")
    return record_checks(data_records(lines, file_summary(lines)))


def run_dues_domain_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return domain_violations(_checks(spark, tables_dir))


def run_dues_bad_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bad_numbers(_checks(spark, tables_dir))


def run_dues_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return key_check(_checks(spark, tables_dir))


def run_dues_file_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_gate(read_table(spark, tables_dir, "dues_lines")).drop("received_at", "last_line_no", "lines")


def run_dues_rejected_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files the gate rejects, with their counts and the checks they failed."""
    return failed_checks(file_gate(read_table(spark, tables_dir, "dues_lines")))
