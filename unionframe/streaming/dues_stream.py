"""Incremental, restartable dues load.

Dues lines arrive as a stream in ``received_at`` order; one file's lines may
be split over several micro-batches.  Each file is judged only as a whole:

* a file is *settled* once the stream has seen a line that arrived strictly
  later than the file's own lines, or when the stream is drained at the end
  of the available data (``drain``);
* every settled file not judged before is run through the same gate as the
  batch load; passing files' rows are appended to the dues table and failed
  files go to quarantine with their check results;
* lines of files that are still open are carried to the next step, so a step
  reads only these and its own lines, however much was loaded before;
* a ledger records which step judged which file, so no file is loaded twice.

Every step writes its outputs under its own step id (micro-batch id, or the
drain after it) and commits by writing its ledger entry last.  A step whose
ledger entry exists is skipped, and an interrupted step is simply redone
with the same inputs, so stopping and restarting at any point -- including
inside ``foreachBatch`` -- leaves the same final table.  Streaming progress
is kept in the query's checkpoint.

Layout under ``root``::

    staging/step=<id>/       raw lines of each micro-batch
    open/step=<id>/          lines of files not settled by then
    dues/step=<id>/pu=/time_period=/cycle=/   loaded rows
    quarantine/step=<id>/    failed files and the checks they failed
    ledger/step=<id>/        judged files (the commit marker of a step)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from unionframe.plans.dues.checks import failed_checks, file_gate
from unionframe.plans.dues.ingest import DUES_COLUMNS, PARTITION_COLUMNS, clean_records, passing_records
from unionframe.sources import snapshots
from unionframe.sources.folders import write_folders

DUES_LINES_SCHEMA = T.StructType(
    [
        T.StructField("pay_unit", T.StringType()),
        T.StructField("dues_cycle", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("record", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)


def _step_id(batch_id: int, drain: bool = False) -> str:
    return f"{batch_id:012d}-{1 if drain else 0}"


def _committed_steps(spark: SparkSession, root: str) -> list[str]:
    fs, path, jvm = snapshots._fs(spark, f"{root}/ledger")
    if not fs.exists(path):
        return []
    steps = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("step=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            steps.append(name.split("=", 1)[1])
    return sorted(steps)


def _read_steps(spark: SparkSession, root: str, what: str, steps: list[str], schema: T.StructType) -> DataFrame:
    paths = [f"{root}/{what}/step={s}" for s in steps]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{root}/{what}").parquet(*paths)


def _staged_steps(spark: SparkSession, root: str, upto: str) -> list[str]:
    fs, path, jvm = snapshots._fs(spark, f"{root}/staging")
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("step=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            s = name.split("=", 1)[1]
            if s <= upto:
                found.append(s)
    return sorted(found)


LEDGER_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("passed", T.BooleanType())])


def _open_lines(spark: SparkSession, root: str, step: str) -> DataFrame:
    """Lines of files not judged before ``step``: those the last step left open, and those staged since."""
    done = [s for s in _committed_steps(spark, root) if s < step]
    since = [s for s in _staged_steps(spark, root, step) if not done or s > done[-1]]
    columns = DUES_LINES_SCHEMA.fieldNames()
    lines = _read_steps(spark, root, "open", done[-1:], DUES_LINES_SCHEMA).select(*columns).unionByName(
        _read_steps(spark, root, "staging", since, DUES_LINES_SCHEMA).select(*columns)
    )
    judged = _read_steps(spark, root, "ledger", done, LEDGER_SCHEMA)
    return lines.join(judged.select("file_name"), "file_name", "left_anti").select(*columns)


def _judge(spark: SparkSession, root: str, step: str, drain: bool) -> None:
    """Judge every settled, not yet judged file as of ``step``; commit the step."""
    if step in _committed_steps(spark, root):
        return
    lines = _open_lines(spark, root, step)
    settled = lines.groupBy("file_name").agg(F.max("received_at").alias("__r"))
    if not drain:
        newest = lines.agg(F.max("received_at")).first()[0]
        if newest is None:
            return
        settled = settled.where(F.col("__r") < F.lit(newest))
    settled = settled.select("file_name")
    whole_files = lines.join(settled, "file_name", "left_semi")
    gate = file_gate(whole_files).persist()
    # A file's rows go to one task, or each task would write a file for each unit and cycle.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = clean_records(passing_records(whole_files, gate)).select(*DUES_COLUMNS).repartition(tasks, "file_name")
    write_folders(rows, f"{root}/dues/step={step}", PARTITION_COLUMNS, mode="overwrite")
    failed_checks(gate).write.mode("overwrite").parquet(f"{root}/quarantine/step={step}")
    lines.join(settled, "file_name", "left_anti").write.mode("overwrite").parquet(f"{root}/open/step={step}")
    gate.select("file_name", "passed").write.mode("overwrite").parquet(f"{root}/ledger/step={step}")
    gate.unpersist()


def process_batch(lines: DataFrame, batch_id: int, root: str) -> None:
    """``foreachBatch`` body: stage the batch's lines, then judge settled files."""
    spark = lines.sparkSession
    step = _step_id(batch_id)
    if step in _committed_steps(spark, root):
        return
    lines.select(*[f.name for f in DUES_LINES_SCHEMA.fields]).write.mode("overwrite").parquet(f"{root}/staging/step={step}")
    _judge(spark, root, step, drain=False)


def start_dues_stream(
    lines_stream: DataFrame, root: str, checkpoint: str, available_now: bool = True, name: str = "dues_incremental_ingest"
) -> StreamingQuery:
    """Start the incremental load of a streaming DataFrame of dues lines."""
    writer = (
        lines_stream.writeStream.foreachBatch(lambda df, batch_id: process_batch(df, batch_id, root))
        .option("checkpointLocation", checkpoint)
        .queryName(name)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def drain(spark: SparkSession, root: str) -> None:
    """Judge every remaining file once the available data has been read."""
    staged = sorted({s for s in _staged_steps(spark, root, "~")})
    if not staged:
        return
    last_batch = int(staged[-1].split("-")[0])
    _judge(spark, root, _step_id(last_batch, drain=True), drain=True)


def dues_table_schema(spark: SparkSession) -> T.StructType:
    """Schema of the loaded dues table, as the cleaning step produces it."""
    empty = spark.createDataFrame([], DUES_LINES_SCHEMA)
    return clean_records(empty).select(*DUES_COLUMNS).schema


def read_dues_table(spark: SparkSession, root: str) -> DataFrame:
    """Rows of committed steps only, partition columns typed as loaded."""
    fields = list(dues_table_schema(spark).fields) + [T.StructField("step", T.StringType())]
    return _read_steps(spark, root, "dues", _committed_steps(spark, root), T.StructType(fields)).select(*DUES_COLUMNS)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    steps = _committed_steps(spark, root)
    paths = [f"{root}/quarantine/step={s}" for s in steps]
    return spark.read.parquet(*paths) if paths else None
