"""Current job code per person, maintained from the HR feed as a stream.

The feed arrives in ``loaded_at`` order and may hold late records (an older
effective date loaded later) and repeated loads of one record.  Each
micro-batch is reduced to the best record per person -- latest effective
date, ties to the greater record id -- and merged into the stored table by
``pernr`` with the same rule.  The rule is a maximum, so a late older record
never replaces a newer one and a repeated record changes nothing.

The stored table is a versioned snapshot (``sources.snapshots``): batch
``n`` writes version ``n`` from the latest committed version below it, and a
committed version is never rewritten, so a restart from the checkpoint
neither loses nor repeats a record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from unionframe.functions.dates import parse_mdy_date
from unionframe.functions.text import strip_whitespace
from unionframe.sources import snapshots

JOB_FEED_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("pernr", T.StringType()),
        T.StructField("job_code", T.StringType()),
        T.StructField("effective_date", T.StringType()),
        T.StructField("work_state", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)
CURRENT_JOB_COLUMNS = ["pernr", "record_id", "job_code", "effective_date", "loaded_at"]


def valid_job_records(feed: DataFrame) -> DataFrame:
    """Feed rows with a valid ``M/d/yyyy`` date, codes trimmed."""
    return feed.select(
        "pernr", "record_id",
        strip_whitespace("job_code").alias("job_code"),
        parse_mdy_date("effective_date").alias("effective_date"),
        "loaded_at",
    ).where(F.col("effective_date").isNotNull())


def best_per_person(records: DataFrame) -> DataFrame:
    """One row per person: the latest effective date, ties to the greater record id."""
    best = F.max_by(
        F.struct("record_id", "job_code", "effective_date", "loaded_at"),
        F.struct("effective_date", "record_id"),
    )
    return records.groupBy("pernr").agg(best.alias("b")).select(
        "pernr", *[F.col(f"b.{c}").alias(c) for c in CURRENT_JOB_COLUMNS if c != "pernr"]
    )


def current_jobs(feed: DataFrame) -> DataFrame:
    """The batch answer: each person's current record over the whole feed."""
    return best_per_person(valid_job_records(feed))


def upsert_current_jobs(batch: DataFrame, root: str, batch_id: int) -> None:
    spark = batch.sparkSession
    if batch_id in snapshots.committed_versions(spark, root):
        return
    base = snapshots.latest_version(spark, root, below=batch_id)
    update = current_jobs(batch)
    if base is not None:
        update = best_per_person(snapshots.read_version(spark, root, base).unionByName(update))
    snapshots.write_version(update, root, batch_id)


def start_current_jobs_stream(
    feed_stream: DataFrame, root: str, checkpoint: str, available_now: bool = True, name: str = "job_current_stream"
) -> StreamingQuery:
    writer = (
        feed_stream.writeStream.foreachBatch(lambda df, batch_id: upsert_current_jobs(df, root, batch_id))
        .option("checkpointLocation", checkpoint)
        .queryName(name)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_current_jobs(spark: SparkSession, root: str) -> DataFrame | None:
    return snapshots.read_latest(spark, root)
