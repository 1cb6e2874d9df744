"""The incremental dues load, batch by batch."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from unionframe.plans.dues.ingest import DUES_COLUMNS, ingest_rows
from unionframe.streaming import dues_stream
from tests.test_dues_folder import record


def test_interrupted_batch_is_redone_and_only_open_files_are_read(spark, sf0001, scratch, monkeypatch):
    lines = spark.read.parquet(f"{sf0001}/dues_lines.parquet")
    times = [r[0] for r in lines.select("received_at").distinct().sort("received_at").collect()]
    third, last = times[len(times) // 3], times[-1]
    # The files that arrive at the first cut are split over two batches.
    early = (F.col("received_at") < F.lit(third)) | ((F.col("received_at") == F.lit(third)) & (F.col("line_no") % 2 == 0))
    batches = [lines.where(early), lines.where(~early & (F.col("received_at") < F.lit(last))), lines.where(F.col("received_at") == F.lit(last))]

    dues_stream.process_batch(batches[0], 0, scratch)
    before = dues_stream.read_dues_table(spark, scratch).count()

    def power_cut(gate):
        raise RuntimeError("made up for this test")

    with monkeypatch.context() as broken, pytest.raises(RuntimeError):
        broken.setattr(dues_stream, "failed_checks", power_cut)  # after the rows, before the ledger
        dues_stream.process_batch(batches[1], 1, scratch)
    assert dues_stream.read_dues_table(spark, scratch).count() == before > 0
    for _ in range(2):  # the second time changes nothing
        dues_stream.process_batch(batches[1], 1, scratch)

    dues_stream.process_batch(batches[2], 2, scratch)
    still_open = dues_stream._open_lines(spark, scratch, dues_stream._step_id(2, drain=True))
    assert still_open.select("received_at").distinct().collect() == [(last,)]
    dues_stream.drain(spark, scratch)
    loaded, expected = dues_stream.read_dues_table(spark, scratch), ingest_rows(lines).select(*DUES_COLUMNS)
    assert loaded.exceptAll(expected).isEmpty() and expected.exceptAll(loaded).isEmpty()


def test_a_file_that_arrives_in_many_parts_is_stored_as_one(spark, scratch):
    records = [*map(record, range(1, 41)), "Z"]  # invented members
    rows = [("p0411207", "201801_1", "a.txt", n, text, dt.datetime(2018, 1, 5)) for n, text in enumerate(records, 1)]
    lines = spark.createDataFrame(rows, dues_stream.DUES_LINES_SCHEMA).repartition(4)
    dues_stream.process_batch(lines, 0, scratch)
    dues_stream.drain(spark, scratch)
    assert dues_stream.read_dues_table(spark, scratch).count() == 40
    stored = [p.name for p in Path(scratch, "dues").glob("step=*/pu=*/**/*") if p.is_file()]
    # A checksum file beside it is a sign that Hadoop made the file, with a process for each.
    assert len(stored) == 1 and stored[0].endswith(".parquet")
