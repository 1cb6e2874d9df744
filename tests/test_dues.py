import pytest
from pyspark.sql import functions as F
from unionframe.plans.dues import checks, ingest

PKG = "unionframe.plans.dues"


def test_current_members_batch_by_batch_equals_all_at_once(spark, sf001, scratch):
    from pyspark.sql import functions as F

    lines = spark.read.parquet(f"{sf001}/dues_lines.parquet")
    rows = ingest.ingest_rows(lines).persist()
    arrivals = sorted(r[0] for r in rows.select("received_at").distinct().collect())
    # Four batches in arrival order, each applied on top of the last.
    cuts = [arrivals[i * len(arrivals) // 4] for i in range(1, 4)]
    bounds = list(zip([None] + cuts, cuts + [None]))
    for batch_id, (lo, hi) in enumerate(bounds, start=1):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("received_at") >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("received_at") < F.lit(hi))
        stepped = ingest.upsert_current_members(rows.where(cond), f"{scratch}/current", batch_id)
    # Re-applying the last batch changes nothing.
    again = ingest.upsert_current_members(rows.where(F.col("received_at") >= F.lit(cuts[-1])), f"{scratch}/current", 4)
    whole = ingest.dues_member_current(rows)
    # Merging the same batch twice gives the same state as merging it once.
    once = ingest.merge_current_member_state(ingest.current_member_state(rows), rows)
    twice = ingest.merge_current_member_state(once, rows)
    for df in (stepped, again, ingest.current_members(once), ingest.current_members(twice)):
        assert sorted(map(tuple, df.collect())) == sorted(map(tuple, whole.collect()))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rejected_files_are_the_failed_gate_rows(spark, scale, sf001, odd):
    tables = sf001 if scale == "sf0.01" else odd
    gate = {r.file_name: r for r in checks.run_dues_file_gate(spark, tables).collect()}
    rejected = checks.run_dues_rejected_files(spark, tables).collect()
    assert {r.file_name for r in rejected} == {f for f, g in gate.items() if not g.passed}
    for r in rejected:
        g = gate[r.file_name]
        expected = (["no_trailer"] if not g.trailer_ok else []) + (["no_data_records"] if g.data_records == 0 else [])
        expected += [c for c in checks.GATE_COUNTS if getattr(g, c) > 0]
        assert r.failed_checks == expected


def test_trailer_and_records_on_built_files(spark):
    from datetime import datetime

    # Made-up files: a trailer after a stray Z record; a file without a
    # trailer; a blank line after the trailer.
    when = datetime(2018, 1, 5)
    rows = [
        ("p1", "201801_1", "a.txt", 1, "Z0", when), ("p1", "201801_1", "a.txt", 2, "1", when),
        ("p1", "201801_1", "a.txt", 3, "Z9", when),
        ("p1", "201801_1", "b.txt", 1, "Z0", when), ("p1", "201801_1", "b.txt", 2, "1", when),
        ("p1", "201801_1", "c.txt", 1, "1", when), ("p1", "201801_1", "c.txt", 2, "Z", when),
        ("p1", "201801_1", "c.txt", 3, "", when),
    ]
    lines = spark.createDataFrame(rows, "pay_unit string, dues_cycle string, file_name string, line_no long, record string, received_at timestamp_ntz")
    summary = {r.file_name: r for r in checks.file_summary(lines).collect()}
    assert (summary["a.txt"].trailer_ok, summary["a.txt"].data_records, summary["a.txt"].z_records) == (True, 2, 2)
    assert (summary["b.txt"].trailer_ok, summary["b.txt"].data_records) == (False, 2)
    assert (summary["c.txt"].trailer_ok, summary["c.txt"].last_line_no, summary["c.txt"].lines) == (True, 2, 3)
    kept = sorted((r.file_name, r.line_no) for r in checks.data_records(lines, checks.file_summary(lines)).collect())
    assert kept == [("a.txt", 1), ("a.txt", 2), ("b.txt", 1), ("b.txt", 2), ("c.txt", 1)]


def test_removing_trailers_does_not_shuffle_the_lines(spark, sf0001):
    lines = spark.read.parquet(f"{sf0001}/dues_lines.parquet")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        for df in (checks.file_gate(lines), ingest.dues_ingest(lines)):
            shuffles = [x for x in df._jdf.queryExecution().toString().splitlines() if "hashpartitioning" in x]
            assert shuffles and not any("line_no" in x for x in shuffles)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
