"""Results that jobs store as tables or deliver as files."""

import pytest
from pyspark.sql import functions as F
from unionframe.plans.hr import job_history
from unionframe.sources.tables import replace_table


def rows(df):
    return sorted(map(str, df.collect()))


def test_replacing_keeps_only_new_rows_and_a_failure_keeps_the_old(spark):
    replace_table(spark.range(5), "numbers_kept")
    assert replace_table(spark.range(7, 9), "numbers_kept").count() == 2
    with pytest.raises(Exception, match="stop here"):
        replace_table(spark.range(3).withColumn("id", F.raise_error(F.lit("stop here")).cast("long")), "numbers_kept")
    assert rows(spark.table("numbers_kept")) == ["Row(id=7)", "Row(id=8)"]


def test_job_changes_are_exported_with_a_header(spark, sf0001, scratch):
    extract = job_history.deliver_job_change_extract(spark, sf0001, f"{scratch}/changes")
    assert rows(extract) == rows(job_history.run_job_change_extract(spark, sf0001))
    csv = spark.read.options(header=True, escape='"', nullValue="\\N").csv(f"{scratch}/changes")
    dated = extract.withColumn("job_change_date", F.date_format("job_change_date", "MM/dd/yyyy"))
    assert csv.columns == extract.columns
    assert rows(csv) == rows(dated.select([F.col(c).cast("string") for c in dated.columns]))
