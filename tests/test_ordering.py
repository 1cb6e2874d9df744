"""Orders over all tasks.  The rows are made up here."""

import random

import pytest
from pyspark.sql import functions as F

from unionframe.operators.ordering import number_rows, with_previous
from unionframe.sources import tables


def test_numbers_do_not_depend_on_partitioning(spark):
    frame = spark.range(500).withColumn("key", F.md5(F.col("id").cast("string")))
    want = {r.id: i + 1 for i, r in enumerate(sorted(frame.collect(), key=lambda r: r.key))}
    for parts in (1, 3, 40):
        assert {r.id: r.position for r in number_rows(frame.repartition(parts), ["key"]).collect()} == want
    assert number_rows(frame.limit(0), ["key"]).collect() == []


def test_previous_value_of_a_group_with_most_rows(spark):
    draw_of = random.Random(3)
    rows = [(draw_of.choice(["a", None, "hot", "hot", "hot", "hot"]), i, draw_of.choice([None, "x", "y"])) for i in range(2000)]
    want, last = {}, {}
    for group, at, value in rows:
        want[at] = last.get(group)
        last[group] = value
    frame = spark.createDataFrame(rows, "who string, at long, value string").repartition(6)
    found = with_previous(frame, "who", ["at"], "value", "before")
    assert {r["at"]: r.before for r in found.collect()} == want
    hot = found.where("who = 'hot'").groupBy(F.spark_partition_id()).count().collect()
    assert len(hot) > 1 and max(r["count"] for r in hot) < 1000  # no task holds the group whole


def test_a_failure_while_replacing_leaves_a_table(spark, monkeypatch):
    tables.replace_table(spark.range(5), "numbers_moved")
    with monkeypatch.context() as broken:
        broken.setattr(type(spark), "sql", lambda *_: (_ for _ in ()).throw(OSError("stopped before the swap")))
        with pytest.raises(OSError, match="before the swap"):
            tables.replace_table(spark.range(9), "numbers_moved")
    assert spark.table("numbers_moved").count() == 5
    tables.replace_table(spark.range(9), "numbers_moved")
    assert spark.table("numbers_moved").count() == 9
    assert tables.replace_table(spark.range(2).toDF("other"), "numbers_moved").columns == ["other"] == spark.table("numbers_moved").columns
