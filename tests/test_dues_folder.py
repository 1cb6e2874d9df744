"""Loading dues files from a folder.  All files are made up here."""

from decimal import Decimal
from pathlib import Path

import pytest

from unionframe.operators.quality import QualityGateError, write_checked
from unionframe.plans.dues.checks import DUES_LAYOUT
from unionframe.sources.files import scan_text_lines


def record(number, **values):
    """A dues record of an invented member."""
    values = {"uuid": f"{number:09d}", "last_name": "DOE,JO A", "class": "RF", "bu": "A", "dues_rate": "1050",
              "paid_dues": f"{number:04d}", "biweekly_wage": "0150000", "misc_deduct": "00000"} | values
    line = [" "] * 173
    for f in DUES_LAYOUT:
        line[f.start : f.start + f.width] = values.get(f.name, "").ljust(f.width)
    return "".join(line)


FILES = {
    "p0411207/201801_1/a.txt": [record(1), record(2), "Z"],
    "p0411207/201801_1/second + half%20.txt": [record(3), "", "Z", ""],
    "p0411207/201801_2/b.txt": [record(4), record(5)],  # no trailer
    "p9/201801_1/c.txt": [record(6, bu="?"), "Z"],
    "p9/201802_1/empty.txt": [],
    "p9/201802_1/d.txt": [record(7), "Z"],
}
PASSING = {"a.txt": (2, "0.03"), "second + half%20.txt": (1, "0.03"), "d.txt": (1, "0.07")}


def deliver(folder, names):
    for name in names:
        path = Path(folder, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(f"{line}\n" for line in FILES[name]))


def test_lines_are_numbered_across_splits(spark, scratch):
    lines = {f"{name}.txt": [f"{name} {i} " + "é" * (i % 50) if i % 7 else "" for i in range(3000)] for name in "ab"}
    for name, content in lines.items():
        Path(scratch, name).write_text("\n".join(content) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        found = scan_text_lines(spark, [f"{scratch}/{name}" for name in lines])
        assert spark.read.text(f"{scratch}/a.txt").rdd.getNumPartitions() > 3
        got = {(r.file_name, r.line_no): r.record for r in found.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {(name, i + 1): line for name, content in lines.items() for i, line in enumerate(content)}


def test_checks_while_writing(spark, scratch):
    numbers = spark.range(10)
    assert write_checked(numbers, f"{scratch}/good", {"negative": numbers.id < 0}, rows=10) == 10
    with pytest.raises(QualityGateError, match="3 rows: large"):
        write_checked(numbers, f"{scratch}/bad", {"negative": numbers.id < 0, "large": numbers.id > 6})
    with pytest.raises(QualityGateError, match="10 rows instead of 9"):
        write_checked(numbers, f"{scratch}/more", {}, rows=9)
