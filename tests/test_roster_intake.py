"""Loading roster CSV files.  The files and the people in them are made up here."""

import csv
from pathlib import Path

from unionframe.plans.rosters import intake
from unionframe.plans.rosters.employer import TEMPLATE_COLUMNS


def write(folder, name, header, records, bom=""):
    Path(folder).mkdir(exist_ok=True)
    with open(Path(folder, name), "w", newline="", encoding="utf-8") as file:
        file.write(bom)
        csv.writer(file, lineterminator="\n").writerows([header, *records])


def test_files_are_loaded_once_and_misfits_set_aside(spark, scratch):
    person = {"id_value": "1", "first_name": " Jo ", "last_name": 'O"Dee, the "2nd"', "city": "two\r\nlines\nof text", "zip": "00123"}
    full = [person.get(c, "") for c in TEMPLATE_COLUMNS]
    write(f"{scratch}/in", "e_1_2018-03-31.csv", TEMPLATE_COLUMNS, [full, full[:-1], full, [""] * 20, [*full, "more"]], bom="﻿")
    write(f"{scratch}/in", "e_1_2018-06-30.csv", TEMPLATE_COLUMNS[::-1], [full[::-1]])
    write(f"{scratch}/in", "e2_2018-06-30.csv", [*TEMPLATE_COLUMNS[:-1], "remarks"], [full])
    write(f"{scratch}/in", "e2_2018-03-31.csv", TEMPLATE_COLUMNS[:5], [full[:5]])
    want = {c: person.get(c) for c in TEMPLATE_COLUMNS}

    stored = intake.load_rosters(spark, f"{scratch}/in", f"{scratch}/out")
    rows = {(r.employer_code, str(r.submitted_on), r.record_no): r.asDict() for r in stored.collect()}
    assert set(rows) == {("e_1", "2018-03-31", 1), ("e_1", "2018-03-31", 3), ("e_1", "2018-03-31", 4), ("e_1", "2018-06-30", 1)}
    for key, row in rows.items():
        assert {c: row[c] for c in TEMPLATE_COLUMNS} == (want if key[2] != 4 else dict.fromkeys(TEMPLATE_COLUMNS))
    assert {(r.file_name, r.record_no) for r in intake.bad_records(spark, f"{scratch}/out").collect()} == {
        ("e_1_2018-03-31.csv", 2), ("e_1_2018-03-31.csv", 5),
    }
    files = {r.file_name: (r.outcome, r.records, r.bad_records) for r in intake.roster_files(spark, f"{scratch}/out").collect()}
    assert files == {
        "e_1_2018-03-31.csv": ("loaded", 3, 2), "e_1_2018-06-30.csv": ("loaded", 1, 0),
        "e2_2018-06-30.csv": ("set aside", 0, 0), "e2_2018-03-31.csv": ("set aside", 0, 0),
    }

    write(f"{scratch}/in", "e3_2018-06-30.csv", TEMPLATE_COLUMNS, [full])
    for _ in range(2):  # the second time changes nothing
        assert intake.load_rosters(spark, f"{scratch}/in", f"{scratch}/out").count() == 5


def test_only_later_loads_name_their_files(spark, scratch, monkeypatch):
    read, scan = [], intake.scan_csv_records
    monkeypatch.setattr(intake, "scan_csv_records", lambda spark, paths, width: read.append(paths) or scan(spark, paths, width))
    for name in ("e1_2018-03-31.csv", "e2_2018-03-31.csv"):
        write(f"{scratch}/in", name, TEMPLATE_COLUMNS, [["1"] * len(TEMPLATE_COLUMNS)])
        intake.load_rosters(spark, f"{scratch}/in", f"{scratch}/out")
    assert read[0] == [f"{scratch}/in"]
    assert [Path(path).name for path in read[1]] == ["e2_2018-03-31.csv"]
