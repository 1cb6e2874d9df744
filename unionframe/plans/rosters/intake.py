"""Loading the roster CSV files that employers send back: each file once.

Employers fill in a template, but order its columns as they like, and some records
break off.  Fields therefore go by the names in their own file's header.  A file whose
header is not made of the template's columns is set aside whole, and a record with
another number of fields than its header is set aside with its position.

As with dues, each load writes under its own name and commits by writing its file log
last, so a load that broke off has handled no file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unionframe.operators.joins import small_side
from unionframe.plans.rosters.employer import TEMPLATE_COLUMNS
from unionframe.sources.files import list_files, plain_path
from unionframe.sources.runs import RunStore
from unionframe.staging import Scratch

ROSTER_SCHEMA = "employer_code string, submitted_on date, record_no bigint, " + ", ".join(f"{c} string" for c in TEMPLATE_COLUMNS)
BAD_RECORDS_SCHEMA = "file_name string, record_no bigint, record string"
FILES_SCHEMA = "file_name string, employer_code string, submitted_on date, outcome string, records bigint, bad_records bigint"


def _read(spark: SparkSession, root: str, part: str, schema: str) -> DataFrame:
    return RunStore(spark, root, marker="files", key="load").read(part, spark.createDataFrame([], schema).schema)


def stored_rosters(spark: SparkSession, root: str) -> DataFrame:
    """The good records of all loaded files."""
    return _read(spark, root, "rosters", ROSTER_SCHEMA)


def bad_records(spark: SparkSession, root: str) -> DataFrame:
    """Records that were set aside, as sent, with their file and place in it."""
    return _read(spark, root, "bad-records", BAD_RECORDS_SCHEMA)


def roster_files(spark: SparkSession, root: str) -> DataFrame:
    """What became of every file."""
    return _read(spark, root, "files", FILES_SCHEMA)


def _file_name(path: Column) -> Column:
    return F.element_at(F.split(path, "/"), -1)


def scan_csv_records(spark: SparkSession, paths: list[str], width: int) -> DataFrame:
    """Every record of CSV files with a header, or of all under a folder, as ``file_name, header, record_no, fields, broken``.

    ``record_no`` counts from 1 after the header.  ``broken`` holds the text of a record,
    and ``header`` is NULL, where the number of fields is not ``width``.  Quoted fields may
    hold commas, quotes and line breaks, so one task reads a file to its end.
    Values stay as sent; empty ones are NULL.
    """
    names = [f"f{i}" for i in range(width)]
    reader = spark.read.schema(", ".join(f"{n} string" for n in (*names, "broken"))).options(
        multiLine=True, escape='"', encoding="UTF-8", mode="PERMISSIVE", columnNameOfCorruptRecord="broken", recursiveFileLookup=True
    )
    raw = reader.csv(paths).select(
        _file_name(plain_path("_metadata.file_path")).alias("file_name"), F.monotonically_increasing_id().alias("place"),
        F.array(*(F.nullif(n, F.lit("")) for n in names)).alias("fields"), "broken",
    )
    raw = Scratch(spark, "csv-records").write(raw, "records")
    first = F.min_by(F.struct("fields", "broken"), "place")
    heads = raw.groupBy("file_name").agg(F.min("place").alias("start"), first.alias("first"))
    marked = F.transform("first.fields", lambda name: F.replace(name, F.lit("﻿"), F.lit("")))
    heads = heads.select("file_name", "start", F.when(F.col("first.broken").isNull(), marked).alias("header"))
    return raw.join(small_side(heads), "file_name").select(
        "file_name", "header", (F.col("place") - F.col("start")).alias("record_no"), "fields", "broken"
    )


def load_rosters(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Load the new files of a folder, named ``<employer code>_<yyyy-MM-dd>.csv``; returns the stored table.

    The first load reads the folder as a whole, since naming each file takes the driver long.
    """
    files = list_files(spark, folder).select("file_path", _file_name(F.col("file_path")).alias("file_name"))
    done = small_side(roster_files(spark, root).select("file_name"))
    new = files.join(done, "file_name", "left_anti")
    if done.isEmpty():
        paths = [] if files.isEmpty() else [folder]
    else:
        paths = [r.file_path for r in new.select("file_path").collect()]
    if not paths:
        return stored_rosters(spark, root)
    store, load = RunStore(spark, root, marker="files", key="load"), uuid.uuid4().hex[:12]
    records = scan_csv_records(spark, paths, len(TEMPLATE_COLUMNS))
    fits = F.coalesce(F.sort_array("header") == F.sort_array(F.array(*map(F.lit, TEMPLATE_COLUMNS))), F.lit(False))
    records = Scratch(spark, "roster-records").write(records.withColumn("fits", fits), "records")

    employer = F.regexp_extract("file_name", r"^(.*)_\d{4}-\d\d-\d\d\.csv$", 1)
    sent = F.regexp_extract("file_name", r"_(\d{4}-\d\d-\d\d)\.csv$", 1).try_cast("date")
    about = [F.nullif(employer, F.lit("")).alias("employer_code"), sent.alias("submitted_on")]
    whole = F.col("fits") & (F.col("record_no") > 0)
    named = [F.element_at("fields", F.array_position("header", c).cast("int")).alias(c) for c in TEMPLATE_COLUMNS]
    good = records.where(whole & F.col("broken").isNull()).select(*about, "record_no", *named)
    good.write.parquet(store.path("rosters", load))
    broken = records.where(whole & F.col("broken").isNotNull()).select("file_name", "record_no", F.col("broken").alias("record"))
    broken.write.parquet(store.path("bad-records", load))

    counts = records.groupBy("file_name").agg(
        F.bool_and("fits").alias("fits"),
        F.count_if(whole & F.col("broken").isNull()).alias("records"), F.count_if(whole & F.col("broken").isNotNull()).alias("bad_records"),
    )
    outcome = F.when(F.col("fits"), "loaded").otherwise("set aside")
    log = new.select("file_name").join(counts, "file_name", "left").select(
        "file_name", *about, outcome.alias("outcome"), *(F.coalesce(c, F.lit(0)).alias(c) for c in ("records", "bad_records"))
    )
    log.write.parquet(store.path("files", load))
    return stored_rosters(spark, root)
