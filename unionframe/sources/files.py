"""Text, fixed-width and CSV files, and the CSV/JDBC sinks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from unionframe.sources.folders import write_folders
from unionframe.staging import Scratch, maybe_broadcast


@dataclass(frozen=True)
class Field:
    name: str
    start: int  # 0-based character offset
    width: int


def plain_path(url: Column | str) -> Column:
    """A file's path as it is given to a reader; ``_metadata`` has it URL-encoded."""
    return F.url_decode(F.replace(F.col(url) if isinstance(url, str) else url, F.lit("+"), F.lit("%2B")))


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """All files with content under a folder, without reading them: ``file_path, file_bytes, modified_at``."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    return found.select(F.col("path").alias("file_path"), F.col("length").alias("file_bytes"), F.col("modificationTime").alias("modified_at"))


def scan_text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read headerless UTF-8 text files, or all files under a folder, one row per physical line.

    Returns ``file_path, file_name, modified_at, line_no, record``; ``line_no``
    follows the order of lines in each file.  The files are read once, into an
    intermediate table.  Each split numbers its own lines, and the lines of the
    file's earlier splits are added, so a large file is read by many tasks and
    never sorted.  Empty lines count; a file without any line has no row.  A
    carriage return before the line feed is dropped, and text such as ``NA`` stays text.
    """
    raw = spark.read.options(lineSep="\n", recursiveFileLookup=True).text(paths).select(
        F.regexp_replace("value", "\r$", "").alias("record"),
        plain_path("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("pos"),
    )
    scratch = Scratch(spark, "text-lines")
    raw = scratch.write(raw, "lines")
    # One row per split.
    splits = raw.groupBy("file_path", "block_start").agg(F.count(F.lit(1)).alias("n"), F.min("pos").alias("first_pos"))
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("file_path", "block_start", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first_pos") + 1).alias("offset"))
    offsets = maybe_broadcast(scratch.write(offsets, "offsets"), "64 + octet_length(file_path)")
    return raw.join(offsets, ["file_path", "block_start"]).select(
        "file_path", "file_name", "modified_at", (F.col("pos") + F.col("offset")).alias("line_no"), "record"
    )


def cut_fields(record: Column, layout: list[Field]) -> list[Column]:
    """One ``substring`` per field; characters, not bytes, are counted.

    A field that starts at or past the end of a short line is the empty
    string; one that runs past the end keeps the characters present.
    """
    return [F.substring(record, f.start + 1, f.width).alias(f.name) for f in layout]


def parse_fixed_width(df: DataFrame, layout: list[Field], record_col: str = "record", keep: list[str] | None = None) -> DataFrame:
    """Cut each record into the fields of ``layout`` in one projection."""
    keep = keep if keep is not None else [c for c in df.columns if c != record_col]
    return df.select(*keep, *cut_fields(F.col(record_col), layout))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV with a header, quoted commas and an optional UTF-8 BOM.

    Only ``\\N`` reads as NULL, so an empty quoted string stays an empty
    string; the schema is always given, never inferred.
    """
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("nullValue", "\\N")
        .option("enforceSchema", False)
        .option("encoding", "UTF-8")
        .schema(schema)
        .csv(path)
    )


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Write CSV with a header that round-trips NULL and the empty string.

    With ``partition_by``, each distinct value gets its own folder, so many
    batches are exported by one job rather than one job per batch.
    """
    options = {"header": True, "escape": '"', "nullValue": "\\N", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    if partition_by:
        write_folders(df, path, partition_by, "csv", mode, **options)
    else:
        df.write.mode(mode).options(**options).csv(path)


def batch_export_name(run_date: str, project: str, unit: str, kind: str, cycle: str) -> str:
    """Export folder name built from run date, project, unit, type and cycle."""
    return f"{run_date}_{project}_{unit}_{kind}_{cycle}"


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, mode: str = "append") -> None:
    """Load rows into a database table through Spark's JDBC writer."""
    df.write.jdbc(url=url, table=table, mode=mode, properties=properties or {})
