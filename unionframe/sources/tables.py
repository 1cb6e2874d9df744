"""Reading delivered tables and storing results as catalog tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from unionframe.session import run_folder


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one delivered Parquet table, ``<tables_dir>/<name>.parquet``.

    Parquet carries its schema, so nothing is inferred; filters and column
    selections applied later are pushed into this scan by the optimizer.
    """
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_if_written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet folder with a given schema; no rows if nothing was written there yet.

    The schema also types the values of partition folders, which would else be
    guessed: a code such as ``0411207`` stays text.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table registered in the session catalog."""
    return spark.table(name)


def create_table_as(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Store a result as a new table; fails if the table already exists."""
    writer = df.write.mode("errorifexists").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def store_as_new(df: DataFrame, job: str, table: str | None = None) -> DataFrame:
    """Store a job's result as a new table; a name that is taken fails.

    Without ``table`` the run gets a table of its own, named after the job.
    """
    name = table or f"{job}_{uuid.uuid4().hex[:12]}"
    return create_table_as(df, name, f"{run_folder(df.sparkSession, 'tables')}/{name}")


def replace_table(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Rebuild a table from a result.

    The result is written in full, to a fresh subfolder of ``path`` or of the
    shared checkpoint folder.  Then one change of the catalog entry moves the table
    there, so a run that fails at any point leaves the old table or the new one.
    Only where the columns differ from the old ones is the entry made anew.
    Returns the new rows, also if another run replaces the table meanwhile.
    """
    spark = df.sparkSession
    root = path or run_folder(spark, "tables")
    location = f"{root.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(location)
    columns = [(f.name, f.dataType) for f in df.schema]
    if spark.catalog.tableExists(name) and [(f.name, f.dataType) for f in spark.table(name).schema] == columns:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
    else:
        drop_table(spark, name)
        spark.catalog.createTable(name, path=location, source="parquet")
    return spark.read.schema(df.schema).parquet(location)


def drop_table(spark: SparkSession, name: str, if_exists: bool = True) -> None:
    """Drop a table; the strict form fails when it is absent."""
    spark.sql(f"DROP TABLE {'IF EXISTS ' if if_exists else ''}{name}")


def all_text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def create_staging_table(spark: SparkSession, name: str, columns: list[str], location: str) -> None:
    """Create an empty external table whose columns are all text."""
    spark.catalog.createTable(name, path=location, source="parquet", schema=all_text_schema(columns))


def stage_all_text(df: DataFrame, name: str, root: str) -> DataFrame:
    """Drop the staging table if present, create it all-text, load every row.

    Values are cast to text and otherwise untouched: no trimming, no case
    change, empty strings stay empty and NULL stays NULL.  The table is
    external and each run gets its own folder under ``root``, so dropping an
    earlier staging table only removes its catalog entry.
    """
    spark = df.sparkSession
    columns = df.columns
    location = f"{root.rstrip('/')}/{name}/run-{uuid.uuid4().hex[:12]}"
    drop_table(spark, name, if_exists=True)
    create_staging_table(spark, name, columns, location)
    df.select([df[c].cast("string").alias(c) for c in columns]).write.insertInto(name)
    return spark.table(name)
