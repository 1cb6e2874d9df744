"""Versioned table snapshots for upserted state.

Without a transactional table format, a table that is both read and rewritten
(the current-member and current-job tables) is stored as numbered versions:
``<root>/version=<n>``.  A version counts only once Spark's ``_SUCCESS``
marker is present, so a job that dies mid-write leaves the previous version
as the current one.  Callers never rewrite a committed version, so readers
of a version are never disturbed; an uncommitted one is simply written
again.  The Hadoop FileSystem API is used, so the root may be on HDFS or an
object store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(conf), path, jvm


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the versions under ``root`` that finished writing."""
    fs, path, jvm = _fs(spark, root)
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version="):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                found.append(int(name.split("=", 1)[1]))
    return sorted(found)


def latest_version(spark: SparkSession, root: str, below: int | None = None) -> int | None:
    versions = [v for v in committed_versions(spark, root) if below is None or v < below]
    return versions[-1] if versions else None


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/version={version:09d}"


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    return spark.read.parquet(version_path(root, version))


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    v = latest_version(spark, root)
    return None if v is None else read_version(spark, root, v)


def write_version(df: DataFrame, root: str, version: int) -> None:
    """Write (or rewrite) one version in full."""
    df.write.mode("overwrite").parquet(version_path(root, version))
