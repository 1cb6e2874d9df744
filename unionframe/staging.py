"""Intermediate tables of one run, in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.ml.wrapper import JavaModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unionframe.session import run_folder

# Most bytes that an intermediate table may hold to be sent to every executor.
BROADCAST_BYTES = 32 << 20


class Scratch:
    """A folder of Parquet tables that cut the lineage between steps.

    Tables live where every executor can read them, so a lost executor costs
    only its running tasks.  ``drop`` removes a table that this run wrote and
    no later step reads; what the returned result still reads stays until the
    owner of the checkpoint folder clears it.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = run_folder(spark, purpose)
        self._written: set[str] = set()

    def write(self, df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
        """Store a table; ``zstd`` makes long texts a good deal smaller than ``snappy``."""
        if name in self._written:
            raise ValueError(f"{name} was already written in this run")
        self._written.add(name)
        df.write.parquet(f"{self.folder}/{name}", compression=compression)
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{name}")

    def finish(self, df: DataFrame) -> DataFrame:
        """Store a result and drop every other table of this run."""
        result = self.write(df, "result")
        self.drop(*(self._written - {"result"}))
        return result

    def drop(self, *names: str) -> None:
        for name in names:
            if name not in self._written:
                raise ValueError(f"{name} was not written in this run")
            self._written.discard(name)
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def without_summary(model: JavaModel) -> JavaModel:
    """A fitted model, stored and read back, which leaves its training summary behind.

    The summary refers to the session.  A session that ever observed metrics
    cannot be sent to executors, nor can a model that holds on to it.
    """
    path = f"{run_folder(SparkSession.active(), 'models')}/model"
    model.write().save(path)
    return type(model).load(path)


def maybe_broadcast(df: DataFrame, row_bytes: str, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Mark a staged table for broadcast if its measured size allows it.

    ``row_bytes`` is an SQL expression for the bytes that one row needs.  A
    larger table is returned unmarked and joined by a shuffle, where adaptive
    execution splits skewed partitions.
    """
    size = df.selectExpr(f"sum({row_bytes})").first()[0] or 0
    return F.broadcast(df) if size <= limit else df
