"""Numbering rows and looking at the row before, in an order over all tasks.

Rows are sorted in ranges, one per task, and stored.  A row's number is its place
in its range plus the rows of all earlier ranges.  Where the ranges begin does not
matter, so any partitioning gives the same numbers as long as the order leaves no
ties between different rows.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unionframe.staging import Scratch

# Spark numbers the rows of a task from its partition's number shifted by this.
_TASK_BITS = 33


def number_rows(df: DataFrame, order: list[Column | str], column: str = "position", first: int = 1) -> DataFrame:
    """Add ``column``: each row's place in ``order``, from ``first`` without gaps.

    Only one count for each range reaches the driver.
    """
    scratch = Scratch(df.sparkSession, "numbered")
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    stored = scratch.write(ranged.withColumn("__row", F.monotonically_increasing_id()), "sorted")
    part = F.shiftright("__row", _TASK_BITS)
    sizes = sorted(tuple(r) for r in stored.groupBy(part).count().collect())
    if not sizes:
        return stored.select(*df.columns, F.lit(first).cast("long").alias(column))
    before = accumulate((n for _, n in sizes), initial=first)
    offsets = df.sparkSession.createDataFrame(
        [(i, start) for (i, _), start in zip(sizes, before, strict=False)], "__part long, __start long"
    )
    place = F.col("__start") + F.col("__row").bitwiseAND((1 << _TASK_BITS) - 1)
    return stored.join(F.broadcast(offsets), part == F.col("__part")).select(*df.columns, place.alias(column))


def with_previous(df: DataFrame, group: str, order: list[str], value: str, column: str) -> DataFrame:
    """Add ``column``: the ``value`` of the row before, in its group's ``order``; NULL for the first.

    Like ``lag``, but a group that holds most of the rows is spread over many tasks:
    each range of the sorted rows looks back within itself, and its first row gets
    the last one of the range before.  ``order`` must leave no ties in a group.
    """
    scratch = Scratch(df.sparkSession, "previous")
    ranged = df.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    part = F.shiftright("__row", _TASK_BITS)
    stored = scratch.write(ranged.withColumn("__row", F.monotonically_increasing_id()), "sorted").withColumn("__part", part)
    # One row for each range.
    last = stored.groupBy("__part").agg(F.max_by(F.struct(F.col(group).alias("group"), F.col(value).alias("value")), "__row").alias("last"))
    before = last.select(F.col("__part").alias("__of"), F.lag("last").over(Window.orderBy("__part")).alias("__before"))
    within = F.lag(F.struct(F.col(value).alias("value"))).over(Window.partitionBy("__part", group).orderBy("__row"))
    handed = F.when(F.col("__before.group").eqNullSafe(F.col(group)) & F.col("__before").isNotNull(), F.col("__before.value"))
    found = stored.withColumn("__within", within).join(F.broadcast(before), F.col("__part") == F.col("__of"))
    return found.select(*df.columns, F.when(F.col("__within").isNotNull(), F.col("__within.value")).otherwise(handed).alias(column))
