"""Repeatable stratified selection of the first k rows per group.

Each row gets a random-looking but repeatable position: the MD5 hex digest
of ``'<seed>:<id>'``.  A group's sample is its k rows with the smallest
digests (ties broken by the row's other columns), so the draw depends only
on the data and the seed, never on partitioning.

A plain ``row_number`` window would sort each group in a single task, and
one stratum may hold a large share of all rows.  Instead the selection is
exact and distributed:

1. the first 16 bits of each digest name one of 65,536 buckets, and a
   grouped count gives every group's bucket histogram (combined map-side);
2. a running sum over each group's histogram (at most 65,536 rows) finds
   the bucket holding the k-th row, and how many rows lie below it;
3. rows in lower buckets are taken outright; only the boundary bucket, about
   1/65,536 of the group, is ranked with a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from unionframe.operators.joins import small_side

BUCKET_HEX_DIGITS = 4  # 16 bits -> 65,536 buckets


def draw_key(seed: int | str, id_col: Column) -> Column:
    """The repeatable random position of a row: md5 of ``'<seed>:<id>'``."""
    return F.md5(F.concat(F.lit(f"{seed}:"), id_col.cast("string")))


def first_k_per_group(
    df: DataFrame,
    group: str,
    quotas: DataFrame,
    quota_col: str,
    key_col: str,
    tiebreak: list[str],
) -> DataFrame:
    """The ``quota`` rows of each group with the smallest ``key_col``.

    ``quotas`` holds one row per group.  Groups that are NULL, absent from
    ``quotas`` or with a NULL or non-positive quota give no rows; a quota at
    or above the group's size takes the whole group.
    """
    bucket = F.conv(F.substring(F.col(key_col), 1, BUCKET_HEX_DIGITS), 16, 10).cast("int")
    rows = df.where(F.col(group).isNotNull()).withColumn("__bucket", bucket)
    q = quotas.where(F.col(quota_col) > 0).select(group, F.col(quota_col).cast("bigint").alias("__k"))

    hist = rows.groupBy(group, "__bucket").agg(F.count(F.lit(1)).alias("__n"))
    running = hist.join(q, group).withColumn(
        "__cum",
        F.sum("__n").over(W.partitionBy(group).orderBy("__bucket").rowsBetween(W.unboundedPreceding, 0)),
    )
    boundary = (
        running.where(F.col("__cum") >= F.col("__k"))
        .groupBy(group)
        .agg(F.min_by(F.struct("__bucket", (F.col("__cum") - F.col("__n")).alias("below")), "__bucket").alias("__b"))
        .select(group, F.col("__b.__bucket").alias("__edge"), F.col("__b.below").alias("__below"))
    )
    # Every group with a positive quota, with its boundary bucket if the
    # quota is smaller than the group (otherwise the edge is NULL: take all).
    plan = small_side(q.join(boundary, group, "left"))

    cand = rows.join(plan, group)
    whole = cand.where(F.col("__edge").isNull() | (F.col("__bucket") < F.col("__edge")))
    order = [F.col(key_col)] + [F.asc_nulls_first(c) for c in tiebreak]
    edge = (
        cand.where(F.col("__bucket") == F.col("__edge"))
        .withColumn("__rn", F.row_number().over(W.partitionBy(group).orderBy(*order)))
        .where(F.col("__rn") <= F.col("__k") - F.col("__below"))
    )
    keep = [c for c in df.columns]
    return whole.select(keep).unionByName(edge.select(keep))
