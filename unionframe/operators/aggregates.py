"""Aggregations used across jobs.

Picking one row per key is done with aggregates (``max_by`` over a struct)
rather than ``row_number`` windows: aggregates combine map-side, so a key
holding a large share of all rows does not land whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def count_rows(df: DataFrame, by: list[str]) -> DataFrame:
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"))


def share_of_total(c: Column | str) -> Column:
    """A group aggregate divided by its sum over all groups.

    The window spans the whole table, so use it only on already-aggregated
    rows (one per group), never on row-level data.
    """
    col = F.col(c) if isinstance(c, str) else c
    return col / F.sum(col).over(W.partitionBy())


def pick_per_key(df: DataFrame, keys: list[str], order: list[Column], values: list[str], latest: bool = True) -> DataFrame:
    """One row per key: the values of the row with the greatest (or least) ``order``.

    ``order`` must make rows of a key distinct, or the choice among ties is
    arbitrary.  NULL sorts lowest in each ordering field.
    """
    pick = F.max_by if latest else F.min_by
    agg = pick(F.struct(*[F.col(v) for v in values]), F.struct(*order)).alias("__picked")
    return df.groupBy(*keys).agg(agg).select(*keys, *[F.col(f"__picked.{v}").alias(v) for v in values])


def smallest_row_per_key(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """One row per key: the smallest row comparing column by column, NULL first."""
    agg = F.min(F.struct(*[F.col(v) for v in values])).alias("__picked")
    return df.groupBy(*keys).agg(agg).select(*keys, *[F.col(f"__picked.{v}").alias(v) for v in values])
