"""Joins, and the rule for when a side may be broadcast.

Join strategy is left to the optimizer and AQE, with two exceptions made
explicit here:

* ``small_side`` broadcasts a side only after counting it against a row
  bound; beyond the bound the join stays a shuffle join, where AQE splits
  skewed partitions.
* ``left_join_nonnull`` keeps rows with a NULL join key out of the shuffle:
  they can never match, and hashing them would send them all to one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unionframe.functions.ids import id_as_text, numeric_member_ref

# Largest side, in rows, that ``small_side`` will broadcast.  Summary tables
# keyed by stratum, file or pay cycle stay far below it at any data size.
BROADCAST_ROW_LIMIT = 200_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` if it has at most ``max_rows`` rows, else leave it.

    The side is persisted first, so the count and the join that follows
    compute it once.  If the executor holding it is lost, Spark recomputes
    it from its lineage.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    if kept.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(kept)
    return kept


def left_join_nonnull(left: DataFrame, right: DataFrame, on: list[str], how: str = "left") -> DataFrame:
    """Left (or left anti) join that routes NULL-key rows around the shuffle."""
    has_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in on])
    joined = left.where(~has_null).join(right, on, how)
    passthrough = left.where(has_null)
    if how == "left":
        return joined.unionByName(passthrough, allowMissingColumns=True)
    if how in ("left_anti", "leftanti"):
        return joined.unionByName(passthrough)
    raise ValueError(f"unsupported join type {how!r}")


def left_enrich(a: DataFrame, b: DataFrame, ka: str, kb: str) -> DataFrame:
    """Left join on keys compared as text; keeps unmatched rows, fans out on repeats."""
    return a.join(b, id_as_text(a[ka]) == id_as_text(b[kb]), "left")


def keep_matched(a: DataFrame, b: DataFrame, ka: str, kb: str) -> DataFrame:
    """Inner join on text keys (a left join followed by ``key IS NOT NULL``)."""
    return a.join(b, id_as_text(a[ka]) == id_as_text(b[kb]), "inner")


def numeric_key_condition(a_key: Column, b_key: Column) -> Column:
    """Equality of two ids read as numbers: ``012``, ``12`` and ``12.0`` match."""
    return numeric_member_ref(a_key.cast("string")) == numeric_member_ref(b_key.cast("string"))


def join_numeric_key(a: DataFrame, b: DataFrame, ka: str, kb: str) -> DataFrame:
    return a.join(b, numeric_key_condition(a[ka], b[kb]), "inner")


def exclude_prior(a: DataFrame, prior: DataFrame, key: str, prior_key: str) -> DataFrame:
    """Rows of ``a`` whose id is not the integer value of any prior id.

    A NULL key on the left survives (unlike ``NOT IN``); a NULL prior id
    removes nothing.  Prior ids are reduced to distinct numbers first.
    """
    ids = (
        prior.select(numeric_member_ref(F.col(prior_key).cast("string")).alias("__prior_id"))
        .where(F.col("__prior_id").isNotNull())
        .distinct()
    )
    return a.join(ids, a[key] == ids["__prior_id"], "left_anti")


def join_using(a: DataFrame, b: DataFrame, cols: list[str], how: str = "left") -> DataFrame:
    """Join on shared column names, giving one key column."""
    return a.join(b, cols, how)
