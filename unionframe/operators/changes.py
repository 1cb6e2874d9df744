"""Changes between consecutive periods of a set-valued history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from unionframe.operators.joins import small_side


def set_changes(members: DataFrame, entity: str, period: str, item: str, added: str, removed: str) -> DataFrame:
    """Items added and removed between each entity's consecutive periods.

    ``members`` holds (entity, period, item) rows.  Consecutive periods come
    from a window over the distinct (entity, period) pairs -- one row per
    submission, not per item -- and the comparisons are anti joins on the
    full (entity, period, item) key, which spreads evenly however large one
    entity is.
    """
    sets = members.select(entity, period, item).where(F.col(item).isNotNull()).distinct()
    periods = sets.select(entity, period).distinct()
    order = W.partitionBy(entity).orderBy(period)
    steps = periods.select(
        F.col(entity).alias("__entity"),
        F.col(period).alias("__cur"),
        F.lag(period).over(order).alias("__prev"),
    ).where(F.col("__prev").isNotNull())
    steps = small_side(steps)
    items = sets.select(F.col(entity).alias("__entity"), F.col(period).alias("__period"), item)
    cur = items.join(steps, (items["__entity"] == steps["__entity"]) & (items["__period"] == steps["__cur"])).select(
        items["__entity"].alias(entity), "__cur", "__prev", item
    )
    prev = items.join(steps, (items["__entity"] == steps["__entity"]) & (items["__period"] == steps["__prev"])).select(
        items["__entity"].alias(entity), "__cur", "__prev", item
    )
    keys = [entity, "__cur", "__prev", item]
    came = cur.join(prev, keys, "left_anti").withColumn("change", F.lit(added))
    went = prev.join(cur, keys, "left_anti").withColumn("change", F.lit(removed))
    return came.unionByName(went).select(entity, F.col("__cur").alias(period), item, "change")
