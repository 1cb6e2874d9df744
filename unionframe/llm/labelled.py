"""Choosing a bounded, repeatable sample of labelled rows to train on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PARTS = 1 << 30


def fold(id_column: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(id_column).cast("string").cast("binary")), F.lit(folds))


def balanced_sample(rows: DataFrame, label: str, id_column: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, or all where there are fewer.

    Rows are chosen by a hash of their id, so every run and every partitioning
    gives the same sample, and never more than 1.5 times the rows asked for.
    """
    counts = {r[label]: r["count"] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    if not counts:
        return rows.limit(0)
    place = F.pmod(F.xxhash64(F.col(id_column)), F.lit(_PARTS))
    chosen = reduce(
        Column.__or__,
        [(F.col(label) == value) & (place < int(_PARTS * min(1.0, per_label / n))) for value, n in counts.items()],
    )
    return rows.where(chosen).limit(per_label * len(counts) * 3 // 2)
