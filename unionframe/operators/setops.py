"""Unions of unlike sources."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def union_all(*dfs: DataFrame) -> DataFrame:
    """Stack by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """Stack by name and drop whole-row duplicates, NULLs comparing equal.

    ``distinct`` aggregates map-side first, so repeated rows collapse before
    the shuffle even when one row is repeated a great many times.
    """
    return union_all(*dfs).distinct()


@dataclass
class SourceSpec:
    """How one source maps onto the shared schema of a union."""

    df: DataFrame
    columns: dict[str, Column | str] = field(default_factory=dict)
    tags: dict[str, object] = field(default_factory=dict)


def union_sources(sources: list[SourceSpec], schema: T.StructType, distinct: bool = True) -> DataFrame:
    """N-way union of unlike sources onto one schema.

    Each source gives its own expressions per output column; columns it
    lacks become typed NULLs and tags become literals.  Every branch is cast
    to the target type before the union, so no branch's type widens another.
    """
    branches = []
    for spec in sources:
        exprs = []
        for f in schema.fields:
            if f.name in spec.columns:
                src = spec.columns[f.name]
                e = F.col(src) if isinstance(src, str) else src
            elif f.name in spec.tags:
                e = F.lit(spec.tags[f.name])
            else:
                e = F.lit(None)
            exprs.append(e.cast(f.dataType).alias(f.name))
        branches.append(spec.df.select(exprs))
    out = union_all(*branches)
    return out.distinct() if distinct else out
