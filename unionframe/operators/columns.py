"""Projections, filters and row-shaping steps."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def select_rename(df: DataFrame, mapping: dict[str, str | Column]) -> DataFrame:
    """Pick and alias columns: ``{output_name: input_column_or_expression}``."""
    return df.select([(F.col(src) if isinstance(src, str) else src).alias(out) for out, src in mapping.items()])


def tag_source(df: DataFrame, **tags: object) -> DataFrame:
    """Add constant provenance columns."""
    return df.withColumns({k: F.lit(v) for k, v in tags.items()})


def pad_nulls(df: DataFrame, fields: dict[str, T.DataType | str]) -> DataFrame:
    """Add typed NULL columns for fields a source lacks."""
    return df.withColumns({k: F.lit(None).cast(t) for k, t in fields.items()})


def conform_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Reorder to a target schema, drop extras and NULL-fill missing columns."""
    present = set(df.columns)
    return df.select(
        [
            (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def stamp_batch(df: DataFrame, unit: str, period: date, cycle: str) -> DataFrame:
    """Mark rows with their batch: the unit code without its first character,
    the month and the pay cycle."""
    return df.withColumns({"pu": F.lit(unit[1:]), "time_period": F.lit(period), "cycle": F.lit(cycle)})


def filter_equals(df: DataFrame, col: str, value: object) -> DataFrame:
    """Exact, case-sensitive match; NULL never matches."""
    return df.where(F.col(col) == F.lit(value))


def filter_nulls(df: DataFrame, null: list[str] = (), not_null: list[str] = ()) -> DataFrame:
    cond = F.lit(True)
    for c in null:
        cond = cond & F.col(c).isNull()
    for c in not_null:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def filter_date_range(df: DataFrame, col: str, start: date, end: date) -> DataFrame:
    """Rows dated on or after ``start`` and before ``end``."""
    return df.where((F.col(col) >= F.lit(start)) & (F.col(col) < F.lit(end)))


def fallback_block(anchor: Column, primary: list[Column], fallback: list[Column]) -> list[Column]:
    """Take a whole block of fields from ``fallback`` when ``anchor`` is NULL.

    Choosing per block, rather than ``coalesce`` per field, never mixes two
    addresses in one row.
    """
    use_fallback = anchor.isNull()
    return [F.when(use_fallback, fb).otherwise(pr) for pr, fb in zip(primary, fallback)]


def preview_rows(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows, for a quick look."""
    return df.limit(n)


def sort_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Ascending sort with NULLs last."""
    return df.orderBy(*[F.asc_nulls_last(c) for c in cols])
