"""Data-quality checks.  Each returns a DataFrame of findings; only
``quality_gate`` and ``write_checked`` raise."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from unionframe.functions.text import strip_whitespace
from unionframe.sources.folders import write_folders


def null_profile(df: DataFrame, columns: list[str] | None = None, with_empty: bool = False) -> DataFrame:
    """One row per column: NULL count, and whether some or all values are NULL.

    All columns are profiled in a single aggregate pass.  With no rows, every
    column is all-NULL and none has a NULL.  ``with_empty`` adds the count of
    values that are empty after stripping whitespace.
    """
    cols = list(columns or df.columns)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"__null_{i}"))
        if with_empty:
            aggs.append(F.count_if(strip_whitespace(F.col(c).cast("string")) == "").alias(f"__empty_{i}"))
    entries = []
    for i, c in enumerate(cols):
        fields = [F.lit(c).alias("column_name"), F.col(f"__null_{i}").alias("null_rows")]
        if with_empty:
            fields.append(F.col(f"__empty_{i}").alias("empty_rows"))
        entries.append(F.struct(*fields))
    out = df.agg(*aggs).select("__rows", F.inline(F.array(*entries)))
    extra = ["empty_rows"] if with_empty else []
    return out.select(
        "column_name",
        "null_rows",
        *extra,
        (F.col("null_rows") > 0).alias("any_null"),
        (F.col("null_rows") == F.col("__rows")).alias("all_null"),
    )


def columns_with_any_null(profile: DataFrame) -> DataFrame:
    return profile.where("any_null").select("column_name").orderBy("column_name")


def columns_all_null(profile: DataFrame) -> DataFrame:
    return profile.where("all_null").select("column_name").orderBy("column_name")


def outside_domain(c: Column, allowed: list[str]) -> Column:
    """True when the value is not exactly one of ``allowed``; NULL is outside."""
    return ~F.coalesce(c.isin(allowed), F.lit(False))


def check_domain(df: DataFrame, col: str, allowed: list[str], show: list[str] = ()) -> DataFrame:
    """Rows whose ``col`` lies outside the allowed set (a bare ``~isin`` would miss NULL)."""
    return df.where(outside_domain(F.col(col), allowed)).select(*show, col)


def check_type(df: DataFrame, col: str, dtype: str) -> DataFrame:
    """Rows whose value does not convert to ``dtype``; empty when it is already that type."""
    if df.schema[col].dataType.simpleString() == dtype:
        return df.limit(0)
    return df.where(F.col(col).isNotNull() & F.col(col).try_cast(dtype).isNull())


def check_key_nulls(df: DataFrame, key: str) -> DataFrame:
    return df.where(F.col(key).isNull())


def check_key_repeats(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).count().where("count > 1")


class QualityGateError(RuntimeError):
    pass


def quality_gate(summary: DataFrame, passed_col: str = "passed", what: str = "rows") -> DataFrame:
    """Raise if any row of a check summary failed; otherwise return the summary.

    Only the number of failures reaches the driver, never the failing rows.
    """
    failed = summary.where(~F.col(passed_col)).count()
    if failed:
        raise QualityGateError(f"{failed} {what} failed their checks")
    return summary


def write_checked(
    df: DataFrame, path: str, failures: dict[str, Column], rows: int | None = None, partition_by: list[str] = ()
) -> int:
    """Write a table and judge it in the same pass; returns its number of rows.

    ``failures`` names conditions that no row may meet; they are counted while the
    rows are written.  Raises if any row met one, or if other than ``rows`` rows
    came.  The caller publishes the table only afterwards.
    """
    seen = Observation()
    counts = [F.count_if(F.coalesce(bad, F.lit(True))).alias(name) for name, bad in failures.items()]
    observed = df.observe(seen, F.count(F.lit(1)).alias("__rows"), *counts)
    if partition_by:
        write_folders(observed, path, partition_by)
    else:
        observed.write.parquet(path)
    found = dict(seen.get)
    written = found.pop("__rows")
    problems = [f"{n} rows: {name}" for name, n in found.items() if n]
    if rows is not None and written != rows:
        problems.append(f"{written} rows instead of {rows}")
    if problems:
        raise QualityGateError("; ".join(problems))
    return written
