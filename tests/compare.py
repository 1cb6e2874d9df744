"""Compare a Spark result with DuckDB's result for the same reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb

_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "string": "VARCHAR",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "timestamp": "TIMESTAMP WITH TIME ZONE",
    "array<string>": "VARCHAR[]",
}


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _spark_type(t: str) -> str:
    if t.startswith("decimal"):
        return t.upper().replace("DECIMAL", "DECIMAL")
    return _TYPES.get(t, t.upper())


def assert_same(spark_df, sql: str, tables_dir: str, check_types: bool = True, ordered: bool = False):
    con = duck(tables_dir)
    rel = con.sql(sql)
    expected_cols = list(rel.columns)
    expected_types = [str(t) for t in rel.types]
    expected = rel.fetchall()
    actual_cols = spark_df.columns
    assert actual_cols == expected_cols, f"columns differ:\n spark {actual_cols}\n duck  {expected_cols}"
    if check_types:
        actual_types = [_spark_type(f.dataType.simpleString()) for f in spark_df.schema.fields]
        assert actual_types == expected_types, f"types differ:\n spark {actual_types}\n duck  {expected_types}"
    actual = [tuple(r) for r in spark_df.collect()]
    a = [tuple(_canon(v) for v in r) for r in actual]
    e = [tuple(_canon(v) for v in r) for r in expected]
    if ordered:
        assert a == e, f"row order or values differ; first spark rows {a[:5]}, duck {e[:5]}"
        return len(a)
    ca, ce = Counter(a), Counter(e)
    if ca != ce:
        only_a = list((ca - ce).elements())[:8]
        only_e = list((ce - ca).elements())[:8]
        raise AssertionError(
            f"rows differ: spark {len(a)} rows, duck {len(e)} rows\n only spark: {only_a}\n only duck: {only_e}"
        )
    return len(a)
