"""Compare a Spark DataFrame with the rows of reference SQL run in DuckDB on the same tables."""

from __future__ import annotations

import glob
import math
import os
from datetime import date

import duckdb
import pandas as pd


def duckdb_rows(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None).isoformat()
    if type(v) is date:  # DuckDB gives dates as timestamps
        return f"{v.isoformat()}T00:00:00"
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_cell(x) for x in v)
    if hasattr(v, "tolist"):
        return _cell(v.tolist())
    if isinstance(v, bool):
        return v
    if isinstance(v, (int,)):
        return int(v)
    if isinstance(v, float) and v.is_integer():
        return int(v)
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_cell(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def diff(spark_df, root: str, sql: str, limit: int = 5) -> str | None:
    """None when equal as multisets of rows (and columns), else a short description."""
    got = spark_df.toPandas()
    want = duckdb_rows(root, sql)
    if list(got.columns) != list(want.columns):
        return f"columns differ: {list(got.columns)} vs {list(want.columns)}"
    g, w = rows_of(got), rows_of(want)
    if g == w:
        return None
    gs, ws = set(g), set(w)
    only_g = [r for r in g if r not in ws][:limit]
    only_w = [r for r in w if r not in gs][:limit]
    return f"rows differ: spark {len(g)} vs sql {len(w)}; only spark {only_g}; only sql {only_w}"
