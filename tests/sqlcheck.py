"""Compare a Spark result with DuckDB SQL over the same Parquet tables (a test helper)."""

from __future__ import annotations

import glob
import os
import math

import duckdb
import pandas as pd


def duck(sf_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(sf_dir, "*.parquet")):
        name = os.path.basename(path)[:-8]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return tuple(_norm_value(x) for x in list(v))
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        try:
            ts = pd.Timestamp(v)
            if ts.tzinfo is not None:
                ts = ts.tz_convert("UTC").tz_localize(None)
            return ts.isoformat()
        except Exception:
            return str(v)
    if type(v).__name__ == "Decimal":
        return round(float(v), 6)
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def rows_of(pdf: pd.DataFrame) -> list:
    out = []
    for rec in pdf.itertuples(index=False):
        out.append(tuple(_norm_value(x if isinstance(x, (list, tuple, dict)) or type(x).__name__ == "ndarray"
                                     or not pd.isna(x) else None) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def compare(spark_df, sf_dir: str, sql: str) -> tuple[bool, str]:
    got = spark_df.toPandas()
    want = duck(sf_dir, sql)
    if list(got.columns) != list(want.columns):
        return False, f"columns differ: {list(got.columns)} vs {list(want.columns)}"
    a, b = rows_of(got), rows_of(want)
    if a == b:
        return True, f"{len(a)} rows match"
    sa, sb = set(a), set(b)
    return False, f"{len(a)} vs {len(b)} rows; only spark: {list(sa - sb)[:3]}; only duckdb: {list(sb - sa)[:3]}"
