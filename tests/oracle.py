"""Compare a Spark result with a DuckDB reading of the same stored tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

from panelkit.sources.tables import TABLES

SQL_DIR = os.path.join(os.path.dirname(__file__), "..", "panelkit", "plans", "sql")


def read_sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as f:
        return f.read()


def duck(sf_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif str(s.dtype).startswith("datetime64"):
            out[c] = s.astype("datetime64[us]")
    return out


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NaT or a is pd.NA:
        return b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NaT or b is pd.NA
    if b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NaT or b is pd.NA:
        return False
    if isinstance(a, (float, np.floating)) or isinstance(b, (float, np.floating)):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, (dt.date, pd.Timestamp)) and isinstance(b, (dt.date, pd.Timestamp)):
        return pd.Timestamp(a) == pd.Timestamp(b)
    if isinstance(a, (np.integer, int)) and isinstance(b, (np.integer, int)):
        return int(a) == int(b)
    return a == b


def compare(spark_df, expected: pd.DataFrame, key: list[str] | None = None, rel: float = 1e-9,
            abs_: float = 1e-9, ignore: tuple[str, ...] = ()) -> None:
    got = _norm(spark_df.toPandas()) if not isinstance(spark_df, pd.DataFrame) else _norm(spark_df)
    exp = _norm(expected)
    cols = [c for c in got.columns if c not in ignore]
    assert list(exp.columns[: len(exp.columns)]) == list(got.columns), (list(got.columns), list(exp.columns))
    got, exp = got[cols], exp[cols]
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    sort = key or cols
    got = got.sort_values(sort, na_position="first", kind="mergesort").reset_index(drop=True)
    exp = exp.sort_values(sort, na_position="first", kind="mergesort").reset_index(drop=True)
    bad = []
    for c in cols:
        for i, (a, b) in enumerate(zip(got[c].tolist(), exp[c].tolist())):
            if not _close(a, b, rel, abs_):
                bad.append((c, i, a, b))
                if len(bad) > 10:
                    break
    assert not bad, f"mismatches: {bad[:10]}"
