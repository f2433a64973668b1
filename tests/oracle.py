"""Compare a Spark result with the same query run by DuckDB over the input tables."""

from __future__ import annotations

import datetime
import os
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

SQL_DIR = Path(__file__).resolve().parent.parent / "candlewick" / "plans"
TABLES = ["trade_ticks", "trade_messages", "sentiment_messages", "feed_messages",
          "schema_registry"]


def duckdb_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object:
            values = s.dropna()
            if len(values) and all(isinstance(v, datetime.date) for v in values):
                out[c] = pd.to_datetime(s).astype("datetime64[us]")
            else:
                out[c] = s.map(lambda v: bytes(v) if isinstance(v, (bytearray, memoryview)) else v)
    return out


def _same_column(a: pd.Series, b: pd.Series) -> np.ndarray:
    """Element-wise equality where two missing values (null, NaN, NaT) are equal."""
    na, nb = a.isna().to_numpy(), b.isna().to_numpy()
    both_missing = na & nb
    if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
        fa = pd.to_numeric(a, errors="coerce").to_numpy(dtype="float64", na_value=np.nan)
        fb = pd.to_numeric(b, errors="coerce").to_numpy(dtype="float64", na_value=np.nan)
        with np.errstate(invalid="ignore"):
            close = (fa == fb) | (np.abs(fa - fb) <= 1e-9 * np.maximum(np.abs(fa), np.abs(fb)))
        return both_missing | (~na & ~nb & close)
    eq = np.array([x == y for x, y in zip(a.tolist(), b.tolist())], dtype=bool) \
        if len(a) else np.zeros(0, dtype=bool)
    return both_missing | (~na & ~nb & eq)


def compare(spark_df, sql: str, folder: str, key: list[str]) -> list[str]:
    """Return a list of differences (empty when the results agree)."""
    got = _normalise(spark_df.toPandas())
    want = _normalise(duck(folder).execute(sql).df())
    problems = []
    if list(got.columns) != list(want.columns):
        problems.append(f"columns {list(got.columns)} != {list(want.columns)}")
        return problems
    if len(got) != len(want):
        problems.append(f"rows {len(got)} != {len(want)}")
    if got.duplicated(key).any():
        problems.append(f"{int(got.duplicated(key).sum())} duplicate keys in the result")
    k = "__key__"

    def _plain(v):
        if isinstance(v, float) and v.is_integer():
            return int(v)
        return v

    for frame in (got, want):
        frame[k] = [repr(tuple(_plain(v) for v in t)) for t in
                    frame[key].astype(object).where(frame[key].notna(), None)
                    .itertuples(index=False, name=None)]
    merged = got.merge(want, on=k, how="outer", suffixes=("_got", "_want"), indicator=True)
    missing = merged.loc[merged["_merge"] == "right_only", k].tolist()
    extra = merged.loc[merged["_merge"] == "left_only", k].tolist()
    if missing:
        problems.append(f"{len(missing)} keys missing, e.g. {missing[:3]}")
    if extra:
        problems.append(f"{len(extra)} keys extra, e.g. {extra[:3]}")
    both = merged[merged["_merge"] == "both"]
    for c in spark_df.columns:
        same = _same_column(both[f"{c}_got"], both[f"{c}_want"])
        if not same.all():
            bad = both.loc[~same, [k, f"{c}_got", f"{c}_want"]].head(3).values.tolist()
            problems.append(f"{c}: {int((~same).sum())} differ, e.g. {bad}")
    return problems
