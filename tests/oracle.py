"""Comparing a Spark job with its reference SQL run on DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["country_list", "crawl_pages", "league_feed", "team_feed", "detail_feed"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "isoformat") and not isinstance(v, str):
        try:
            return pd.Timestamp(v).tz_localize(None) if pd.Timestamp(v).tzinfo else pd.Timestamp(v)
        except (TypeError, ValueError):
            return v
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows(df: pd.DataFrame, digits: int) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False):
        out.append(tuple(_norm(None if (not isinstance(v, (list, tuple, dict)) and pd.isna(v)) else v, digits)
                         for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def compare(spark_df, sql: str, root: str, digits: int = 9) -> None:
    """Assert the job and its SQL return the same columns and the same multiset of rows."""
    got = spark_df.toPandas()
    want = duck(root).execute(sql).fetchdf()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows(got, digits), rows(want, digits)
    assert len(g) == len(w), (len(g), len(w))
    mismatches = [(a, b) for a, b in zip(g, w) if a != b]
    assert not mismatches, mismatches[:5]
