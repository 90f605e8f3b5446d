"""Compare a Spark result with a SQL statement run in DuckDB over the same tables."""

from __future__ import annotations

import math
from collections.abc import Sequence

import duckdb
import pandas as pd

TABLES = ("trades", "quotes", "market_index", "stock_list")


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value + 1e-9, 6)
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, pd.Timestamp):
        return value.date()
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        try:
            return _norm(value.item())
        except (ValueError, AttributeError):
            pass
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(value, int) and not isinstance(value, bool):
        return float(value)
    if hasattr(value, "as_tuple"):
        return round(float(value), 6)
    return value


def rows_of(frame: pd.DataFrame, columns: Sequence[str]) -> list[tuple]:
    out = []
    for record in frame[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in record))
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_matches_sql(df, sql: str, data_dir: str, columns: Sequence[str] | None = None) -> None:
    """Same rows (as a multiset) after rounding doubles to 6 places."""
    cols = list(columns or df.columns)
    got = rows_of(df.select(*[f"`{c}`" for c in cols]).toPandas(), cols)
    want_frame = duckdb_frame(sql, data_dir)
    want = rows_of(want_frame, cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[:3]}"
