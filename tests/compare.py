"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np

import duckdb
import pandas as pd

RAW_TABLES = ("season_rows", "referee_log", "pressing_payloads", "scorer_rows", "assist_rows",
              "roster_rows", "roster_edits", "fixture_requests", "team_aliases")


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(v, places: int):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2 ** 53:
            return int(v)
        return round(v, places) + 0.0
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        if v.hour == v.minute == v.second == v.microsecond == 0:
            return v.date().isoformat()
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, places) for x in v)
    return v


def rows_of(df: pd.DataFrame, columns: list[str], places: int = 6) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v, places) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def _close(x, y, tol: float) -> bool:
    numeric = (int, float)
    if isinstance(x, numeric) and isinstance(y, numeric) and not isinstance(x, bool) and not isinstance(y, bool):
        return math.isclose(x, y, rel_tol=tol, abs_tol=tol)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, tol) for a, b in zip(x, y))
    return x == y


def differences(spark_df: pd.DataFrame, duck_df: pd.DataFrame, tol: float = 1e-9, show: int = 5) -> list[str]:
    """Human-readable differences; empty when the two agree.

    Rows are matched as multisets: exactly on their non-float values, and
    floats within ``tol`` (relative or absolute).
    """
    cols = list(spark_df.columns)
    missing = [c for c in cols if c not in duck_df.columns]
    if missing or len(cols) != len(duck_df.columns):
        return [f"columns differ: spark {cols} duckdb {list(duck_df.columns)}"]
    a, b = rows_of(spark_df, cols, 12), rows_of(duck_df, cols, 12)
    problems = []
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} duckdb {len(b)}")

    def exact_part(r):
        return tuple(x for x in r if not isinstance(x, float))

    def coarse(r):
        return tuple((x is None, str(round(x, 4)) if isinstance(x, float) else str(x)) for x in r)

    groups: dict = {}
    for r in b:
        groups.setdefault(exact_part(r), []).append(r)
    only_a = []
    for r in a:
        candidates = groups.get(exact_part(r), [])
        hit = next((i for i, c in enumerate(candidates) if _close(r, c, tol)), None)
        if hit is None:
            only_a.append(r)
        else:
            candidates.pop(hit)
    only_b = [r for rest in groups.values() for r in rest]
    for r in list(only_a):
        hit = next((i for i, c in enumerate(only_b) if _close(r, c, tol)), None)
        if hit is not None:
            only_a.remove(r)
            only_b.pop(hit)
    if only_a or only_b:
        problems.append(f"{len(only_a)} rows only in spark, {len(only_b)} only in duckdb; columns {cols}")
        problems += [f"  spark : {r}" for r in sorted(only_a, key=coarse)[:show]]
        problems += [f"  duckdb: {r}" for r in sorted(only_b, key=coarse)[:show]]
    return problems
