"""Shared helpers: the data folder, DuckDB views and result comparison."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["user_log", "user_info", "train_pairs", "test_pairs", "raw_lines"]


def data_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "__float__") and not isinstance(v, (int, float, bool, str)):
        return float(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(type(v).__name__ == "str"), v if not isinstance(v, float) else round(v, 6))
                 for v in row)


def same_rows(actual, expected, ordered: bool = False, tol: float = 1e-9) -> str | None:
    """None when two row lists match (floats within tol); else a description."""
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    if len(a) != len(e):
        return f"row count {len(a)} != {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_key), sorted(e, key=_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        if len(ra) != len(re_):
            return f"row {i}: width {len(ra)} != {len(re_)}"
        for va, ve in zip(ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                if va is None or ve is None:
                    if va is not ve:
                        return f"row {i}: {ra} != {re_}"
                elif not math.isclose(va, ve, rel_tol=tol, abs_tol=tol):
                    return f"row {i}: {ra} != {re_}"
            elif va != ve:
                return f"row {i}: {ra} != {re_}"
    return None
