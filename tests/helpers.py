"""Result comparison for tests: DuckDB reference SQL against Spark DataFrames."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ["txn_landed", "txn_messages", "market_feed", "batch_log", "consumer_offsets", "profile_store"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    rows = [tuple(norm(v) for v in rec) for rec in pdf.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((0, "") if v is None else
                                            (1, round(v, 6) if isinstance(v, float) else str(v)) for v in r))


def close(a, b, abs_tol: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=abs_tol)
    return a == b


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, abs_tol: float = 1e-9) -> None:
    """Same rows in any order; ``abs_tol`` allows for sums of doubles taken in another order."""
    assert list(got.columns) == list(want.columns)
    g, w = rows_of(got), rows_of(want)
    assert len(g) == len(w), f"{len(g)} rows vs {len(w)}"
    for x, y in zip(g, w):
        assert all(close(a, b, abs_tol) for a, b in zip(x, y)), f"{x} != {y}"


def plan_text(df) -> str:
    """The formatted physical plan of ``df``."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas",
                    "pythonUDF")


def python_operators(df) -> list[str]:
    """Python-evaluated operators in the plan of ``df`` (there should be none)."""
    text = plan_text(df)
    return [op for op in PYTHON_OPERATORS if op in text]
