"""Compare a Spark result with a DuckDB reference query, ignoring row order."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import pandas as pd


def register_views(con, folder: str) -> None:
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{path}/**/*.parquet' )"
                    if os.path.isdir(path) else f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{path}')")


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        return ts.date().isoformat() if ts == ts.normalize() else ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    return a == b


def _rounded(row, digits=6):
    return tuple(round(v, digits) if isinstance(v, float) else v for v in row)


def assert_same_rows(spark_df, con, sql: str, rel: float = 1e-9, abs_: float = 1e-6) -> int:
    """Assert both results hold the same multiset of rows; return the row count."""
    columns = spark_df.columns
    got = rows_of(spark_df.toPandas(), columns)
    ref_pdf = con.execute(sql).df()
    assert list(ref_pdf.columns) == columns, f"columns differ: {list(ref_pdf.columns)} vs {columns}"
    want = rows_of(ref_pdf, columns)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs reference {len(want)}"
    got_sorted = sorted(got, key=lambda r: _sort_key(_rounded(r)))
    want_sorted = sorted(want, key=lambda r: _sort_key(_rounded(r)))
    for g, w in zip(got_sorted, want_sorted):
        assert len(g) == len(w)
        if not all(_close(a, b, rel, abs_) for a, b in zip(g, w)):
            raise AssertionError(f"row differs:\n spark     {g}\n reference {w}")
    return len(got)
