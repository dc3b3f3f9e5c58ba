"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["card_txns", "model_scores", "landing_lines", "bi_manifests", "txn_messages"]


def data_root() -> str:
    """The folder of the test tables."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    """Plain Python values; null and NaN both become None, since pandas
    conflates them in float columns on both sides."""
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, (float, np.floating)):
        return None if math.isnan(v) else float(v)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in rec) for rec in df.astype(object).itertuples(index=False, name=None)]


def _key(row: tuple):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, bool):
            return (1, str(v))
        if isinstance(v, (int, float)):
            # Whole numbers sort exactly (ids); fractions at 12 significant digits,
            # so tiny differences between engines do not reorder rows.
            f = float(v)
            return (2, f if f.is_integer() else float(f"{f:.12g}"))
        if isinstance(v, tuple):
            return (3, repr(tuple(k(x) for x in v)))
        return (4, repr(v))
    return tuple(k(v) for v in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    pdf = df.toPandas()
    return list(pdf.columns), _rows(pdf)


def assert_same(spark_df, con, sql: str, rel: float = 1e-9, abs_: float = 1e-6,
                columns: list[str] | None = None) -> int:
    cols, got = spark_rows(spark_df if columns is None else spark_df.select(*columns))
    want_df = con.execute(sql).fetchdf()
    if columns is not None:
        want_df = want_df[columns]
    assert list(want_df.columns) == cols, (list(want_df.columns), cols)
    want = _rows(want_df)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    got_s, want_s = sorted(got, key=_key), sorted(want, key=_key)
    for g, w in zip(got_s, want_s):
        assert _close(g, w, rel, abs_), f"Spark {g}\n   SQL {w}"
    return len(got)


def canonical(rows) -> list[tuple]:
    """Rows as sorted plain tuples, NaN and null alike, for order-free equality."""
    out = [tuple(_norm(v) for v in (r.asDict().values() if hasattr(r, "asDict") else r)) for r in rows]
    return sorted(out, key=_key)
