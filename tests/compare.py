"""Multiset comparison of Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import pandas as pd

TABLES = ("payments", "payment_events", "alert_messages", "city_countries", "fx_rates")


class Rows:
    """Result rows as plain Python values (null and NaN kept apart)."""

    def __init__(self, columns, rows):
        self.columns = list(columns)
        self.rows = rows


def duckdb_rows(con, sql: str) -> Rows:
    cur = con.execute(sql)
    return Rows([d[0] for d in cur.description], cur.fetchall())


def duckdb_result(data_dir: str, sql: str) -> Rows:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return duckdb_rows(con, sql)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.12g}")
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return f"{v.isoformat()}T00:00:00"
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, (str, bytes))):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm(x) for x in seq)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(ref, columns: list[str]) -> Counter:
    """Multiset of normalised rows of a pandas frame (object columns keep
    null and NaN apart) or of ``Rows``."""
    out = Counter()
    if isinstance(ref, Rows):
        idx = [ref.columns.index(c) for c in columns]
        for rec in ref.rows:
            out[tuple(_norm(rec[i]) for i in idx)] += 1
        return out
    for rec in ref[columns].itertuples(index=False, name=None):
        out[tuple(None if (x is pd.NaT or (x is not None and not isinstance(x, float) and _is_missing(x))) else _norm(x) for x in rec)] += 1
    return out


def _is_missing(x) -> bool:
    try:
        return bool(pd.isna(x)) if not hasattr(x, "__len__") else False
    except (TypeError, ValueError):
        return False


def spark_rows(df, columns: list[str]) -> Counter:
    return rows_of(Rows(columns, [tuple(r) for r in df.select(*columns).collect()]), columns)


def _close(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def _pair_leftovers(missing: Counter, extra: Counter) -> tuple[Counter, Counter]:
    """Match rows that differ only by float rounding (summation order)."""
    missing, extra = Counter(missing), Counter(extra)
    for m in list(missing):
        for e in list(extra):
            while missing[m] > 0 and extra[e] > 0 and _close(m, e):
                missing[m] -= 1
                extra[e] -= 1
    return +missing, +extra


def assert_same_rows(spark_df, reference: pd.DataFrame, columns: list[str] | None = None) -> None:
    columns = columns or list(spark_df.columns)
    got = spark_rows(spark_df, columns)
    want = rows_of(reference, columns)
    missing, extra = _pair_leftovers(want - got, got - want)
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]}, extra {list(extra)[:3]}"
    )
