"""Compare a Spark result with a DuckDB result over the same tables, ignoring row order."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

from cartrank.sources.tables import SCHEMAS, table_path


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = table_path(root, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").value if v.tzinfo else v.tz_localize("UTC").value
    if isinstance(v, dict):
        return tuple(_norm_value(x) for x in v.values())
    if hasattr(v, "tolist"):
        return tuple(_norm_value(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if hasattr(v, "isoformat") and hasattr(v, "tzinfo"):
        return pd.Timestamp(v).tz_convert("UTC").value if v.tzinfo else pd.Timestamp(v).tz_localize("UTC").value
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm_value(v.item())
    if isinstance(v, int):
        return float(v)
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm_value(v) for v in rec) for rec in df[columns].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(sdf) -> tuple[list[str], list[tuple]]:
    columns = sdf.columns
    collected = [tuple(r) for r in sdf.collect()]
    pdf = pd.DataFrame(collected, columns=columns, dtype=object)
    return columns, rows(pdf, columns)


def assert_same(sdf, expected: pd.DataFrame) -> None:
    columns, got = spark_rows(sdf)
    assert list(expected.columns) == columns, f"columns differ: {list(expected.columns)} vs {columns}"
    want = rows(expected.astype(object), columns)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs reference {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first differing row:\n spark     {g}\n reference {w}"
