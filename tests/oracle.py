"""Comparing a query's result with its SQL statement run by DuckDB over the same tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os
from importlib import resources

import duckdb
import pandas as pd

TABLES = ["film_feed", "film_catalog", "film_versions", "landing_files", "certificates"]


def sql_text(name: str) -> str:
    return resources.files("marquee.plans.sql").joinpath(f"{name}.sql").read_text()


def run_sql(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for table in TABLES:
        path = os.path.join(root, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (decimal.Decimal, float, int)):
        return round(float(value), 6)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        try:
            return _norm(value.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime().replace(tzinfo=None)
    if isinstance(value, datetime.datetime) and value.time() == datetime.time(0):
        return value.date()
    return value


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row: tuple):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, ordered: bool = False) -> None:
    """Compare two results on the expected columns, as multisets unless ``ordered``."""
    columns = list(expected.columns)
    missing = [c for c in columns if c not in actual.columns]
    assert not missing, f"missing columns {missing}"
    got = rows_of(actual, columns)
    want = rows_of(expected, columns)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: got {g}, expected {w}"
