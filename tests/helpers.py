"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math
import re
from pathlib import Path

import duckdb
import pandas as pd

SQL_DIR = Path(__file__).resolve().parent.parent / "adrank" / "plans"
TABLES = ("advertiser_ids", "ads_views", "product_views", "top_ctr_store", "top_product_store")


def sql_text(name: str) -> str:
    """A job's expected-result SQL; ``<<job>>`` stands for the SQL of another job."""
    return re.sub(r"<<(\w+)>>", lambda found: sql_text(found[1]), (SQL_DIR / f"{name}.sql").read_text())


def run_sql(data_dir: str, name: str, replace: dict[str, str] | None = None) -> pd.DataFrame:
    """Run the query's expected-result SQL in DuckDB over the folder's tables."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'")
    text = sql_text(name)
    for old, new in (replace or {}).items():
        text = text.replace(old, new)
    return con.execute(text).df()


def _cell(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, float):
        if math.isnan(value):
            return "NULL"
        if math.isinf(value):
            return "inf" if value > 0 else "-inf"
        return f"{value:.9g}"
    if isinstance(value, (pd.Timestamp,)):
        return value.isoformat()
    if hasattr(value, "isoformat"):
        return value.isoformat()
    if isinstance(value, (bool,)):
        return str(value)
    try:
        if pd.isna(value):
            return "NULL"
    except (TypeError, ValueError):
        pass
    if hasattr(value, "item"):
        value = value.item()
        if isinstance(value, float):
            return _cell(value)
    return str(value)


def as_rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    """Rows as sorted tuples of normalised text, so comparison ignores order and types."""
    df = df[columns]
    rows = [tuple(_cell(v) for v in row) for row in df.itertuples(index=False, name=None)]
    return sorted(rows)


def _align_dates(got: pd.DataFrame, expected: pd.DataFrame) -> pd.DataFrame:
    """Give date columns of ``expected`` the plain dates Spark returns."""
    expected = expected.copy()
    for column in got.columns:
        values = got[column].dropna()
        if len(values) and type(values.iloc[0]) is dt.date and column in expected:
            expected[column] = pd.to_datetime(expected[column]).dt.date
    return expected


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame) -> None:
    expected = _align_dates(got, expected)
    columns = list(got.columns)
    assert list(expected.columns) == columns, (list(expected.columns), columns)
    a, b = as_rows(got, columns), as_rows(expected, columns)
    assert len(a) == len(b), (len(a), len(b))
    if a != b:
        seen_a, seen_b = set(a), set(b)
        missing = [r for r in b if r not in seen_a][:5]
        extra = [r for r in a if r not in seen_b][:5]
        raise AssertionError({"missing": missing, "extra": extra})
