"""Spark results against the independent DuckDB reference SQL on the small tables."""

from __future__ import annotations

import datetime
import decimal
from collections import Counter

import duckdb
import pytest

from medallo.plans import views
from medallo.plans.reference_sql import reference_sql

TABLES = ("landing_files", "customer_feed", "product_feed", "sale_feed", "customer_versions", "audit_records")
NAMES = [n for n in reference_sql() if hasattr(views, n)]


def _norm(v):
    if isinstance(v, decimal.Decimal | float):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list | tuple):
        return tuple(_norm(x) for x in v)
    return v


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/sf0.001/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, duck, data_dir, name):
    got = Counter(tuple(_norm(x) for x in r) for r in getattr(views, name)(spark, f"{data_dir}/sf0.001").collect())
    expected = Counter(tuple(_norm(x) for x in r) for r in duck.execute(reference_sql()[name]).fetchall())
    assert got == expected
