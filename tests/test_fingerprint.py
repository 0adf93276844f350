"""Content fingerprints and file outcomes on files built here."""

from __future__ import annotations

from datetime import datetime, timedelta

from medallo.sources.fingerprint import file_checks, file_outcomes
from medallo.sources.landing import Landing
from tests.sample_landing import CUSTOMER_SCHEMA, FILES_SCHEMA, PRODUCT_SCHEMA, S_HEADER, SALE_SCHEMA

A = [("O1", "2026-01-01", "C1", "P1", "1", "2.00"), ("O2", "2026-01-01", "C1", "P1", "2", "3.00")]
B = [("O1", "2026-01-01", "C1", "P1", "5", "2.00"), ("O2", "2026-01-01", "C1", "P1", "2", "3.00")]
REORDERED = list(reversed(A))
NULL_TEXT = [("O1", "2026-01-01", "C1", "P1", "1", None), ("O2", "2026-01-01", "C1", "P1", "2", "3.00")]
TOKEN_TEXT = [("O1", "2026-01-01", "C1", "P1", "1", "null"), ("O2", "2026-01-01", "C1", "P1", "2", "3.00")]
NULL_KEY = [(None, "2026-01-01", "C1", "P1", "1", "2.00")]


def _landing(spark, contents):
    t0 = datetime(2026, 1, 5, 3, 0)
    files, rows = [], []
    for i, (feed, header, body) in enumerate(contents, start=1):
        files.append((i, "sales", feed, f"landing/sales/{feed}/{i}.csv", header, t0 + timedelta(hours=i), t0))
        rows += [(i, n + 2, *r) for n, r in enumerate(body)]
    empty_c = spark.createDataFrame([], CUSTOMER_SCHEMA)
    empty_p = spark.createDataFrame([], PRODUCT_SCHEMA)
    return Landing(
        spark.createDataFrame(files, FILES_SCHEMA),
        {"customers": empty_c, "products": empty_p, "sales": spark.createDataFrame(rows, SALE_SCHEMA)},
    )


def test_outcomes_follow_the_last_recorded_content(spark):
    landing = _landing(spark, [("f", S_HEADER, A), ("f", S_HEADER, A), ("f", S_HEADER, B), ("f", S_HEADER, A), ("g", S_HEADER, A)])
    got = {r["file_id"]: (r["outcome"], r["changed"]) for r in file_outcomes(file_checks(landing)).collect()}
    assert got == {
        1: ("INGESTED", True), 2: ("SKIPPED", False), 3: ("INGESTED", True), 4: ("INGESTED", True), 5: ("INGESTED", True),
    }


def test_fingerprint_changes_with_any_value_order_or_header(spark):
    swapped = ["order_id", "customer_id", "order_date", "product_id", "quantity", "unit_price"]
    landing = _landing(
        spark,
        [("f", S_HEADER, A), ("g", S_HEADER, A), ("h", S_HEADER, REORDERED), ("i", swapped, A),
         ("j", S_HEADER, NULL_TEXT), ("k", S_HEADER, TOKEN_TEXT), ("m", S_HEADER, B)],
    )
    fp = {r["file_id"]: r["fingerprint"] for r in file_checks(landing).collect()}
    assert fp[1] == fp[2]
    assert len({fp[i] for i in (1, 3, 4, 5, 6, 7)}) == 6
    assert all(len(v) == 64 and v == v.lower() for v in fp.values())


def test_failed_file_is_not_recorded_content(spark):
    missing = [c for c in S_HEADER if c != "unit_price"]
    landing = _landing(spark, [("f", S_HEADER, A), ("f", missing, B), ("f", S_HEADER, NULL_KEY), ("f", S_HEADER, A)])
    got = {r["file_id"]: r["outcome"] for r in file_outcomes(file_checks(landing)).collect()}
    assert got == {1: "INGESTED", 2: "FAILED", 3: "FAILED", 4: "SKIPPED"}
    errors = {r["file_id"]: r["errors"] for r in file_checks(landing).collect()}
    assert errors[2] == ["missing_columns=['unit_price']"] and errors[3] == ["null_primary_key"]
