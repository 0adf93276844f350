"""What follows a first strict run: repairs, replays, restored gold tables, incremental silver. All rows are made up for the tests."""

from __future__ import annotations

import csv
import os
from dataclasses import replace
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from medallo.plans import runs, views
from medallo.plans.ledger import SalesLedger
from medallo.plans.strict_job import StrictJob
from medallo.retail import SALES
from medallo.sources.landing import Landing
from medallo.sources.versions import ContractVersion, versions_in_force, with_own_names
from tests.sample_landing import C_HEADER, CUSTOMERS, S_HEADER, T0, numbered, write_landing

WEEK = timedelta(days=7)


def _ids(df):
    return sorted(r["order_id"] for r in df.select("order_id").collect())


def _sales_file(number: int, at, feed: str = "pos-a"):
    return (number, "sales", feed, f"landing/sales/{feed}/{number}.csv", S_HEADER, at, at)


def test_ledger_equals_full_rebuilds(spark, scratch):
    later = [(*c[:4], "2025-02-28") if c[0] == "K-cleo" else c for c in CUSTOMERS if c[0] != "K-bo"]
    sales = [("R9", "2026-02-27", "K-dov", "jam-04", "2", "6.10"), ("R30", "2026-02-27", "K-bo", "tea-01", "1", "4.00")]
    files = [(6, "customers", "crm-a", "landing/customers/crm-a/6.csv", C_HEADER, T0 + WEEK, T0), _sales_file(7, T0 + WEEK)]
    root = write_landing(spark, f"{scratch}/landing", extra_files=files, extra_customers=numbered(6, later), extra_sales=numbered(7, sales))
    landing, state = Landing.read(spark, root), f"{scratch}/state"
    first, last = SalesLedger(spark, state, f"{scratch}/first"), SalesLedger(spark, state, f"{scratch}/last", corrections=True, categories=True)
    for run_no, part in enumerate((landing.until("2026-03-03"), landing, landing), start=1):
        StrictJob(spark, part, state).ingest()
        for _ in range(2 if run_no == 2 else 1):  # repeating a run changes nothing
            first.apply(run_no), last.apply(run_no)
            days = last.update_mart(run_no, "days", "order_date", "date")
            total = last.update_mart(run_no, "total", "all_sales", "boolean").collect()
        if run_no == 2:
            assert {(str(r["order_date"]), r["revenue_before"], r["revenue_after"], r["orders_after"]) for r in days.collect()} == {
                ("2026-02-20", Decimal("28.4"), Decimal("16"), 1),  # R8 went with its customer
                ("2026-02-21", Decimal("18.3"), Decimal("0"), 0),  # R9 was corrected to another day
                ("2026-02-22", Decimal("0"), Decimal("8.5"), 1), ("2026-02-27", Decimal("0"), Decimal("12.2"), 1),
            }
            assert total[0]["revenue_after"] == Decimal("58.7")
    changes = {(r["run_no"], r["change"], r["order_id"]) for r in first.table("changes").collect()}
    assert changes == {(1, "added", i) for i in ("R7", "R8", "R9", "R13")} | {(2, "removed", "R8"), (2, "added", "R10")}
    assert _ids(first.sales()) == _ids(views.split_sales(spark, root)) and _ids(last.sales()) == _ids(views.silver_cdc_merge(spark, root))
    assert total == []


def test_contract_versions(spark, scratch):
    files = [_sales_file(n, T0 + k * WEEK) for n, k in ((7, 1), (8, 2))]
    root = write_landing(spark, scratch, extra_files=files, extra_sales=numbered(7, [("R40", "2026-02-27", "K-ada", "tea-01", "1", "4")]))
    landing = Landing.read(spark, root)
    # File 8 follows the new version, file 7 should but does not.
    new = spark.createDataFrame([(8, 2, "R41", "2026-02-27", None, "tea-01", "2", "4", "K-ada")], landing.raw(SALES).withColumn("buyer", F.lit("")).schema)
    header = F.when(F.col("file_id") == 8, F.array(*[F.lit("buyer" if c == "customer_id" else c) for c in S_HEADER])).otherwise(F.col("header"))
    feed = landing.raw(SALES).withColumn("buyer", F.lit(None).cast("string")).unionByName(new)
    landing = replace(landing, files=landing.files.withColumn("header", header), feeds=landing.feeds | {SALES.name: feed})
    starts = spark.createDataFrame([("pos-a", T0 + WEEK, 2), ("pos-a", T0 + 9 * WEEK, 3)], "feed string, starts_at timestamp, version int")
    in_force = versions_in_force(landing.files_of(SALES), starts)
    assert {tuple(r) for r in in_force.collect()} == {(3, 1), (7, 2), (8, 2)}
    mapped = with_own_names(landing, SALES, [ContractVersion(1), ContractVersion(2, {"customer_id": "buyer"})], in_force)
    plan = runs.StrictPlan(mapped)
    assert {r["file_id"]: r["outcome"] for r in plan.outcomes(SALES).collect()} == {3: "INGESTED", 7: "FAILED", 8: "INGESTED"}
    assert _ids(plan.silver.sales.valid) == ["R13", "R41", "R7", "R8", "R9"]


def test_changed_lines_of_snapshots(spark, scratch):
    moved = [(*c[:3], "TX", c[4]) if c[0] == "K-bo" else c for c in CUSTOMERS[1:]] + [CUSTOMERS[5]]
    files = [(6, "customers", "crm-a", "landing/customers/crm-a/6.csv", C_HEADER, T0 + WEEK, T0)]
    root = write_landing(spark, scratch, extra_files=files, extra_customers=numbered(6, moved[::-1]))
    changed = {(r["customer_id"], r["state"], r["copies_before"], r["copies_after"]) for r in views.snapshot_row_changes(spark, root).collect()}
    assert changed == {("K-ada", "NM", 1, 0), ("K-bo", "VT", 1, 0), ("K-bo", "TX", 0, 1), ("K-eve", "OR", 1, 2)}
