"""Two strict runs on one growing state; the later customer snapshot is made up for the test."""

from __future__ import annotations

from datetime import timedelta

from medallo.plans import runs
from tests.sample_landing import C_HEADER, CUSTOMERS, T0, numbered, write_landing


def test_history_and_quarantine_of_two_runs(spark, scratch, monkeypatch):
    later = T0 + timedelta(days=7)
    moved = [(*c[:3], "TX", c[4]) if c[0] == "K-bo" else c for c in CUSTOMERS]
    moved[2] = (*moved[2][:4], "2025-02-28")  # a real date now, so the order waiting for this customer is valid
    files = [(6, "customers", "crm-a", "landing/customers/crm-a/2.csv", C_HEADER, later, later)]
    root = write_landing(spark, scratch, extra_files=files, extra_customers=numbered(6, moved))
    done = runs._run_after_each_snapshot(spark, root)
    monkeypatch.setattr(runs, "_run_after_each_snapshot", lambda *_: done)
    history = runs.strict_multi_run_history(spark, root).collect()
    assert sorted((r["customer_id"], r["state"], r["is_current"]) for r in history) == [
        ("K-ada", "NM", True), ("K-bo", "TX", True), ("K-bo", "VT", False), ("K-cleo", "ME", True), ("K-dov", "UT", True),
    ]
    rejected = {(r["run_no"], r["dataset"], r["line_no"]) for r in runs.quarantine_by_batch(spark, root).collect()}
    assert sum(r[0] == 1 for r in rejected) == 10 and sum(r[0] == 2 for r in rejected) == 8
