"""A strict run that stops after any write of its ingest leaves nothing doubled or missing."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from medallo.plans import strict_job
from medallo.plans.strict_job import RunStopped, StateLayout, StrictJob, read_audit, read_file_log, read_manifest
from medallo.retail import DATASETS, SALES
from medallo.sources.landing import Landing
from tests.sample_landing import S_HEADER, SALES as ORDERS, T0, numbered, write_landing


class Stopped(Exception):
    pass


def _ingest(spark, landing, state):
    try:
        StrictJob(spark, landing, state).run(until="bronze")
    except RunStopped:
        pass


def _stop_after(monkeypatch, writes: int):
    """The job fails right after its nth write; the next write would be the one it stops before."""
    done = []
    for name in ("append", "write_batches"):
        def write(*args, _write=getattr(strict_job, name), **kwargs):
            _write(*args, **kwargs)
            done.append(args[1])
            if len(done) == writes:
                raise Stopped
        monkeypatch.setattr(strict_job, name, write)


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    """The sample with a sales file without prices and one delivered again unchanged."""
    files = [
        (4, "sales", "pos-b", "landing/sales/pos-b/1.csv", S_HEADER[:-1], T0, T0),
        (5, "sales", "pos-a", "landing/sales/pos-a/1_again.csv", S_HEADER, T0.replace(hour=9), T0),
    ]
    more = numbered(4, [(*o[:-1], None) for o in ORDERS[:2]]) + numbered(5, ORDERS)
    return Landing.read(spark, write_landing(spark, str(tmp_path_factory.mktemp("landing")), extra_files=files, extra_sales=more))


@pytest.mark.parametrize("writes", range(1, 12))
def test_next_run_repairs_a_stopped_one(spark, scratch, landing, monkeypatch, writes):
    with monkeypatch.context() as patch:
        _stop_after(patch, writes)
        with pytest.raises(Stopped):
            _ingest(spark, landing, scratch)
    _ingest(spark, landing, scratch)
    layout = StateLayout(scratch)
    stored = {d.name: spark.read.parquet(layout.bronze(d)).count() for d in DATASETS}
    assert stored == {"customers": 6, "products": 5, "sales": 9}
    assert spark.read.parquet(layout.dead_letter(SALES)).count() == 2
    assert sorted(r[0] for r in read_manifest(spark, scratch).select("file_id").collect()) == [1, 2, 3]
    outcomes = sorted((r["file_id"], r["outcome"]) for r in read_file_log(spark, scratch).collect())
    assert outcomes == [(1, "INGESTED"), (2, "INGESTED"), (3, "INGESTED"), (4, "FAILED"), (5, "SKIPPED")]
    audit = Counter((r["dataset"], r["status"], r["input_rows"]) for r in read_audit(spark, scratch).where("status <> 'SKIPPED'").collect())
    assert audit == {("customers", "SUCCESS", 6): 1, ("products", "SUCCESS", 5): 1, ("sales", "SUCCESS", 9): 1, ("sales", "FAILED", 2): 1}


@pytest.mark.parametrize("folders", [False, True])
def test_data_files_grow_with_rows_not_with_landed_files(spark, scratch, folders):
    """Forty deliveries of one line each, made up for the test."""
    header, orders = S_HEADER, [(f"R{i}", "2026-02-20", "K-ada", "tea-01", "1", "4.25") for i in range(100, 140)]
    files = [(i, "sales", f"pos-{i}", f"landing/sales/{i}.csv", header, T0, T0) for i in range(100, 140)]
    root = write_landing(spark, f"{scratch}/landing", extra_files=files, extra_sales=[r for i, o in enumerate(orders, 100) for r in numbered(i, [o])])
    state = f"{scratch}/state"
    with pytest.raises(RunStopped):
        StrictJob(spark, Landing.read(spark, root), state, batch_folders=folders).run(until="bronze")
    stored = [f for _, _, names in os.walk(StateLayout(state).bronze(SALES)) for f in names if f.startswith("part-")]
    assert len(stored) == 41 if folders else len(stored) <= 4
    rows = strict_job.read_bronze(spark, state, SALES)
    assert rows.count() == 49 and rows.select("_batch_id").distinct().count() == 41
    assert "Join" not in rows._jdf.queryExecution().optimizedPlan().toString()  # reading all batches looks none of them up


def test_dead_letters_of_a_run_share_data_files(spark, scratch):
    """Forty sales files without prices, made up for the test."""
    files = [(i, "sales", f"pos-{i}", f"landing/sales/{i}.csv", S_HEADER[:-1], T0, T0) for i in range(100, 140)]
    lines = [r for i in range(100, 140) for r in numbered(i, [(*ORDERS[0][:-1], None)])]
    root, state = write_landing(spark, f"{scratch}/landing", extra_files=files, extra_sales=lines), f"{scratch}/state"
    _ingest(spark, Landing.read(spark, root), state)
    folder = StateLayout(state).dead_letter(SALES)
    stored = [f for _, _, names in os.walk(folder) for f in names if f.startswith("part-")]
    assert len(stored) <= 8
    assert sorted(r[0] for r in spark.read.parquet(folder).select("file_id").collect()) == list(range(100, 140))
