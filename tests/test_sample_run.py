"""The twenty-row sample through both rule sets and the stateful strict job."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from medallo.operators import cleanse, marts
from medallo.plans import runs, views
from medallo.plans.strict import StrictPlan
from medallo.plans.strict_job import StrictJob, gold_table, read_audit
from medallo.retail import SALES
from medallo.session import cut_lineage
from medallo.sources.landing import Landing
from tests.sample_landing import write_landing


def _kv(df):
    return {r["metric"]: r["value"] for r in df.collect()}


def test_strict_silver_counts(spark, scratch):
    root = write_landing(spark, scratch)
    counts = {r["dataset"]: tuple(r)[1:] for r in views.silver_reconciliation(spark, root).collect()}
    assert counts["customers"] == (6, 3, 2, 1, 3)
    assert counts["products"] == (5, 3, 1, 1, 2)
    assert counts["sales"] == (9, 4, 4, 1, 5)


def test_strict_gold(spark, scratch):
    root = write_landing(spark, scratch)
    assert sorted(r["order_id"] for r in views.fact_sales(spark, root).collect()) == ["R13", "R7", "R8", "R9"]
    daily = [(str(r[0]), r[1]) for r in views.daily_revenue(spark, root).collect()]
    assert daily == [("2026-02-20", Decimal("28.40")), ("2026-02-21", Decimal("30.50")), ("2026-02-23", Decimal("22.00"))]
    cats = {r[0]: r[1] for r in views.revenue_by_category(spark, root).collect()}
    assert cats == {"Drinks": Decimal("16.00"), "Food": Decimal("30.50"), "Kitchen": Decimal("34.40")}
    assert _kv(views.kpi_table(spark, root)) == {"total_revenue": 80.9, "total_orders": 4.0, "rejected_rows": 10.0}


def test_lenient_kpis_and_report(spark, scratch):
    root = write_landing(spark, scratch)
    assert views.kpi_average_order_value(spark, root).first()[0] == 15.44
    report = {(r["dataset"], r["check_name"], r["details"]): (r["passed"], r["failed_rows"]) for r in views.quality_report(spark, root).collect()}
    assert len(report) == 9
    failed = {k: v for k, v in report.items() if not v[0]}
    assert failed == {
        ("customers", "not_null", "columns=['customer_id', 'customer_name', 'email']"): (False, 1),
        ("products", "not_null", "columns=['product_id', 'product_name', 'unit_price']"): (False, 1),
        ("sales", "positive", "column=quantity"): (False, 1),
        ("sales", "referential_integrity", "customer_id->customer_id"): (False, 1),
    }
    assert views.failed_check_count(spark, root).first()[0] == 4


def test_strict_job_rerun_and_restart(spark, scratch):
    root = write_landing(spark, f"{scratch}/landing")
    landing = Landing.read(spark, root)
    state = f"{scratch}/state"
    first = StrictJob(spark, landing, state, run_time="2026-08-01 00:00:00").run()
    kpis = _kv(gold_table(spark, state, "kpis"))
    assert kpis == {"total_revenue": 80.9, "total_orders": 4.0, "rejected_rows": 10.0}
    second = StrictJob(spark, landing, state, run_time="2026-08-02 00:00:00").run()
    audit = read_audit(spark, state)
    rerun = {(r["dataset"], r["stage"]): r["status"] for r in audit.where(F.col("batch_id") == second).collect()}
    assert set(rerun.values()) == {"SKIPPED", "SUCCESS"} and len(rerun) == 6
    assert all(rerun[(d, "bronze")] == "SKIPPED" for d in ("customers", "products", "sales"))
    assert _kv(gold_table(spark, state, "kpis")) == kpis
    assert gold_table(spark, state, "dim_customer").count() == 3
    assert audit.where(F.col("batch_id") == first).count() == 6


def test_restart_after_stop_matches_uninterrupted_run(spark, scratch):
    root = write_landing(spark, f"{scratch}/landing")
    assert _kv(runs.strict_restart_after_failure(spark, root)) == _kv(runs.strict_run(spark, root))


def test_stored_results_equal_the_plans(spark, scratch):
    root = write_landing(spark, scratch)
    for name in ("incremental_ingest", "full_refresh_ingest", "quality_report", "dead_letter_batch"):
        stored, planned = getattr(runs, name)(spark, root), getattr(views, name)(spark, root)
        assert stored.columns == planned.columns
        assert sorted(map(str, stored.collect())) == sorted(map(str, planned.collect())), name
    rejected = runs.quarantine_rows(spark, root).collect()
    assert sum(r["reject_kind"] == "duplicate" for r in rejected) == 3 and len(rejected) == 10


def test_bronze_compaction_stats_match_the_ingest(spark, scratch):
    root = write_landing(spark, scratch)
    stats = {r["file_id"]: r for r in runs.bronze_compaction_stats(spark, root).collect()}
    assert {i: r["row_count"] for i, r in stats.items()} == {1: 6, 2: 5, 3: 9}
    assert all(r["data_files"] >= 1 and r["total_bytes"] > 0 for r in stats.values())


def test_duplicates_are_marked_where_first_rows_are_found(spark, tmp_path):
    plan = StrictPlan(Landing.read(spark, write_landing(spark, str(tmp_path / "landing"))))
    rows, parents = plan.input_rows(SALES), (plan.customers_split, plan.products_split)
    marked, searched = cleanse.split_sales(rows, *parents, one_pass=True), cleanse.split_sales(rows, *parents)
    stored = cleanse.parted(SALES, rows, cut_lineage(marked.marked))
    assert "Join" not in stored.duplicates._jdf.queryExecution().optimizedPlan().toString()
    for split in (marked, stored):
        assert sorted(cleanse.quarantine_rows(split).collect(), key=str) == sorted(cleanse.quarantine_rows(searched).collect(), key=str)
        assert sorted(split.valid.collect()) == sorted(searched.valid.collect())


def test_orders_are_counted_without_a_shuffle_of_their_ids(spark):
    """Three orders made up for the test."""
    fact = spark.createDataFrame([("R1", 2), ("R2", 3), ("R3", 5)], "order_id string, revenue int").withColumn("revenue", F.col("revenue").cast("decimal(37,8)"))
    rejected = spark.createDataFrame([(4,)], "rejected_rows bigint")
    quick = marts.strict_kpis(fact, rejected, one_row_per_order=True)
    assert "distinct" not in quick._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(quick.collect()) == sorted(marts.strict_kpis(fact, rejected).collect()) == [("rejected_rows", 4.0), ("total_orders", 3.0), ("total_revenue", 10.0)]
