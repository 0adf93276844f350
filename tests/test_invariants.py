"""Laws that hold on any landing zone, checked on the smallest shared tables."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from medallo.plans import views
from medallo.plans.strict import StrictPlan
from medallo.sources.landing import Landing


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


def test_silver_counts_reconcile_with_quarantine(spark, root):
    counts = {r["dataset"]: r for r in views.silver_reconciliation(spark, root).collect()}
    q = Counter((r["dataset"], r["reject_kind"]) for r in views.quarantine_rows(spark, root).select("dataset", "reject_kind").collect())
    for name, r in counts.items():
        assert r["input_rows"] == r["output_rows"] + r["rejected_rows"]
        assert r["rejected_rows"] == r["invalid_rows"] + r["duplicate_rows"]
        assert q[(name, "invalid")] == r["invalid_rows"]
        assert q[(name, "duplicate")] == r["duplicate_rows"]


def test_kept_sales_split_into_valid_and_invalid(spark, root):
    kept = {(r["file_id"], r["line_no"]) for r in views.dedup_keep_first(spark, root).collect()}
    valid = {(r["file_id"], r["line_no"]) for r in views.valid_complement(spark, root).collect()}
    invalid = {
        (r["file_id"], r["line_no"])
        for r in views.quarantine_rows(spark, root).where((F.col("dataset") == "sales") & (F.col("reject_kind") == "invalid")).collect()
    }
    assert valid.isdisjoint(invalid) and valid | invalid == kept
    split = {r["order_id"] for r in views.split_sales(spark, root).collect()}
    assert split == {r["order_id"] for r in views.valid_complement(spark, root).collect()}


def test_history_has_one_open_version_per_key_and_no_overlap(spark, root):
    versions = {}
    for r in views.scd2_history_build(spark, root).collect():
        versions.setdefault(r["customer_id"], []).append((r["effective_from"], r["effective_to"], r["is_current"]))
    for key, vs in versions.items():
        vs.sort()
        assert sum(1 for v in vs if v[2]) == 1, key
        assert vs[-1][1] is None and vs[-1][2]
        for earlier, later in zip(vs, vs[1:]):
            assert earlier[1] == later[0]


def test_results_do_not_depend_on_partitioning(spark, root):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    outputs = []
    try:
        for parts in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            outputs.append(
                (
                    Counter(map(tuple, views.split_sales(spark, root).collect())),
                    Counter(map(tuple, views.dedup_keep_last(spark, root).collect())),
                    Counter(map(tuple, views.kpi_table(spark, root).collect())),
                )
            )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert outputs[0] == outputs[1]


def test_sales_of_one_customer_are_not_sorted_in_one_task(spark, root):
    plan = StrictPlan(Landing.read(spark, root))
    for sales in (plan.silver.quarantine(), plan.silver.sales.kept):
        joins = sales._jdf.queryExecution().sparkPlan().toString()
        assert joins.count("ShuffledHashJoin") == 2
