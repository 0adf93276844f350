"""Whole-job result tables: runs of the strict and lenient jobs with real state.

Each function starts from a fresh state folder under the session's shared
scratch root (``spark.checkpoint.dir``), runs the job against the landing zone
at ``landing_root`` and returns what it published, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medallo.operators import marts, quality, scd
from medallo.plans import views
from medallo.plans.lenient import LenientPlan
from medallo.plans.ledger import FIGURE_COLUMNS, FIGURES, SalesLedger
from medallo.plans.repair import ParentRepair
from medallo.plans.strict import StrictPlan, valid_sales
from medallo.plans.strict_job import (
    RunStopped,
    StateLayout,
    StrictJob,
    gold_table,
    new_run_id,
    read_audit,
    read_bronze,
    read_file_log,
    read_manifest,
    restore_gold,
)
from medallo.retail import CUSTOMERS, DATASETS, PRODUCTS, SALES
from medallo.session import cut_lineage, new_run_folder
from medallo.sinks.tables import append, publish, read_or_empty, read_published
from medallo.sinks.upserts import BATCH, current_rows, upsert
from medallo.sources.landing import Landing

FIRST_RUN_TIME = "2026-08-01 00:00:00"
SECOND_RUN_TIME = "2026-08-02 00:00:00"


def _job(spark: SparkSession, root: str, state: str, run_time: str, **options: bool) -> StrictJob:
    return StrictJob(spark, Landing.read(spark, root), state, run_time=run_time, **options)


def strict_run(spark: SparkSession, root: str) -> DataFrame:
    """A first strict run on empty state; returns the published kpis table."""
    state = new_run_folder(spark, "strict")
    _job(spark, root, state, FIRST_RUN_TIME).run()
    return gold_table(spark, state, "kpis")


def strict_rerun_unchanged(spark: SparkSession, root: str) -> DataFrame:
    """Run twice on unchanged landing data; returns the second run's six audit records."""
    state = new_run_folder(spark, "rerun")
    _job(spark, root, state, FIRST_RUN_TIME).run()
    second = _job(spark, root, state, SECOND_RUN_TIME).run()
    return read_audit(spark, state).where(F.col("batch_id") == second).select(
        "dataset", "stage", "status", "input_rows", "output_rows", "rejected_rows"
    )


def strict_restart_after_failure(spark: SparkSession, root: str, stop_after: str = "bronze:products") -> DataFrame:
    """Stop a run after some files are recorded, run again to completion; returns kpis."""
    state = new_run_folder(spark, "restart")
    try:
        _job(spark, root, state, FIRST_RUN_TIME).run(until=stop_after)
    except RunStopped:
        pass
    _job(spark, root, state, SECOND_RUN_TIME).run()
    return gold_table(spark, state, "kpis")


def batch_layer_write(spark: SparkSession, root: str) -> DataFrame:
    """Ingest into bronze, a folder for each batch, then read the recorded bronze sales layer back."""
    state = _stopped_after(spark, root, "bronze", batch_folders=True)
    bronze = read_bronze(spark, state, SALES)
    return bronze.select("file_id", "line_no", *SALES.columns, "_batch_id", "_ingested_at_utc")


def incremental_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest every landed file on empty state; returns the recorded outcome of each."""
    state = _stopped_after(spark, root, "bronze")
    return read_file_log(spark, state).select("file_id", "dataset", "feed", "outcome", "row_count")


def dead_letter_batch(spark: SparkSession, root: str) -> DataFrame:
    """Store files that break their contract whole and audit them; returns what was recorded."""
    state = _stopped_after(spark, root, "dead_letter")
    return read_file_log(spark, state).where("outcome = 'FAILED'").select("file_id", "dataset", "errors", "row_count")


def _stopped_after(spark: SparkSession, root: str, step: str, **options: bool) -> str:
    state = new_run_folder(spark, "ingest")
    try:
        _job(spark, root, state, FIRST_RUN_TIME, **options).run(until=step)
    except RunStopped:
        pass
    return state


def bronze_compaction_stats(spark: SparkSession, root: str) -> DataFrame:
    """Rows, data files and bytes of every bronze batch, one per ingested file, where each has a folder of its own."""
    state = _stopped_after(spark, root, "bronze", batch_folders=True)
    batches = read_manifest(spark, state).select("file_id", "dataset", F.col("batch_id").alias("_batch_id"))
    stored = None
    for d in (CUSTOMERS, PRODUCTS, SALES):
        rows = read_or_empty(spark, StateLayout(state).bronze(d), "file_id bigint, _batch_id string")
        files = rows.groupBy("_batch_id", F.col("_metadata.file_path").alias("path")).agg(
            F.count("*").alias("rows"), F.first("_metadata.file_size").alias("bytes")
        )
        stored = files if stored is None else stored.unionByName(files)
    sizes = stored.groupBy("_batch_id").agg(F.sum("rows").alias("rows"), F.count("*").alias("files"), F.sum("bytes").alias("bytes"))
    return batches.join(sizes, "_batch_id", "left").select(
        "file_id", "dataset", *[F.coalesce(a, F.lit(0)).cast("bigint").alias(b) for a, b in (("rows", "row_count"), ("files", "data_files"), ("bytes", "total_bytes"))]
    )


def full_refresh_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Replace the lenient bronze tables and read the sales back."""
    state = new_run_folder(spark, "refresh")
    plan = LenientPlan(Landing.read(spark, root))
    for d in (CUSTOMERS, PRODUCTS, SALES):
        publish(plan.bronze(d), f"{state}/bronze", d.name)
    sales = read_published(spark, f"{state}/bronze", SALES.name)
    return sales.select("file_id", "line_no", *SALES.columns, "_batch_id", "_ingested_at_utc", "_source_file")


def quarantine_rows(spark: SparkSession, root: str) -> DataFrame:
    """Store every row that strict silver rejects, per dataset, batch and reject kind, and read them back."""
    folder = f"{new_run_folder(spark, 'quarantine')}/rows"
    rejected = StrictPlan(Landing.read(spark, root)).silver.quarantine()
    append(rejected.withColumn("batch_id", F.lit(new_run_id())), folder, ["dataset", "batch_id", "reject_kind"])
    return spark.read.schema(rejected.schema).parquet(folder).select(*rejected.columns)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Publish the lenient quality report and read it back."""
    state = new_run_folder(spark, "quality")
    publish(LenientPlan(Landing.read(spark, root)).deduplicated_once().quality_report, state, "quality_report")
    return read_published(spark, state, "quality_report")


def scd2_merge(spark: SparkSession, root: str) -> DataFrame:
    """Publish the stored customer history, then the next one as a new version; returns the latter."""
    state = new_run_folder(spark, "history")
    publish(views.scd2_normalize(spark, root), state, "dim_customer")
    incoming = StrictPlan(Landing.read(spark, root)).customers_split.valid.select(*CUSTOMERS.columns)
    publish(scd.merge(read_published(spark, state, "dim_customer"), incoming, views.SCD_EFFECTIVE_TIME), state, "dim_customer")
    return read_published(spark, state, "dim_customer")


def silver_cdc_merge(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the ingested sales into a stored table, a batch per landing day; returns the valid current ones."""
    table = f"{new_run_folder(spark, 'upsert')}/sales"
    plan = StrictPlan(Landing.read(spark, root))
    upsert(plan.input_rows(SALES).withColumn(BATCH, F.to_date("landed_at")), table, SALES.key)
    return valid_sales(plan, current_rows(spark, table, SALES.key))


def product_history_build(spark: SparkSession, root: str) -> DataFrame:
    """The product history: every catalogue snapshot merged, in order, into the stored one before it."""
    snapshots, dates = views.dated_snapshots(Landing.read(spark, root), PRODUCTS)
    columns = (*PRODUCTS.columns, "source_file_id")
    state = new_run_folder(spark, "products")
    history = scd.adopt_snapshot(snapshots.select(*columns).where(F.lit(False)), FIRST_RUN_TIME)
    for day, time in dates.select("snapshot_date", F.col("_t").cast("string")).orderBy("snapshot_date").collect():
        incoming = snapshots.where(F.col("snapshot_date") == F.lit(day)).select(*columns)
        publish(scd.merge(history, incoming, time, PRODUCTS.columns[1:], PRODUCTS.key), state, "dim_product")
        history = read_published(spark, state, "dim_product")
    return history


def _landed_by_run(landing: Landing) -> list[tuple[str, Landing]]:
    """Midnight after each customer snapshot and after the last delivery, with what had landed before it."""
    ends = landing.files_of(CUSTOMERS).select("landed_at").unionByName(landing.files.agg(F.max("landed_at").alias("landed_at")))
    days = ends.where("landed_at is not null").select(F.date_add(F.to_date("landed_at"), 1).alias("day")).distinct().orderBy("day")
    times = [f"{day} 00:00:00" for (day,) in days.collect()]
    return [(t, landing.until(F.lit(t).cast("timestamp") - F.expr("interval 1 microsecond"))) for t in times]


def _run_after_each_snapshot(spark: SparkSession, root: str) -> tuple[str, list[str]]:
    """Strict runs on one state at midnight after each customer snapshot and after the last delivery."""
    state = new_run_folder(spark, "runs")
    landed = _landed_by_run(Landing.read(spark, root))
    return state, [StrictJob(spark, part, state, run_time=time).run() for time, part in landed]


def _ledger_after_each_snapshot(spark: SparkSession, root: str, marts: dict[str, tuple[str, str]], **rules: bool) -> SalesLedger:
    """The same runs as far as bronze, a ledger taking over from there; ``marts`` are kept current too."""
    state = new_run_folder(spark, "ledger")
    ledger = SalesLedger(spark, state, f"{state}/ledger", **rules)
    for run_no, (time, part) in enumerate(_landed_by_run(Landing.read(spark, root)), start=1):
        StrictJob(spark, part, state, run_time=time).ingest()
        ledger.apply(run_no)
        for name, key in marts.items():
            ledger.update_mart(run_no, name, *key)
    return ledger


def incremental_silver(spark: SparkSession, root: str) -> DataFrame:
    """Every sale that entered or left silver in successive runs that rework only affected orders."""
    changes = _ledger_after_each_snapshot(spark, root, {}).table("changes")
    return changes.select("run_no", "order_id", "change", *SALES.columns[1:])


def incremental_marts(spark: SparkSession, root: str) -> DataFrame:
    """Days whose revenue or orders changed in successive runs, corrections replacing earlier lines."""
    marts = {"daily_revenue": ("order_date", "date"), "revenue_by_category": ("category", "string"), "totals": ("all_sales", "boolean")}
    ledger = _ledger_after_each_snapshot(spark, root, marts, corrections=True, categories=True)
    return ledger.table("marts/daily_revenue", f"order_date date, {FIGURES}").select("run_no", "order_date", *FIGURE_COLUMNS)


def restore_gold_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Successive strict runs, then the fact of the run before the last, made current again with its whole set."""
    state, run_ids = _run_after_each_snapshot(spark, root)
    restore_gold(spark, state, run_ids[-2:][0])
    return gold_table(spark, state, "fact_sales").drop("_batch_id", "_ingested_at_utc")


def strict_multi_run_history(spark: SparkSession, root: str) -> DataFrame:
    """The customer history that successive strict runs stored."""
    state, _ = _run_after_each_snapshot(spark, root)
    return gold_table(spark, state, "dim_customer")


def quarantine_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """The rows that each of several strict runs rejected, read back from the quarantine."""
    state, run_ids = _run_after_each_snapshot(spark, root)
    number = F.array_position(F.array(*map(F.lit, run_ids)), F.col("run_id")).cast("int").alias("run_no")
    schema = "dataset string, file_id bigint, line_no bigint, reasons array<string>, raw_values map<string,string>, run_id string, reject_kind string"
    out = None
    for d in DATASETS:
        rows = read_or_empty(spark, StateLayout(state).quarantine(d), schema)
        out = rows if out is None else out.unionByName(rows)
    return out.select(number, "dataset", "reject_kind", "file_id", "line_no", "reasons", "raw_values")


def reprocess_missing_parents(spark: SparkSession, root: str) -> DataFrame:
    """A strict run, then the sales gained by restoring missing customers and products from earlier files."""
    state = new_run_folder(spark, "repair")
    _job(spark, root, state, FIRST_RUN_TIME).run()
    repair = ParentRepair(spark, state, run_time=SECOND_RUN_TIME)
    repair.run()
    return repair.recovered_sales().drop("_batch_id", "_ingested_at_utc")


def audit_log(spark: SparkSession, root: str) -> DataFrame:
    """The audit records of a first strict run on empty state."""
    state = new_run_folder(spark, "audit")
    _job(spark, root, state, FIRST_RUN_TIME).run()
    return read_audit(spark, state)


def publish_table(spark: SparkSession, root: str) -> DataFrame:
    """Publish the strict daily revenue twice, computed once, and read the current publication back."""
    state = new_run_folder(spark, "publish")
    daily = cut_lineage(StrictPlan(Landing.read(spark, root)).gold.daily_revenue)
    target = f"{state}/published"
    publish(daily, target, "daily_revenue")
    publish(daily, target, "daily_revenue")
    return read_published(spark, target, "daily_revenue")


def fact_sales_partitioned_write(spark: SparkSession, root: str) -> DataFrame:
    """Publish the strict fact partitioned by order date, then read it back."""
    state = new_run_folder(spark, "partitioned")
    fact = StrictPlan(Landing.read(spark, root)).gold.fact.select(*SALES.columns, "revenue")
    target = f"{state}/by_day"
    publish(fact.repartition("order_date"), target, "fact_sales", partition_by=["order_date"])
    back = read_published(spark, target, "fact_sales")
    return back.select(*SALES.columns, "revenue")


class LenientJob:
    """The lenient full refresh: every output is replaced by a new publication."""

    def __init__(self, spark: SparkSession, landing: Landing, state: str, **plan_args):
        self.spark = spark
        self.state = state
        self.plan = LenientPlan(landing, **plan_args)

    def run(self) -> int:
        """Publish bronze, the quality report, silver and gold; return the failed-check count."""
        p = self.plan.deduplicated_once()
        for d in DATASETS:
            publish(p.bronze(d), f"{self.state}/bronze", d.name)
        publish(p.quality_report, f"{self.state}/quality", "quality_report")
        report = read_published(self.spark, f"{self.state}/quality", "quality_report")
        failed = quality.failed_check_count(report).first()["failed_checks"]
        silver = {}
        for name in ("customers", "products", "sales"):
            publish(getattr(p, name), f"{self.state}/silver", name)
            silver[name] = read_published(self.spark, f"{self.state}/silver", name)
        gold = f"{self.state}/gold"
        publish(silver["customers"], gold, "dim_customer")
        publish(silver["products"], gold, "dim_product")
        publish(marts.fact_sales(silver["sales"], silver["customers"], silver["products"]), gold, "fact_sales")
        fact = read_published(self.spark, gold, "fact_sales")
        publish(marts.daily_revenue(fact), gold, "daily_revenue")
        publish(marts.revenue_by_category(fact), gold, "revenue_by_category")
        publish(marts.lenient_kpis(fact).coalesce(1), gold, "kpis")
        return int(failed)


def lenient_run(spark: SparkSession, root: str) -> DataFrame:
    """A lenient full refresh; returns the published kpis table."""
    state = new_run_folder(spark, "lenient")
    LenientJob(spark, Landing.read(spark, root), state).run()
    return read_published(spark, f"{state}/gold", "kpis")
