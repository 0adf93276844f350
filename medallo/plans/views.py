"""Named result tables of the engine, each a function of ``(spark, landing_root)``.

``landing_root`` is a folder holding the landing tables (see
:mod:`medallo.sources.landing`) and, where used, ``customer_versions`` (a
stored type-2 customer dimension exported as text) and ``audit_records``.
Each function returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medallo.functions import parse_date, parse_decimal
from medallo.operators import audit, cleanse, contracts, marts, quality, scd
from medallo.operators.cleanse import REASONS
from medallo.operators.dedup import keep_first, keep_last, later_rows
from medallo.plans.lenient import LenientPlan
from medallo.plans.strict import (
    DEFAULT_RUN_ID,
    DEFAULT_RUN_TIME,
    StrictPlan,
    conflicting_duplicates as _conflicts,
    file_lineage,
    late_arrivals,
    orphan_sales,
    reason_summary,
    sale_columns,
    sales_lost_to_parent_rejects as _lost,
    stamp,
    valid_sales,
)
from medallo.retail import CUSTOMERS, PRODUCTS, SALES, Dataset
from medallo.sources.fingerprint import changed_lines, file_checks, file_outcomes, last_ingested_per_feed
from medallo.sources.landing import Landing
from medallo.session import use_utc

SCD_EFFECTIVE_TIME = DEFAULT_RUN_TIME


def _landing(spark: SparkSession, root: str) -> Landing:
    return Landing.read(spark, root)


def _strict(spark: SparkSession, root: str) -> StrictPlan:
    return StrictPlan(_landing(spark, root))


def _lenient(spark: SparkSession, root: str) -> LenientPlan:
    return LenientPlan(_landing(spark, root))


# Ingestion: contracts, fingerprints, outcomes, lineage.


def contract_missing_columns(spark: SparkSession, root: str) -> DataFrame:
    """Landed files whose header lacks a required column of their dataset."""
    return contracts.missing_column_report(_landing(spark, root).files)


def contract_null_key(spark: SparkSession, root: str) -> DataFrame:
    """Landed files with every required column but some rows with a null key."""
    return contracts.null_key_report(file_checks(_landing(spark, root)))


def dead_letter_batch(spark: SparkSession, root: str) -> DataFrame:
    """Files that fail their dataset contract as a whole, with their errors and row counts."""
    return contracts.dead_letter_files(file_checks(_landing(spark, root)))


def content_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    """A SHA-256 content fingerprint per landed file."""
    return file_checks(_landing(spark, root)).select("file_id", "fingerprint")


def changed_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Whether each file's content differs from the feed's last recorded content."""
    return file_outcomes(file_checks(_landing(spark, root))).select("file_id", "feed", "changed")


def incremental_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The ingest outcome of every landed file, offered in delivery order on empty state."""
    return file_outcomes(file_checks(_landing(spark, root))).select("file_id", "dataset", "feed", "outcome", "row_count")


def snapshot_row_changes(spark: SparkSession, root: str) -> DataFrame:
    """Lines that each new customer snapshot added, dropped or repeats differently."""
    landing = _landing(spark, root)
    return changed_lines(landing, CUSTOMERS, file_outcomes(file_checks(landing, datasets=(CUSTOMERS,))))


def latest_bronze_batch(spark: SparkSession, root: str) -> DataFrame:
    """Per feed, the last ingested file by delivery order (never by modification time)."""
    return last_ingested_per_feed(file_outcomes(file_checks(_landing(spark, root))))


def bronze_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Every sales row stamped with a batch id, one ingest instant and its file's base name."""
    landing = _landing(spark, root)
    rows = landing.raw(SALES).join(landing.files_of(SALES).select("file_id", "file_name"), "file_id")
    return stamp(rows, DEFAULT_RUN_ID, DEFAULT_RUN_TIME, source_file=True)


def full_refresh_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Lenient bronze sales: every sales row, missing spellings as null, stamped."""
    b = _lenient(spark, root).bronze(SALES)
    return b.select("file_id", "line_no", *SALES.columns, "_batch_id", "_ingested_at_utc", "_source_file")


def coerce_dates(spark: SparkSession, root: str) -> DataFrame:
    """Every sales row's order date parsed strictly as yyyy-MM-dd."""
    rows = _landing(spark, root).rows(SALES)
    return rows.select("file_id", "line_no", parse_date("order_date").alias("order_date"))


def coerce_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Every sales row's quantity and price as exact decimals; non-numbers are null."""
    rows = _landing(spark, root).rows(SALES)
    return rows.select(
        "file_id", "line_no", parse_decimal("quantity").alias("quantity"), parse_decimal("unit_price").alias("unit_price")
    )


# Strict silver.


def split_customers(spark: SparkSession, root: str) -> DataFrame:
    return _strict(spark, root).customers_split.valid.select(*CUSTOMERS.columns)


def split_products(spark: SparkSession, root: str) -> DataFrame:
    return _strict(spark, root).products_split.valid.select(*PRODUCTS.columns)


def split_sales(spark: SparkSession, root: str) -> DataFrame:
    return _strict(spark, root).silver.sales.valid.select(*SALES.columns)


def quarantine_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every row strict silver rejects, with its raw text and reasons."""
    return _strict(spark, root).silver.quarantine()


def silver_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return _strict(spark, root).silver.counts()


def kpi_rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    return _strict(spark, root).gold.rejected_rows


def reject_rate_gate(spark: SparkSession, root: str) -> DataFrame:
    return quality.reject_rate_gate(_strict(spark, root).silver.counts())


def quarantine_reason_summary(spark: SparkSession, root: str) -> DataFrame:
    return reason_summary(_strict(spark, root).silver.quarantine())


def dedup_keep_first(spark: SparkSession, root: str) -> DataFrame:
    """First delivered row of every order key in the strict sales input."""
    rows = _strict(spark, root).input_rows(SALES, lineage=False)
    return sale_columns(keep_first(rows, SALES.key))


def duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Second and later rows of every order key in the strict sales input."""
    rows = _strict(spark, root).input_rows(SALES, lineage=False)
    return sale_columns(later_rows(rows, keep_first(rows, SALES.key)))


def valid_complement(spark: SparkSession, root: str) -> DataFrame:
    """Kept sales rows that are not invalid, by row identity."""
    kept = _strict(spark, root).kept_sales()
    return kept.where(F.size(REASONS) == 0).select("file_id", "line_no", "order_id")


def fk_orphans(spark: SparkSession, root: str) -> DataFrame:
    return orphan_sales(_strict(spark, root))


def sales_lost_to_parent_rejects(spark: SparkSession, root: str) -> DataFrame:
    return _lost(_strict(spark, root))


def conflicting_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return _conflicts(_strict(spark, root).input_rows(SALES, lineage=False))


def late_arriving_sales(spark: SparkSession, root: str) -> DataFrame:
    return late_arrivals(_strict(spark, root))


# Strict gold.


def project_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """The strict product dimension: valid products with their bronze lineage."""
    return _strict(spark, root).gold.products


def line_revenue(spark: SparkSession, root: str) -> DataFrame:
    sales = _strict(spark, root).silver.sales.valid
    return marts.line_revenue(sales).select("order_id", "quantity", "unit_price", "revenue")


def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    return _strict(spark, root).gold.fact


def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    return _strict(spark, root).gold.daily_revenue


def revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    return _strict(spark, root).gold.revenue_by_category


def kpi_total_revenue(spark: SparkSession, root: str) -> DataFrame:
    return marts.total_revenue(_strict(spark, root).gold.fact)


def kpi_total_orders(spark: SparkSession, root: str) -> DataFrame:
    return marts.total_orders(_strict(spark, root).gold.fact)


def kpi_table(spark: SparkSession, root: str) -> DataFrame:
    return _strict(spark, root).gold.kpis


def revenue_rollup_state_customer(spark: SparkSession, root: str) -> DataFrame:
    return marts.revenue_rollup_state_customer(_strict(spark, root).gold.fact, one_row_per_order=True)


def replay_batch(spark: SparkSession, root: str, cutoff: str | None = None) -> DataFrame:
    """Strict KPIs as of ``cutoff``: only files landed by then count, as in a rollback.

    Without a cutoff the replay stops at the arrival of the latest customer
    snapshot, so later sales files are left out.
    """
    landing = _landing(spark, root)
    if cutoff is None:
        last = landing.files_of(CUSTOMERS).agg(F.max("landed_at").alias("c"))
        landing = _until_frame(landing, last)
    else:
        landing = landing.until(cutoff)
    return StrictPlan(landing).gold.kpis


def _until_frame(landing: Landing, cutoff: DataFrame) -> Landing:
    """Restrict a landing zone by a one-row cutoff frame (column ``c``), without collecting it."""
    files = landing.files.join(cutoff, F.col("landed_at") <= F.col("c"), "left_semi")
    kept = files.select("file_id")
    feeds = {name: feed.join(kept, "file_id", "left_semi") for name, feed in landing.feeds.items()}
    return Landing(files, feeds)


def silver_cdc_merge(spark: SparkSession, root: str) -> DataFrame:
    """Silver sales where the last ingested row of each order wins, then strict validity applies."""
    plan = _strict(spark, root)
    return valid_sales(plan, keep_last(plan.input_rows(SALES), SALES.key))


def file_lineage_report(spark: SparkSession, root: str) -> DataFrame:
    """What became of every landed file's rows, and the revenue they brought."""
    return file_lineage(_strict(spark, root))


# Type-2 customer dimension.


def _stored_versions(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return scd.normalize(spark.read.parquet(f"{root}/customer_versions.parquet"))


def scd2_normalize(spark: SparkSession, root: str) -> DataFrame:
    return _stored_versions(spark, root)


def scd2_initial_load(spark: SparkSession, root: str) -> DataFrame:
    incoming = _strict(spark, root).customers_split.valid
    return scd.initial_load(incoming, SCD_EFFECTIVE_TIME)


def scd2_adopt_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return scd.adopt_snapshot(_lenient(spark, root).customers, SCD_EFFECTIVE_TIME)


def scd2_classify_changes(spark: SparkSession, root: str) -> DataFrame:
    incoming = _strict(spark, root).customers_split.valid
    return scd.classify_changes(_stored_versions(spark, root), incoming)


def scd2_merge(spark: SparkSession, root: str) -> DataFrame:
    incoming = _strict(spark, root).customers_split.valid.select(*CUSTOMERS.columns)
    return scd.merge(_stored_versions(spark, root), incoming, SCD_EFFECTIVE_TIME)


def scd2_current_view(spark: SparkSession, root: str) -> DataFrame:
    return scd.current_view(scd2_merge(spark, root))


def union_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Stored versions stacked with silver customers by column name; gaps are null."""
    incoming = _strict(spark, root).customers_split.valid.select(*CUSTOMERS.columns)
    return _stored_versions(spark, root).unionByName(incoming, allowMissingColumns=True)


def dimension_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    return scd.integrity_problems(_stored_versions(spark, root))


def dated_snapshots(landing: Landing, dataset: Dataset) -> tuple[DataFrame, DataFrame]:
    """Dated snapshots of a dataset for history building, and the snapshot dates with their times.

    A snapshot date is a UTC date on which files of the dataset landed; its
    effective time ``_t`` is the earliest arrival that day. Its incoming rows are the
    strict rules (first row per key, required values) applied to that day's files
    that pass their contract; ``source_file_id`` is the file of the row.
    """
    files = landing.files_of(dataset).withColumn("snapshot_date", F.to_date("landed_at"))
    dates = files.groupBy("snapshot_date").agg(F.min("landed_at").alias("_t"))
    passing = file_checks(landing, datasets=(dataset,)).where("passes").select("file_id")
    day_files = files.join(passing, "file_id", "left_semi").select("file_id", "landed_at", "snapshot_date")
    rows = landing.rows(dataset, day_files, extra=("snapshot_date",))
    kept = keep_first(rows, ["snapshot_date", dataset.key])
    valid = kept.where(F.size(cleanse.reasons(cleanse.strict_rules(dataset))) == 0)
    typed = [cleanse.typed(c) for c in dataset.columns]
    return valid.select("snapshot_date", *typed, F.col("file_id").alias("source_file_id")).join(dates, "snapshot_date"), dates


def scd2_history_build(spark: SparkSession, root: str) -> DataFrame:
    snapshots, _ = dated_snapshots(_landing(spark, root), CUSTOMERS)
    return scd.history_from_snapshots(snapshots)


def scd2_change_summary(spark: SparkSession, root: str) -> DataFrame:
    snapshots, dates = dated_snapshots(_landing(spark, root), CUSTOMERS)
    return scd.change_summary(scd.snapshot_labels(snapshots), dates)


def fact_sales_as_of_version(spark: SparkSession, root: str) -> DataFrame:
    landing = _landing(spark, root)
    snapshots, _ = dated_snapshots(landing, CUSTOMERS)
    versions = scd.history_from_snapshots(snapshots)
    sales = StrictPlan(landing).silver.sales.valid
    return scd.as_of_versions(sales, versions)


# Lenient job.


def dedup_keep_last(spark: SparkSession, root: str) -> DataFrame:
    """Last delivered row of every order key over all sales files."""
    rows = _lenient(spark, root).rows(SALES)
    return sale_columns(keep_last(rows, SALES.key))


def drop_incomplete_rows(spark: SparkSession, root: str) -> DataFrame:
    return _lenient(spark, root).customers


def filter_sales_lenient(spark: SparkSession, root: str) -> DataFrame:
    return _lenient(spark, root).sales


def fk_semi_join(spark: SparkSession, root: str) -> DataFrame:
    """Keep-last sales whose customer and product are both valid lenient parents."""
    plan = _lenient(spark, root)
    child = keep_last(plan.rows(SALES), SALES.key)
    return cleanse.fk_semi_join(child, plan.customers, plan.products).select("file_id", "line_no", "order_id")


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    plan = _lenient(spark, root)
    return quality.check_not_null(plan.customers_dedup, "customers", ("customer_id", "customer_name", "email"))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Uniqueness of order ids over all raw sales rows, before deduplication."""
    rows = _lenient(spark, root).rows(SALES)
    return quality.check_unique(rows, "sales", ("order_id",))


def check_positive(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_positive(_lenient(spark, root).sales_dedup, "sales", "quantity")


def check_referential(spark: SparkSession, root: str) -> DataFrame:
    plan = _lenient(spark, root)
    return quality.check_referential(plan.sales_dedup, plan.customers_dedup, "sales", "customer_id", "customer_id")


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    return _lenient(spark, root).deduplicated_once().quality_report


def failed_check_count(spark: SparkSession, root: str) -> DataFrame:
    return quality.failed_check_count(quality_report(spark, root))


def null_rate_gate(spark: SparkSession, root: str) -> DataFrame:
    return _lenient(spark, root).null_rates()


def kpi_average_order_value(spark: SparkSession, root: str) -> DataFrame:
    return marts.average_order_value(_lenient(spark, root).fact)


def rule_set_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset, keys kept by both rule sets, by strict only and by lenient only."""
    landing = _landing(spark, root)
    strict, lenient = StrictPlan(landing), LenientPlan(landing)
    pairs = (
        (CUSTOMERS, strict.silver.customers.valid, lenient.customers),
        (PRODUCTS, strict.silver.products.valid, lenient.products),
        (SALES, strict.silver.sales.valid, lenient.sales),
    )
    out = None
    for d, strict_df, lenient_df in pairs:
        sk = strict_df.select(F.col(d.key).alias("_k")).where(F.col("_k").isNotNull()).distinct().withColumn("_s", F.lit(True))
        lk = lenient_df.select(F.col(d.key).alias("_k")).where(F.col("_k").isNotNull()).distinct().withColumn("_l", F.lit(True))
        both = sk.join(lk, "_k", "full_outer").agg(
            F.count_if(F.col("_s") & F.col("_l")).alias("both"),
            F.count_if(F.col("_s") & F.col("_l").isNull()).alias("strict_only"),
            F.count_if(F.col("_s").isNull() & F.col("_l")).alias("lenient_only"),
        )
        part = both.select(F.lit(d.name).alias("dataset"), "both", "strict_only", "lenient_only")
        out = part if out is None else out.unionByName(part)
    return out


# Audit log analytics.


def _audit(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(f"{root}/audit_records.parquet")


def stage_metrics(spark: SparkSession, root: str) -> DataFrame:
    return audit.stage_metrics(_audit(spark, root))


def audit_run_summary(spark: SparkSession, root: str) -> DataFrame:
    return audit.run_summary(_audit(spark, root))


def audit_reconciliation_check(spark: SparkSession, root: str) -> DataFrame:
    return audit.reconciliation_breaks(_audit(spark, root))
