"""The audit log: records per dataset and stage, and the analytics read from it.

An audit record is ``(pipeline_name, batch_id, dataset, stage, status,
input_rows, output_rows, rejected_rows, started_at, completed_at, details)``
with ``details`` a text map. The log is append-only; exact repeated records
(an append retried after a failure) count once in every summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medallo.retail import DATASETS, DURATION_BUCKETS

AUDIT_SCHEMA = (
    "pipeline_name string, batch_id string, dataset string, stage string, status string, "
    "input_rows bigint, output_rows bigint, rejected_rows bigint, started_at timestamp, "
    "completed_at timestamp, details map<string,string>"
)
AUDIT_COLUMNS = tuple(part.strip().split(" ")[0] for part in AUDIT_SCHEMA.split(", "))


def _duration_micros() -> F.Column:
    return F.unix_micros("completed_at") - F.unix_micros("started_at")


def stage_metrics(audit: DataFrame, bounds=DURATION_BUCKETS) -> DataFrame:
    """Per (dataset, stage): records, rows processed and rejected, cumulative duration buckets.

    The i-th bucket counts records lasting at most the i-th bound (seconds);
    records without an end time count in the totals but in no bucket.
    """
    micros = _duration_micros()
    buckets = []
    for b in bounds:
        cond = micros.isNotNull() if b == float("inf") else micros <= F.lit(int(round(b * 1_000_000)))
        buckets.append(F.count_if(cond).cast("bigint"))
    return (
        audit.distinct()
        .groupBy("dataset", "stage")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.sum("output_rows").cast("bigint").alias("rows_processed"),
            F.sum("rejected_rows").cast("bigint").alias("rows_rejected"),
            F.array(*buckets).alias("duration_buckets"),
        )
    )


def run_summary(audit: DataFrame) -> DataFrame:
    """Per run (batch_id): when it ran, how many records, skipped datasets, failed, complete."""
    silver_done = F.lit(True)
    for d in DATASETS:
        silver_done = silver_done & F.bool_or((F.col("stage") == "silver") & (F.col("dataset") == d.name))
    return (
        audit.distinct()
        .groupBy("batch_id")
        .agg(
            F.min("pipeline_name").alias("pipeline_name"),
            F.min("started_at").alias("started_at"),
            F.max("completed_at").alias("completed_at"),
            F.count(F.lit(1)).alias("records"),
            F.count_if((F.col("stage") == "bronze") & (F.col("status") == "SKIPPED")).alias("skipped_datasets"),
            F.bool_or(F.col("status") == "FAILED").alias("failed"),
            silver_done.alias("complete"),
        )
    )


def reconciliation_breaks(audit: DataFrame) -> DataFrame:
    """Records whose input differs from output plus rejected rows, with the difference."""
    diff = F.col("input_rows") - F.col("output_rows") - F.col("rejected_rows")
    return (
        audit.distinct()
        .where(diff != 0)
        .select(
            "batch_id", "dataset", "stage", "status", "input_rows", "output_rows", "rejected_rows",
            diff.alias("difference"),
        )
    )
