"""Tables kept current by upserts: every batch is stored by itself, readers take the last row per key.

Storing a batch costs as much as the batch, however large the table is, and
storing it again replaces it, so a rerun changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from medallo.operators.dedup import keep_last
from medallo.sinks.tables import write_batches

BATCH = "_batch"


def upsert(rows: DataFrame, path: str, key: str) -> None:
    """Store the last delivered row per key of every whole batch in ``rows``; column ``_batch`` names it."""
    write_batches(keep_last(rows, [BATCH, key]).hint("rebalance", BATCH), path, [BATCH])


def current_rows(spark: SparkSession, path: str, key: str) -> DataFrame:
    """One row per key: the last delivered over all batches."""
    return keep_last(spark.read.parquet(path), key).drop(BATCH)
