"""Data-quality checks. Each reports one row and never filters data.

A result row is ``(dataset, check_name, passed, failed_rows, details)`` with
``passed = failed_rows == 0``. Row-local checks of one table share a single
aggregate pass; uniqueness and referential checks need their own shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medallo.retail import NULL_RATE_CEILING_PCT, REJECT_RATE_CEILING_PCT

REPORT_COLUMNS = ("dataset", "check_name", "passed", "failed_rows", "details")


def _names(columns: Sequence[str]) -> str:
    return "[" + ", ".join(f"'{c}'" for c in columns) + "]"


def _result(dataset: str, check: str, failed: Column, details: str) -> list[Column]:
    failed = F.coalesce(failed, F.lit(0)).cast("bigint")
    return [
        F.lit(dataset).alias("dataset"),
        F.lit(check).alias("check_name"),
        (failed == 0).alias("passed"),
        failed.alias("failed_rows"),
        F.lit(details).alias("details"),
    ]


def not_null_condition(columns: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def check_not_null(df: DataFrame, dataset: str, columns: Sequence[str]) -> DataFrame:
    """Rows with a null in any listed column (a row counts once)."""
    failed = F.count_if(not_null_condition(columns))
    return df.agg(*_result(dataset, "not_null", failed, f"columns={_names(columns)}"))


def check_positive(df: DataFrame, dataset: str, column: str) -> DataFrame:
    """Values <= 0 in ``column``; nulls pass."""
    failed = F.count_if(F.coalesce(F.col(column) <= 0, F.lit(False)))
    return df.agg(*_result(dataset, "positive", failed, f"column={column}"))


def check_unique(df: DataFrame, dataset: str, columns: Sequence[str]) -> DataFrame:
    """Every row of a repeated key counts ([1, 1, 2] gives 2); null keys equal each other.

    Grouping runs with a partial aggregate, so a hot key costs one row per map task.
    """
    per_key = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    failed = F.sum(F.when(F.col("_n") > 1, F.col("_n")))
    return per_key.agg(*_result(dataset, "unique", failed, f"columns={_names(columns)}"))


def check_referential(
    child: DataFrame, parent: DataFrame, dataset: str, child_column: str, parent_column: str
) -> DataFrame:
    """Child rows whose key equals no parent key, null-safe: a null child matches a null parent."""
    keys = parent.select(F.col(parent_column).alias("_p")).distinct()
    orphans = child.join(keys, child[child_column].eqNullSafe(keys["_p"]), "left_anti")
    return orphans.agg(*_result(dataset, "referential_integrity", F.count(F.lit(1)), f"{child_column}->{parent_column}"))


def failed_check_count(report: DataFrame) -> DataFrame:
    """One row: the number of failed checks."""
    return report.agg(F.count_if(~F.col("passed")).alias("failed_checks"))


def reject_rate_gate(counts: DataFrame, ceiling_pct: float = REJECT_RATE_CEILING_PCT) -> DataFrame:
    """Per dataset: share of invalid silver rows against the ceiling (duplicates excluded)."""
    pct = F.when(F.col("input_rows") > 0, F.lit(100.0) * F.col("invalid_rows") / F.col("input_rows"))
    return counts.select(
        "dataset",
        "input_rows",
        "invalid_rows",
        pct.cast("double").alias("invalid_pct"),
        F.coalesce(pct <= ceiling_pct, F.lit(True)).alias("passed"),
    )


def null_rates(df: DataFrame, dataset: str, columns: Sequence[str], ceiling_pct: float = NULL_RATE_CEILING_PCT) -> DataFrame:
    """Per column: total rows, null rows, null share and whether it is within the ceiling.

    One aggregate pass over ``df``, then unpivoted to one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("total_rows")] + [F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)]
    stacked = F.inline(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_rows")) for i, c in enumerate(columns)])
    )
    out = df.agg(*aggs).select("total_rows", stacked)
    pct = F.when(F.col("total_rows") > 0, F.lit(100.0) * F.col("null_rows") / F.col("total_rows"))
    return out.select(
        F.lit(dataset).alias("dataset"),
        "column_name",
        F.col("total_rows").cast("bigint").alias("total_rows"),
        F.col("null_rows").cast("bigint").alias("null_rows"),
        pct.cast("double").alias("null_pct"),
        F.coalesce(pct <= ceiling_pct, F.lit(True)).alias("passed"),
    )
