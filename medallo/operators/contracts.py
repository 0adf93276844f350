"""File contracts: every landed file must carry its dataset's columns and keys.

A file fails when its header lacks a required column (names compare exactly;
extra and reordered columns pass) or, with none missing, when any of its rows
has a null key. Missing columns are reported in preference to null keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medallo.functions import quoted_list
from medallo.retail import DATASETS

NULL_KEY_ERROR = "null_primary_key"


def required_columns(dataset: Column) -> Column:
    """The required column names of the dataset named by ``dataset``, as an array."""
    expr = None
    for d in DATASETS:
        arr = F.array(*[F.lit(c) for c in d.columns])
        expr = F.when(dataset == d.name, arr) if expr is None else expr.when(dataset == d.name, arr)
    return expr


def missing_columns(dataset: Column, header: Column) -> Column:
    """Required names absent from ``header``, sorted ascending, case-sensitive."""
    return F.array_sort(F.array_except(required_columns(dataset), header))


def missing_columns_error(missing: Column) -> Column:
    """The text ``missing_columns=['a', 'b']``."""
    return F.concat(F.lit("missing_columns="), quoted_list(missing))


def contract_errors(missing: Column, null_key_rows: Column) -> Column:
    """The contract errors of a file: the missing columns, else the null key, else none."""
    return (
        F.when(F.size(missing) > 0, F.array(missing_columns_error(missing)))
        .when(null_key_rows > 0, F.array(F.lit(NULL_KEY_ERROR)))
        .otherwise(F.array().cast("array<string>"))
    )


def missing_column_report(files: DataFrame) -> DataFrame:
    """Landed files lacking a required column: file_id, dataset, missing, error."""
    missing = missing_columns(F.col("dataset"), F.col("header"))
    return (
        files.select("file_id", "dataset", missing.alias("missing"))
        .where(F.size("missing") > 0)
        .withColumn("error", missing_columns_error(F.col("missing")))
    )


def null_key_report(checks: DataFrame) -> DataFrame:
    """Files with every required column but at least one null key row."""
    return checks.where((F.size("missing") == 0) & (F.col("null_key_rows") > 0)).select(
        "file_id", "dataset", "null_key_rows", F.lit(NULL_KEY_ERROR).alias("error")
    )


def dead_letter_files(checks: DataFrame) -> DataFrame:
    """Files failing their contract: file_id, dataset, errors, row_count."""
    return checks.where(~F.col("passes")).select("file_id", "dataset", "errors", "row_count")
