"""Intermediate tables on shared storage, and applying row decisions to a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medallo.session import new_run_folder


# Spark removes the shuffle files of frames made while this holds as soon as they are written.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet under ``spark.checkpoint.dir`` and read back.

    It cuts the lineage at a table every executor can reread, so a lost
    executor costs a task retry and later passes never repeat the work. The
    shuffles behind it are not needed again, so their files go at once.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, label)
    before = spark.conf.get(CLEAN_UP)
    spark.conf.set(CLEAN_UP, "true")
    try:
        df.select("*").write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)


def row_key(doc_id: str = "doc_id", text: str = "text"):
    """What names a document row across passes: its id and text; null equals null."""
    return F.struct(F.col(doc_id).alias("id"), F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("text"))


def keep_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``decisions`` (key, kept) drops.

    ``key`` is :func:`row_key`. Rows alike in id and text share a key; where some
    of them are kept, exactly one stays. All columns of ``docs`` return unchanged.
    """
    verdicts = stored(
        decisions.groupBy("key")
        .agg(F.max("kept").alias("kept"), F.count("*").alias("n"))
        .where("not kept or n > 1"),
        "verdicts",
    )
    rows = docs.select(F.struct("*").alias("row"), row_key().alias("key"))
    judged = rows.join(verdicts, "key", "left").where("kept is null or kept")
    out = judged.where("kept is null").select("row")
    if not verdicts.where("kept").isEmpty():
        out = out.unionByName(judged.where("kept").dropDuplicates(["key"]).select("row"))
    return out.select("row.*")
