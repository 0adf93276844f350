"""Table writers over plain Parquet folders.

* Batches are written once into their own partition folder and never rewritten.
* Logs (manifest, file log, audit) are append-only tables.
* Published tables are never overwritten in place: each publication goes to a
  new folder, and a one-row record appended to ``_publications`` makes it
  current. Readers resolve the latest record, so they see one publication
  whole or the previous one, never a mix, and a failed publication leaves the
  previous one current.
* Tables that belong together are published as one set (:class:`TableSet`): one
  record makes all of them current. Earlier sets stay stored and can be restored.
* For those who read text, tables are also published as headed CSV.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from medallo.sources.csv_files import named, read_records, with_headers

PUBLICATIONS = "_publications"
SETS = "_sets"
SET_SCHEMA = "set_id string, folders map<string,string>, published_ns bigint"
# A null is written as nothing, an empty text as "", and no character is lost or trimmed.
CSV_OPTIONS = {
    "header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def append(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to a Parquet table, optionally one folder per partition value."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_batches(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write each partition of ``df`` whole: what an unfinished attempt left of it goes, others stay."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def write_load(df: DataFrame, folder: str, partition_by: Sequence[str]) -> None:
    """Write ``df`` as the whole contents of a load's ``folder``, with a folder for each partition.

    Tasks put their files in place themselves, so thousands of partitions don't wait for the
    driver to move them one by one. Readers must not look at a load before it is recorded.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").option("mapreduce.fileoutputcommitter.algorithm.version", "2")
    writer.partitionBy(*partition_by).parquet(folder)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, or an empty frame of ``schema`` when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def _new_folder(root: str, name: str) -> str:
    return f"{root}/{name}/v-{time.time_ns()}-{uuid.uuid4().hex[:8]}"


def publish(df: DataFrame, root: str, name: str, partition_by: Sequence[str] = (), csv: bool = False) -> str:
    """Publish ``df`` as the new contents of table ``name`` under ``root``; returns its folder."""
    spark = df.sparkSession
    folder = _new_folder(root, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if csv:
        writer.options(**CSV_OPTIONS).csv(folder)
    else:
        writer.parquet(folder)
    record = spark.createDataFrame(
        [(name, folder, time.time_ns())], "table_name string, folder string, published_ns bigint"
    )
    append(record.coalesce(1), f"{root}/{PUBLICATIONS}")
    return folder


def current_folder(spark: SparkSession, root: str, name: str) -> str | None:
    """The folder of the latest publication of ``name`` (one-row lookup), or None."""
    pubs = read_or_empty(spark, f"{root}/{PUBLICATIONS}", "table_name string, folder string, published_ns bigint")
    row = pubs.where(F.col("table_name") == name).agg(F.max_by("folder", "published_ns").alias("f")).first()
    return row["f"] if row is not None else None


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The current contents of published table ``name``, or None if never published."""
    folder = current_folder(spark, root, name)
    return spark.read.parquet(folder) if folder else None


def read_published_csv(spark: SparkSession, root: str, name: str, schema: StructType | str) -> DataFrame | None:
    """The current contents of a table published as CSV, typed by ``schema``, or None if never published."""
    folder = current_folder(spark, root, name)
    if folder is None:
        return None
    fields = spark.createDataFrame([], schema).schema.fields
    rows = with_headers(read_records(spark, folder), "path")
    return rows.select(*[named(f.name).cast(f.dataType).alias(f.name) for f in fields])


class TableSet:
    """Tables that become current together: write them one by one, then commit."""

    def __init__(self, spark: SparkSession, root: str, set_id: str):
        self.spark, self.root, self.set_id = spark, root, set_id
        self.folders: dict[str, str] = {}

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Store ``df`` as the set's table ``name`` and read it back; nobody else sees it yet."""
        self.folders[name] = _new_folder(self.root, name)
        df.write.mode("errorifexists").parquet(self.folders[name])
        return self.spark.read.parquet(self.folders[name])

    def keep(self, name: str, folder: str) -> None:
        """Take over a table as it is stored in another set."""
        self.folders[name] = folder

    def commit(self) -> None:
        """Make the tables current, all at once."""
        record = self.spark.createDataFrame([(self.set_id, self.folders, time.time_ns())], SET_SCHEMA)
        append(record.coalesce(1), f"{self.root}/{SETS}")


def stored_sets(spark: SparkSession, root: str) -> DataFrame:
    """Every publication of a set, restored ones included: set_id, folders, published_ns."""
    return read_or_empty(spark, f"{root}/{SETS}", SET_SCHEMA)


def current_set(spark: SparkSession, root: str, set_id: str | None = None) -> tuple[str, dict[str, str]] | None:
    """Name and folders of the set published last, or of the last one named ``set_id``; None if there is none."""
    sets = stored_sets(spark, root)
    if set_id is not None:
        sets = sets.where(F.col("set_id") == set_id)
    row = sets.agg(F.max_by(F.struct("set_id", "folders"), "published_ns").alias("s")).first()["s"]
    return None if row is None else (row["set_id"], row["folders"])


def restore_set(spark: SparkSession, root: str, set_id: str) -> None:
    """Make the earlier set ``set_id`` current again; nothing happens if it is."""
    stored = current_set(spark, root, set_id)
    if stored is None:
        raise LookupError(f"no set {set_id!r} was published under {root}")
    if current_set(spark, root) != stored:
        again = TableSet(spark, root, set_id)
        again.folders = stored[1]
        again.commit()
