"""The landing zone: one metadata row per delivered file plus the rows of each file.

A landing zone is a folder holding ``landing_files`` (file id, dataset, feed,
path, header, arrival and modification times) and one feed table per dataset
(``customer_feed``, ``product_feed``, ``sale_feed``) whose rows carry
``file_id`` and the physical ``line_no`` of the line in its file.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medallo.functions import null_if_missing
from medallo.session import cut_lineage, use_utc
from medallo.sources.csv_files import listed_records, named, overlong, with_headers
from medallo.retail import DATASETS, Dataset

# Delivery order of rows: file arrival, then file id, then line within the file.
DELIVERY_ORDER = ("landed_at", "file_id", "line_no")
FILE_ORDER = ("landed_at", "file_id")
FILE_COLUMNS = ("file_id", "dataset", "feed", "file_name", "header", "landed_at", "modified_at")


@dataclass(frozen=True)
class Landing:
    """Landing metadata and the raw feed rows, as lazy DataFrames."""

    files: DataFrame
    feeds: dict[str, DataFrame]

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "Landing":
        """Open the landing tables stored as Parquet under ``root``."""
        use_utc(spark)
        files = spark.read.parquet(f"{root}/landing_files.parquet").select(*FILE_COLUMNS)
        feeds = {
            d.name: spark.read.parquet(f"{root}/{d.feed_table}.parquet").select("file_id", "line_no", *d.columns)
            for d in DATASETS
        }
        return cls(files, feeds)

    @classmethod
    def from_csv(cls, spark: SparkSession, folder: str, deliveries: DataFrame) -> "Landing":
        """Open delivered CSV files under ``folder``.

        ``deliveries`` lists them: file_id, dataset, feed, file_name (relative to the
        folder), landed_at, modified_at. Headers and rows come from the files, each parsed
        once. A file with a record longer than its header has no reliable columns: it
        counts as having none, so that its contract turns it away whole.
        """
        use_utc(spark)
        listed = deliveries.select(*[c for c in FILE_COLUMNS if c != "header"])
        records = cut_lineage(listed_records(spark, folder, listed.select("file_id", "dataset", "file_name")).drop("file_name"))
        data = with_headers(records, "file_id")
        headers = records.groupBy("file_id").agg(F.min_by("fields", "line_no").alias("header"))
        broken = data.where(overlong()).select("file_id", F.lit(True).alias("_broken")).distinct()
        none = F.array().cast("array<string>")
        header = F.when(F.col("_broken"), none).otherwise(F.coalesce("header", none)).alias("header")
        files = listed.join(headers, "file_id", "left").join(broken, "file_id", "left").select(*listed.columns, header).select(*FILE_COLUMNS)
        feeds = {
            d.name: data.where(F.col("dataset") == d.name).select("file_id", "line_no", *[named(c).alias(c) for c in d.columns])
            for d in DATASETS
        }
        return cls(cut_lineage(files), feeds)

    def files_of(self, dataset: Dataset) -> DataFrame:
        return self.files.where(F.col("dataset") == dataset.name)

    def raw(self, dataset: Dataset) -> DataFrame:
        """Feed rows exactly as delivered (empty fields null, other spellings as text)."""
        return self.feeds[dataset.name]

    def rows(self, dataset: Dataset, files: DataFrame | None = None, extra: tuple[str, ...] = ()) -> DataFrame:
        """Rows of the given files (default: all files of the dataset), missing spellings as null.

        Each row carries ``landed_at`` (and any ``extra`` file columns) so it can be
        ordered by delivery. The join to file metadata is left to the planner: the
        metadata side is one row per file, so adaptive execution broadcasts it once
        measured small and otherwise falls back to a sort-merge join.
        """
        if files is None:
            files = self.files_of(dataset)
        meta = files.select("file_id", "landed_at", *extra)
        values = [null_if_missing(c).alias(c) for c in dataset.columns]
        feed = self.raw(dataset).select("file_id", "line_no", *values)
        return feed.join(meta, "file_id", "inner")

    def until(self, cutoff: Column | str) -> "Landing":
        """The landing zone as it stood at ``cutoff``: files landed by then and their rows."""
        files = self.files.where(F.col("landed_at") <= F.lit(cutoff).cast("timestamp"))
        kept = files.select("file_id")
        feeds = {name: feed.join(kept, "file_id", "left_semi") for name, feed in self.feeds.items()}
        return replace(self, files=files, feeds=feeds)


def latest_file_per_feed(files: DataFrame) -> DataFrame:
    """The last file of each feed in delivery order (landed_at, then file_id)."""
    last = F.max(F.struct(*FILE_ORDER, *[c for c in files.columns if c not in FILE_ORDER]))
    return files.groupBy("feed").agg(last.alias("_f")).select("_f.*")
