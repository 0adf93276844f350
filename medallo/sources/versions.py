"""Contract versions: a producer renames columns from some day on, and each feed follows at its own time."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medallo.retail import Dataset
from medallo.sources.landing import Landing


@dataclass(frozen=True)
class ContractVersion:
    """A version number and the names under which renamed columns are delivered, by the dataset's own names."""

    number: int
    renamed: Mapping[str, str] = field(default_factory=dict)

    def delivered(self, column: str) -> str:
        return self.renamed.get(column, column)


def versions_in_force(files: DataFrame, starts: DataFrame, first: int = 1) -> DataFrame:
    """The contract version each file must meet: file_id, contract_version.

    ``starts`` (feed, starts_at, version) says from which landing time on a version holds for a
    feed; the last start not after the file's landing counts, and version ``first`` before any.
    """
    due = files.select("file_id", "feed", "landed_at").join(starts, "feed", "left")
    known = F.when(F.col("starts_at") <= F.col("landed_at"), F.col("version"))
    last = F.max_by(known, F.when(known.isNotNull(), F.struct("starts_at", "version")))
    return due.groupBy("file_id").agg(F.coalesce(last, F.lit(first)).cast("int").alias("contract_version"))


def with_own_names(landing: Landing, dataset: Dataset, versions: Sequence[ContractVersion], in_force: DataFrame) -> Landing:
    """``landing`` with the dataset's files under its own column names, whichever version they had to meet.

    A name that the file's version does not know is no column of the contract: a file
    that keeps to another version lacks required columns and fails whole.
    """
    of_file = F.col("contract_version")
    header, values = F.col("header"), {c: F.lit(None).cast("string") for c in dataset.columns}
    for version in versions:
        names = {version.delivered(c): c for c in dataset.columns}
        known = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])
        foreign = F.array(*[F.lit(c) for c in dataset.columns if c not in names])
        kept = F.filter("header", lambda h: ~F.array_contains(foreign.cast("array<string>"), h))
        header = F.when(of_file == version.number, F.transform(kept, lambda h: F.coalesce(F.try_element_at(known, h), h))).otherwise(header)
        for c in dataset.columns:
            values[c] = F.when(of_file == version.number, F.col(version.delivered(c))).otherwise(values[c])
    files = landing.files.join(in_force, "file_id", "left").withColumn("header", F.when(F.col("dataset") == dataset.name, header).otherwise(F.col("header")))
    feed = landing.raw(dataset).join(in_force, "file_id").select("file_id", "line_no", *[v.alias(c) for c, v in values.items()])
    return replace(landing, files=files.select(*landing.files.columns), feeds=landing.feeds | {dataset.name: feed})
