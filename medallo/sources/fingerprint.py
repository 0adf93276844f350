"""Content fingerprints and change detection for landed files.

A file's content is its header plus its data values in line order. Rather than
hash a file as one byte stream (one task per file, however large), every row is
hashed on its own together with its line number, and the row hashes are combined
per file by exclusive or in four independent 64-bit lanes. The combination is
order-free, cannot overflow and runs as a partial aggregate: a file holding a
third of all rows is still spread over many tasks. Because line numbers are part
of each row hash, two files agree exactly when their headers, row counts and
numbered rows agree, which is equality of content. The four lanes, the row count
and the header are finally digested with SHA-256.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from medallo.functions import null_if_missing
from medallo.operators.contracts import contract_errors, missing_columns
from medallo.retail import DATASETS, Dataset
from medallo.sources.landing import FILE_ORDER, Landing

_LANES = 4


def _row_text(dataset: Dataset) -> Column:
    """A row as JSON: its line number then its values as delivered; nulls stay distinct."""
    return F.to_json(F.array(F.col("line_no").cast("string"), *[F.col(c) for c in dataset.columns]))


def file_profiles(landing: Landing, dataset: Dataset, files: DataFrame | None = None) -> DataFrame:
    """Per file of ``dataset``: row count, rows with a null key, and the content lanes.

    A lane is the exclusive or of one hash of every row. Rows carry their line
    number, so no two rows of a file cancel out, and no file is too long.
    """
    text = _row_text(dataset)
    key_missing = null_if_missing(dataset.key).isNull()
    lanes = [F.bit_xor(F.xxhash64(F.lit(i), F.col("_t"))).alias(f"_h{i}") for i in range(_LANES)]
    rows = landing.raw(dataset)
    if files is not None:
        rows = rows.join(files.select("file_id"), "file_id", "left_semi")
    return (
        rows
        .select("file_id", text.alias("_t"), key_missing.alias("_null_key"))
        .groupBy("file_id")
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_if("_null_key").alias("null_key_rows"), *lanes)
    )


def file_checks(landing: Landing, files: DataFrame | None = None, datasets: Sequence[Dataset] = DATASETS) -> DataFrame:
    """One row per landed file of ``datasets`` with its contract verdict and content fingerprint.

    Columns: the landing metadata, ``row_count``, ``missing`` (required names
    absent from the header, sorted), ``null_key_rows``, ``errors`` (empty when
    the file passes), ``passes`` and ``fingerprint`` (64 hex characters).
    """
    subset = files
    if files is None:
        files = landing.files
    if len(datasets) < len(DATASETS):
        files = files.where(F.col("dataset").isin([d.name for d in datasets]))
    profiles = None
    for d in datasets:
        p = file_profiles(landing, d, subset)
        profiles = p if profiles is None else profiles.unionByName(p)
    lane_cols = [f"_h{i}" for i in range(_LANES)]
    fp_parts = [F.to_json("header"), F.col("row_count").cast("string")]
    fp_parts += [F.coalesce(F.col(c), F.lit(0)).cast("string") for c in lane_cols]
    missing = missing_columns(F.col("dataset"), F.col("header"))
    checked = (
        files.join(profiles, "file_id", "left")
        .withColumn("row_count", F.coalesce("row_count", F.lit(0)).cast("bigint"))
        .withColumn("null_key_rows", F.coalesce("null_key_rows", F.lit(0)).cast("bigint"))
        .withColumn("missing", missing)
        .withColumn("fingerprint", F.sha2(F.concat_ws("|", *fp_parts), 256))
    )
    errors = contract_errors(F.col("missing"), F.col("null_key_rows"))
    return (
        checked.withColumn("errors", errors)
        .withColumn("passes", F.size("errors") == 0)
        .drop(*lane_cols)
    )


def file_outcomes(checks: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Label each checked file FAILED, SKIPPED or INGESTED, per feed in delivery order.

    A file that fails its contract is FAILED. A passing file is SKIPPED when its
    fingerprint equals that of the feed's most recent earlier passing file (the
    content last recorded), and INGESTED otherwise. ``history`` optionally holds
    passing files recorded by earlier runs (``feed``, ``landed_at``, ``file_id``,
    ``fingerprint``); they seed the comparison but are not returned.
    """
    offered = checks.withColumn("_offered", F.lit(True))
    if history is not None:
        seed = history.select("feed", "landed_at", "file_id", "fingerprint").withColumns(
            {"passes": F.lit(True), "_offered": F.lit(False)}
        )
        offered = offered.unionByName(seed, allowMissingColumns=True)
    w = Window.partitionBy("feed").orderBy(*FILE_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    recorded = F.last(F.when(F.col("passes"), F.col("fingerprint")), ignorenulls=True).over(w)
    outcome = (
        F.when(~F.col("passes"), F.lit("FAILED"))
        .when(F.col("fingerprint") == F.col("recorded_fingerprint"), F.lit("SKIPPED"))
        .otherwise(F.lit("INGESTED"))
    )
    return (
        offered.withColumn("recorded_fingerprint", recorded)
        .where("_offered")
        .drop("_offered")
        .withColumn("changed", F.col("recorded_fingerprint").isNull() | (F.col("fingerprint") != F.col("recorded_fingerprint")))
        .withColumn("outcome", outcome)
    )


def last_ingested_per_feed(outcomes: DataFrame) -> DataFrame:
    """Per feed, the last INGESTED file in delivery order (the bronze a skipped run reuses)."""
    ingested = outcomes.where(F.col("outcome") == "INGESTED")
    last = F.max(F.struct(*FILE_ORDER, "dataset"))
    return ingested.groupBy("feed").agg(last.alias("_f")).select("feed", "_f.dataset", "_f.file_id", "_f.landed_at")


def changed_lines(landing: Landing, dataset: Dataset, outcomes: DataFrame) -> DataFrame:
    """Lines that each ingested snapshot added, dropped or holds another number of times than its feed's previous one.

    A line is its values as delivered, null equal to null; its place does not matter.
    Every line counts once for its own file and once for the next file of the feed, so one
    aggregation with a partial step compares all neighbouring files.
    """
    in_feed = Window.partitionBy("feed").orderBy(*FILE_ORDER)
    ingested = outcomes.where(F.col("outcome") == "INGESTED")
    pairs = ingested.select("file_id", F.lag("file_id").over(in_feed).alias("_previous"), F.lead("file_id").over(in_feed).alias("_next"))
    own = F.struct(F.col("file_id"), F.col("_previous").alias("previous_file_id"), F.lit(True).alias("after"))
    following = F.struct(F.col("_next").alias("file_id"), F.col("file_id").alias("previous_file_id"), F.lit(False).alias("after"))
    sides = F.filter(F.array(own, following), lambda s: s["file_id"].isNotNull() & s["previous_file_id"].isNotNull())
    lines = landing.raw(dataset).join(pairs, "file_id").select(F.inline(sides), *dataset.columns)
    counts = lines.groupBy("file_id", "previous_file_id", *dataset.columns).agg(
        F.count_if(~F.col("after")).alias("copies_before"), F.count_if("after").alias("copies_after")
    )
    return counts.where(F.col("copies_before") != F.col("copies_after"))
