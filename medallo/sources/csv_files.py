"""Headed CSV files as tables of text: columns by header name, physical line numbers, line breaks inside values.

Spark's CSV reader binds a schema by position, takes one header for all files, can't tell
an absent field from an empty one and reads a file whole where values hold line breaks.
Here files are read as lines, split over many tasks however large they are:

* A line's number is its place in its split plus the lines of the file's earlier splits.
* The files are opened once: their lines are stored, and all that follows reads those.
* A value with a line break leaves an odd number of quotes on its first and its last line.
  Only such lines are paired per file, and only the lines between them are put together.
* A record's fields are then cut by one expression, so their number is exact.

An unquoted empty field is null, a quoted one is empty text. Blank lines count as lines but
are no records. A trailing carriage return outside quotes belongs to the line end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from medallo.functions import null_if_missing
from medallo.session import cut_lineage

# A field after its comma: quoted, with inner quotes doubled, or plain.
FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'


def _numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the CSV files under ``folder``: path, line_no (from 1), value."""
    lines = cut_lineage(
        spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").text(folder)
        .select("value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_seq"))
    )
    # The rows of a split follow one another in one task, so their ids do too.
    splits = lines.groupBy("path", "_block").agg(F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    numbered = lines.join(splits.drop("_n"), ["path", "_block"])
    return numbered.select("path", (F.col("_before") + F.col("_seq") - F.col("_first") + 1).alias("line_no"), "value")


def _unquoted(field: Column) -> Column:
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"') & field.endswith('"') & (F.length(field) > 1), inner).when(field != "", field)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the CSV files under ``folder``: path, line_no of its first line, fields.

    A quote that is never closed is plain text.
    """
    lines = _numbered_lines(spark, folder)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    in_order = Window.partitionBy("path").orderBy("line_no")
    odd = lines.where(quotes % 2 == 1).select(
        "path", F.col("line_no").alias("start"), F.lead("line_no").over(in_order).alias("end"), F.row_number().over(in_order).alias("_nth")
    )
    parts = odd.where("_nth % 2 = 1 and end is not null").select("path", "start", F.explode(F.sequence("start", "end")).alias("line_no"))
    lines = lines.join(parts, ["path", "line_no"], "left")
    joined = lines.where("start is not null").groupBy("path", F.col("start").alias("line_no")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("line_no", "value"))), lambda x: x["value"]), "\n").alias("value")
    )
    records = lines.where("start is null").select("path", "line_no", "value").unionByName(joined)
    text = F.regexp_replace("value", "\r$", "")
    records = records.withColumn("value", F.when(F.col("line_no") == 1, F.regexp_replace(text, "^\ufeff", "")).otherwise(text))
    fields = F.regexp_extract_all(F.concat(F.lit(","), F.col("value")), F.lit(FIELD), F.lit(1))
    return records.where("value <> ''").select("path", "line_no", F.transform(fields, _unquoted).alias("fields"))


def with_headers(records: DataFrame, key: str) -> DataFrame:
    """The data records of each file with its ``header``: the fields of its first record."""
    header = records.groupBy(key).agg(F.min("line_no").alias("_head"), F.min_by("fields", "line_no").alias("header"))
    return records.join(header, key).where(F.col("line_no") > F.col("_head")).drop("_head")


def named(column: str) -> Column:
    """The field under ``column`` in the file's header; null where the header lacks it or the record ends before."""
    place = F.array_position("header", F.lit(column)).cast("int")
    return F.when(place > 0, F.get("fields", place - 1))


def overlong() -> Column:
    """Whether a record has more fields than its file's header."""
    return F.size("fields") > F.size("header")


def _relative(path: Column, folder: str) -> Column:
    """The file's path below ``folder``; Spark gives it with spaces and the like encoded."""
    plain = F.url_decode(F.regexp_replace(path, r"\+", "%2B"))
    prefix = folder.rstrip("/").split(":", 1)[-1].lstrip("/") + "/"
    return F.substring(plain, F.locate(prefix, plain) + F.length(F.lit(prefix)), F.lit(1 << 30))


def listed_records(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """The records of the files that ``files`` lists, with all its columns in place of the path.

    ``files`` names each file in ``file_name``, relative to ``folder``. A listed file that is not there is an error.
    """
    there = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder).select(_relative(F.col("path"), folder).alias("file_name"))
    missing = [r["file_name"] for r in files.join(there, "file_name", "left_anti").limit(5).collect()]
    if missing:
        raise FileNotFoundError(f"listed files are not in {folder}: {missing}")
    records = read_records(spark, folder).withColumn("file_name", _relative(F.col("path"), folder)).drop("path")
    return records.join(files, "file_name")


def read_csv_files(spark: SparkSession, folder: str, files: DataFrame, columns: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """Rows of the listed CSV files as text columns, missing-value spellings as null.

    ``files`` maps ``file_id`` to ``file_name``. Returns ``(rows, overlong)``: rows with
    ``file_id``, ``line_no`` and ``columns``; and the ids of files holding a record with more
    fields than their header, whose rows are left out.
    """
    data = with_headers(cut_lineage(listed_records(spark, folder, files.select("file_id", "file_name"))), "file_id")
    failed = data.where(overlong()).select("file_id").distinct()
    picked = [null_if_missing(named(c)).alias(c) for c in columns]
    return data.join(failed, "file_id", "left_anti").select("file_id", "line_no", *picked), failed
