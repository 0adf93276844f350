"""Exact deduplication by progressive refinement, in DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medallo.llm.storage import keep_rows, row_key, stored

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
PREFIX_CHARS = 64
# The filter between two levels is a bitmap of at most 2**27 bits (16 MB), however many groups there are.
FILTER_BITS = 27


def normalised(text: Column) -> Column:
    """The text with A-Z lower-cased; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())


def _repeated(rows: DataFrame, *keys: Column) -> DataFrame:
    """A bitmap over hashes of the ``keys`` that at least two rows share, in slices of 4 KB.

    A clash lets a row through to the next level, which decides exactly.
    """
    groups = rows.groupBy(*[k.alias(f"k{i}") for i, k in enumerate(keys)]).agg(F.count("*").alias("n")).where("n > 1")
    slot = _slot(*[F.col(f"k{i}") for i in range(len(keys))])
    return stored(
        groups.groupBy(F.bitmap_bucket_number(slot).alias("slice")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")),
        "repeated",
    )


def _slot(*keys: Column) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(1 << FILTER_BITS))


def _with_survival(rows: DataFrame, repeated: DataFrame, *keys: Column) -> DataFrame:
    """``rows`` plus ``survives``: whether the bitmap holds the row's keys."""
    slot = _slot(*keys)
    at = F.bitmap_bit_position(slot)
    rows = rows.withColumn("slice", F.bitmap_bucket_number(slot)).withColumn("at", at)
    byte = F.conv(F.hex(F.expr("substring(bits, cast(at div 8 as int) + 1, 1)")), 16, 10).cast("int")
    bit = F.expr("cast(at % 8 as int)")
    rows = rows.join(F.broadcast(repeated), "slice", "left")  # at most 4,096 slices
    survives = F.coalesce(F.getbit(byte, bit) == 1, F.lit(False))
    return rows.withColumn("survives", survives).drop("slice", "at", "bits")


def mark_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", digest_all: bool = False) -> DataFrame:
    """Which row of each group of equal texts stays.

    Three levels narrow the rows: texts whose byte length no other text has are
    single; of the rest, those whose first characters hash alike are left; only
    these are hashed in full. No text passes through a shuffle.

    Returns one row per row of ``docs``: key (see ``row_key``), doc_id, keep_id,
    group_size, kept, text_sha256. Of equal texts (A-Z lower-cased, null as empty)
    the row with the largest id stays, a null id being the smallest; of rows that
    repeat that id too, one stays. ``text_sha256`` is null for texts ruled out
    before the last level unless ``digest_all`` asks for every text's digest.
    """
    plain = F.coalesce(F.col("text"), F.lit(""))
    length = F.octet_length(plain)
    prefix = F.xxhash64(normalised(F.substring("text", 1, PREFIX_CHARS)))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))

    by_length = _repeated(rows, length)
    alike = _with_survival(rows.select("text"), by_length, length).where("survives")
    by_prefix = _repeated(alike, length, prefix)
    judged = _with_survival(rows, by_prefix, length, prefix)

    digest = F.sha2(normalised(F.col("text")), 256)
    if not digest_all:
        digest = F.when(F.col("survives"), digest)
    judged = stored(
        judged.select("doc_id", row_key("doc_id", "text").alias("key"), F.monotonically_increasing_id().alias("row"), "survives", digest.alias("text_sha256")),
        "digests",
    )
    groups = judged.where("survives").groupBy("text_sha256").agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("n")).where("n > 1")
    # Stored, so that the join below can split the rows of a very large group.
    marked = judged.join(stored(groups, "copies"), "text_sha256", "left")
    return marked.select(
        "key", "doc_id",
        F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        (F.col("n").isNull() | (F.col("row") == F.col("keep.row"))).alias("kept"),
        "text_sha256",
    )


def deduplicated(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, columns unchanged."""
    return keep_rows(docs, mark_duplicates(docs).select("key", "kept"))
