"""Mixing sources to target weights by Pareto order sampling, in DataFrame functions only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medallo.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
# A document's place in its source's order is a 30-bit number, searched 10 bits at a time.
PLACE_BITS, STEP_BITS = 30, 10


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space and the controls 9 to 13; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float], max_repeats: float) -> DataFrame:
    """Word targets of ``sources`` (source, source_size): one row per source, null last.

    The weights go round the sources in code point order and share all words. A
    target stops at ``max_repeats`` times its source's size and the excess is
    shared again by weight. In order of size per weight the capped sources come
    first, so the final level is found with running sums instead of a loop.
    """
    every = Window.orderBy(F.asc_nulls_last("source"))
    turn = F.pmod(F.row_number().over(every) - 1, F.lit(len(weights)))
    cap = F.col("source_size") * F.lit(float(max_repeats))
    rows = sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int") + 1)).withColumn("cap", cap)
    # Ties in size per weight are capped or not capped together, so their order is free.
    before = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    # The share per weight rises while sources are capped and falls after the first that is not.
    level = F.max("share").over(whole)
    return rows.withColumn("share", left / weight_left).select(
        "source", "source_size", F.least("cap", level * F.col("weight")).alias("target")
    )


def _draws(docs: DataFrame, doc_id: str, text: str, source: str, preference: str | None) -> list[Column]:
    number = F.shiftrightunsigned(F.xxhash64(F.col(doc_id), F.col(text)), 11)
    uniform = (number + F.lit(0.5)) / F.lit(float(1 << 53))
    liking = F.greatest(F.coalesce(F.col(preference).cast("double"), F.lit(1.0)), F.lit(1e-9)) if preference else F.lit(1.0)
    return [F.col(source).cast("string").alias("source"), (uniform / (1 - uniform) / liking).alias("odds")]


def _place() -> Column:
    """The Pareto rank: the document's random odds over its odds of inclusion, squeezed into [0, 1)."""
    rank = F.col("odds") * (1 - F.col("part")) / F.col("part")
    return F.least(F.floor(rank / (1 + rank) * (1 << PLACE_BITS)), F.lit((1 << PLACE_BITS) - 1)).cast("long")


def _cuts(rows: DataFrame, weights: Sequence[float], max_repeats: float) -> DataFrame:
    """Per source: its target, the whole copies every document gets, and the place below which one more is taken.

    The sample's size is fixed in words. The place where a source's running total
    reaches what the whole copies leave is searched by ever narrower bins, so no
    task ever holds a source's documents in order.
    """
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    cuts = (
        source_targets(totals, weights, max_repeats)
        .withColumn("copies", F.floor(rate + 1e-12).cast("long"))
        .withColumn("part", F.greatest(rate - F.col("copies"), F.lit(0.0)))
        .withColumn("wanted", F.col("target") - F.col("copies") * F.col("source_size"))
        .withColumn("cut", F.lit(0).cast("long"))
    )
    cuts = stored(cuts, "mix-cuts")
    for shift in range(PLACE_BITS - STEP_BITS, -1, -STEP_BITS):
        own = rows.alias("r").join(cuts.where("part > 0").alias("c"), F.col("r.source").eqNullSafe(F.col("c.source")))
        own = own.select("c.source", "r.size", "c.wanted", F.col("c.cut").alias("from"), _place().alias("place"))
        inside = F.shiftright("place", shift + STEP_BITS) == F.shiftright("from", shift + STEP_BITS)
        bins = own.where(inside).groupBy("source", F.shiftright("place", shift).alias("bin")).agg(F.sum("size").alias("words"), F.first("wanted").alias("wanted"))
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("bin"))
        full = F.col("upto") <= F.col("wanted")
        done = bins.withColumn("upto", upto).groupBy("source").agg(
            F.coalesce(F.max(F.when(full, F.col("upto"))), F.lit(0)).alias("got"),
            F.coalesce(F.min(F.when(~full, F.col("bin"))), F.max("bin") + 1).alias("next"),
        )
        cuts = stored(
            cuts.alias("c").join(done.alias("d"), F.col("c.source").eqNullSafe(F.col("d.source")), "left").select(
                "c.source", "source_size", "target", "copies", "part",
                (F.col("wanted") - F.coalesce("got", F.lit(0))).alias("wanted"),
                F.coalesce(F.shiftleft("next", shift), "cut").alias("cut"),
            ),
            "mix-cuts",
        )
    # What is left is less than the next document; the one that fits it best fills the gap.
    rest = rows.alias("r").join(cuts.where("part > 0").withColumnRenamed("source", "of"), F.col("r.source").eqNullSafe(F.col("of"))).where(_place() >= F.col("cut"))
    best = rest.groupBy("of", "wanted").agg(F.min(F.struct(F.abs(F.col("size") - F.col("wanted")).alias("miss"), "odds")).alias("best"))
    best = best.where("best.miss < wanted").select("of", F.col("best.odds").alias("extra"))
    return stored(cuts.join(best, F.col("source").eqNullSafe(F.col("of")), "left").drop("of"), "mix-cuts")


def _with_copies(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    joined = rows.alias("r").join(cuts.withColumnRenamed("source", "of").alias("c"), F.col("r.source").eqNullSafe(F.col("of")))
    taken = (_place() < F.col("cut")) | F.coalesce(F.col("odds") == F.col("extra"), F.lit(False))
    more = F.when(F.col("part") > 0, taken.cast("long")).otherwise(0)
    return joined.withColumn("copies", F.col("copies") + more)


def mix(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    max_repeats: float = 3,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    preference: str | None = None,
) -> DataFrame:
    """How often each document enters a mix of the sources at target weights.

    Every document of a source gets the same number of certain whole copies; the
    rest of the source's target is a sample without replacement, in Pareto order:
    random odds divided by inclusion odds, smallest first, until the words are
    reached. ``preference`` may name a column that multiplies a document's odds.

    Returns one row per row of ``docs``: doc_id, source, size, source_size, target,
    copies, taken (words). A null text has size 0; a null source is a source of its
    own, ordered last. Draws depend on id and text alone, so reruns agree, and rows
    alike in both are drawn together. An empty table gives an empty result.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), word_count(F.col(text)).alias("size"), *_draws(docs, doc_id, text, source, preference))
    rows = stored(rows, "mix-rows")
    out = _with_copies(rows, _cuts(rows, weights, max_repeats))
    return out.select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def mixed_corpus(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: float = 3) -> DataFrame:
    """``docs`` as mixed by :func:`mix`: each row as often as it is taken, columns unchanged."""
    narrow = stored(docs.select(word_count(F.col("text")).alias("size"), *_draws(docs, "doc_id", "text", "source", None)), "mix-rows")
    cuts = _cuts(narrow, weights, max_repeats)
    rows = docs.select(F.struct("*").alias("row"), *_draws(docs, "doc_id", "text", "source", None))
    taken = _with_copies(rows, cuts).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*")
