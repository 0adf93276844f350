"""Hard negatives for contrastive training: rows of another label that score just below an anchor's positives.

An anchor's positives are its best rows of the same label. Each positive opens a
window of scores that ends at its own. These upper limits split all scores into
slots that don't overlap: slot i lies between the limits of positive i and the
next. Tasks keep only the first few rows of every slot, so one pass answers all
windows, however much they overlap: the window of positive i holds slot i and those
below it.

Anchors are a stated query set compared with all rows. Both are cut into blocks: a
task holds one block of anchors and lets one share of the rows stream past.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medallo.llm.fixed_point import matrix, products, usable, whole
from medallo.llm.storage import stored

BLOCK_ANCHORS = 8192
SHARE_ROWS = 1 << 20
SCORES_AT_ONCE = 1 << 21
NONE = -(1 << 62)  # stands for a missing score
FOUND = ["anchor", "slot", "score", "id"]


class FirstRows:
    """The first ``k`` rows of numbered groups: higher scores first, then smaller ids."""

    def __init__(self, groups: int, k: int):
        self.scores = np.full((groups, k), NONE)
        self.ids = np.full((groups, k), np.iinfo(np.int64).max)

    def add(self, group: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        k = self.scores.shape[1]
        better = score >= self.scores[group, -1]
        group, score, ids = group[better], score[better], ids[better]
        met = np.unique(group)
        group = np.concatenate([group, np.repeat(met, k)])
        score = np.concatenate([score, self.scores[met].ravel()])
        ids = np.concatenate([ids, self.ids[met].ravel()])
        order = np.lexsort((ids, -score, group))
        group, score, ids = group[order], score[order], ids[order]
        rank = np.arange(len(group)) - np.searchsorted(group, group)
        kept = rank < k
        self.scores[group[kept], rank[kept]] = score[kept]
        self.ids[group[kept], rank[kept]] = ids[kept]

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group, score and id of every row kept."""
        group, rank = np.nonzero(self.scores > NONE)
        return group, self.scores[group, rank], self.ids[group, rank]


class Anchors:
    """One block of anchors and the first rows found for it so far.

    Without limits the rows wanted are those of the anchor's label. With limits they
    are rows of other labels, kept per slot.
    """

    def __init__(self, block: pa.Table, k: int, percent: int):
        self.ids = block["id"].to_numpy()
        self.labels = block["label"].to_numpy()
        self.vectors = _matrix(block["vector"])
        # Limits come one too high: the zeros that fill short lists become -1, which no score in a window is under.
        self.limits = _matrix(block["limits"]) - 1
        self.slots = max(1, self.limits.shape[1])
        self.percent = percent
        self.first = FirstRows(len(self.ids) * self.slots, k)

    def see(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Take part of the rows into account."""
        scores = products(self.vectors, vectors)
        same = self.labels[:, None] == labels[None]
        if not self.limits.shape[1]:
            anchor, row = np.nonzero(same & (self.ids[:, None] != ids[None]) & (scores >= self.first.scores[:, -1:]))
            self.first.add(anchor, scores[anchor, row], ids[row])
            return
        lowest = np.where(self.limits >= 0, self.limits, self.limits[:, :1]).min(axis=1, keepdims=True)
        anchor, row = np.nonzero(~same & (scores <= self.limits[:, :1]) & (100 * scores >= self.percent * lowest))
        score = scores[anchor, row]
        slot = (self.limits[anchor] >= score[:, None]).sum(axis=1) - 1
        self.first.add(anchor * self.slots + slot, score, ids[row])

    def found(self) -> pa.RecordBatch:
        group, score, ids = self.first.found()
        anchor, slot = np.divmod(group, self.slots)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (self.ids[anchor], slot, score, ids)], FOUND)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    return matrix(lists, pc.max(lists.value_lengths()).as_py() or 0)


def _search(batches: Iterator[pa.RecordBatch], k: int, percent: int) -> Iterator[pa.RecordBatch]:
    """First rows for every cell of a partition: its anchors come first, then its share of the rows."""
    cell, block, anchors = None, [], None
    for batch in batches:
        cells = batch.column("cell").to_numpy()
        asks = batch.column("asks").to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((np.diff(cells) != 0) | (np.diff(asks) != 0)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(cells)]):
            if cells[start] != cell:
                if anchors:
                    yield anchors.found()
                cell, block, anchors = cells[start], [], None
            part = batch.slice(start, end - start)
            if asks[start]:
                block.append(part)
                continue
            if anchors is None and block:
                anchors = Anchors(pa.Table.from_batches(block), k, percent)
            if anchors is None:
                continue
            ids, labels = part.column("id").to_numpy(), part.column("label").to_numpy()
            vectors = matrix(part.column("vector"), anchors.vectors.shape[1])
            # The first rows all count as found, so few of them are looked at together.
            done, step = 0, 64
            while done < len(ids):
                now = slice(done, done + step)
                anchors.see(ids[now], labels[now], vectors[now])
                done, step = done + step, max(64, min(2 * step, SCORES_AT_ONCE // len(anchors.ids)))
    if anchors:
        yield anchors.found()


def _first_rows(anchors: DataFrame, rows: DataFrame, blocks: int, shares: int, k: int, percent: int = 0) -> DataFrame:
    """The first ``k`` rows per anchor and slot: anchor, slot, score, id."""
    share = F.explode(F.sequence(F.lit(0), F.lit(shares - 1)))
    asks = anchors.select("*", share.alias("share"), F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), F.lit(True).alias("asks"))
    block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    told = rows.select("*", F.pmod(F.xxhash64("id"), F.lit(shares)).alias("share"), block.alias("block"), F.lit(False).alias("asks"))
    both = asks.unionByName(told.withColumn("limits", F.lit(None).cast("array<long>")))
    both = both.withColumn("cell", F.col("block").cast("long") * shares + F.col("share"))
    both = both.select("cell", "asks", "id", "label", "vector", "limits").repartition("cell").sortWithinPartitions("cell", F.desc("asks"))
    found = both.mapInArrow(partial(_search, k=k, percent=percent), "anchor long, slot long, score long, id long")
    first = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("n", F.row_number().over(first)).where(F.col("n") <= k).drop("n")


def mine(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    percent: int = 80,
    vec_id: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
) -> DataFrame:
    """The first ``negatives`` rows below each of an anchor's first ``positives`` rows.

    A row's score is its inner product with the anchor, in components times 256
    rounded down; higher scores come first, ties by smaller id. Positives are other rows
    of the anchor's label; the negatives of a positive are rows of other labels whose
    score is at most the positive's and at least ``percent`` per cent of it. Returns
    anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score, whatever other columns ``rows`` has.

    Rows without id or label, and vectors that are null or hold null or non-finite
    components, take no part. Vectors of different lengths compare as if the shorter one
    ended in zeros. A row given several times counts as often, but never as its own
    positive. A positive scoring below 0 has no window. An empty table gives no rows.
    """
    known = rows.select(F.col(vec_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"), is_anchor.alias("asks"))
    known = known.where(F.col("id").isNotNull() & F.col("label").isNotNull() & usable(F.col("vector")))
    known = stored(known.withColumn("vector", whole(F.col("vector"))), "whole-vectors")
    n_rows, n_anchors = known.agg(F.count("*"), F.count_if("asks")).first()
    blocks = max(1, math.ceil(n_anchors / BLOCK_ANCHORS))
    shares = max(2 * rows.sparkSession.sparkContext.defaultParallelism, math.ceil(n_rows / SHARE_ROWS))

    others = known.select("id", "label", "vector")
    anchors = known.where("asks").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("a")).select("id", "a.*")
    found = _first_rows(anchors.withColumn("limits", F.expr("cast(array() as array<long>)")), others, blocks, shares, positives)
    best = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("below"), "id")))  # at most ``positives`` rows
    found = stored(found.groupBy(F.col("anchor").alias("id")).agg(best.alias("positives")), "positives")

    limits = F.transform(F.filter("positives", lambda p: p["below"] <= 0), lambda p: 1 - p["below"])
    limited = anchors.join(found.select("id", limits.alias("limits")).where(F.size("limits") > 0), "id")
    slots = _first_rows(limited, others, blocks, shares, negatives, percent)
    # Slots follow one another downwards, so this order is that of all scores.
    merged = F.sort_array(F.collect_list(F.struct("slot", (-F.col("score")).alias("below"), "id")))
    merged = slots.groupBy(F.col("anchor").alias("id")).agg(merged.alias("rows"))
    each = found.join(merged, "id").select(F.col("id").alias("anchor_id"), F.posexplode("positives").alias("slot", "positive"), "rows")
    score = -F.col("positive.below")
    under = F.slice(F.filter("rows", lambda r: r["slot"] >= F.col("slot")), 1, negatives)
    window = F.filter(under, lambda r: -r["below"] * 100 >= score * percent)
    each = each.where(score >= 0).select("anchor_id", F.col("positive.id").alias("positive_id"), score.alias("positive_score"), F.posexplode(window).alias("at", "negative"))
    return each.select(
        "anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("negative.id").alias("negative_id"),
        "positive_score", (-F.col("negative.below")).alias("negative_score"),
    )
