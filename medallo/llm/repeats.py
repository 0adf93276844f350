"""Passages repeated across documents, found by recompression and removed but for their first document."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medallo.llm.arrow import slices, utf8
from medallo.llm.storage import stored

WINDOW_WORDS = 13
# Words at most that settle a symbol of each round; longer ones name nothing.
REACH = (4, 7, 10)


def _mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_array(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[list[bytes]]]:
    """Hashes of the words of all texts with a zero around each text; the texts' first positions."""
    words = [t.split() for t in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(sizes + 1) - sizes
    flat = np.zeros(int(sizes.sum()) + len(words) + 1, np.uint64)
    inside = np.ones(len(flat), bool)
    inside[np.concatenate([[0], starts + sizes])] = False
    flat[inside] = np.fromiter(map(xxhash.xxh64_intdigest, (w for t in words for w in t), repeat(7)), np.uint64, int(sizes.sum()))
    return flat, starts, words


def _window_hashes(words: np.ndarray, size: int, seed: int) -> np.ndarray:
    """A hash of the ``size`` words from each position on, put together from windows of 1, 2, 4, ... words."""
    factor = _mix(np.array([seed], np.uint64)) | np.uint64(1)
    part, have = _mix(words + np.uint64(seed)), 1
    out, done = np.zeros(len(words), np.uint64), 0
    while True:
        if size & have:
            out = out[: len(part) - done] * factor + part[done:]
            done += have
        if done == size:
            return _mix(out[: len(words) - size + 1])
        part, factor, have = part[:-have] * factor + part[have:], factor * factor, 2 * have


def _names(words: np.ndarray, size: int) -> np.ndarray:
    """One symbol's name for the window of ``size`` words from each position on.

    Rounds of recompression: first runs of one word become symbols, then, round by
    round, each symbol falls on a left or right side by its name, and every left
    symbol followed by a right one joins it in a new symbol. A name is a hash of what
    the symbol stands for, so every task gives equal runs and pairs equal names
    without a shared dictionary. Whether a symbol arises depends on few words around
    it; where the window holds them all, any copy of the window has the symbol too. Of
    these the window takes one of the highest round, with the largest name. The name
    also covers the words that may settle the symbol, so unlike passages seldom share
    one. A window without any symbol is named by its own words.
    """
    head = np.flatnonzero(np.concatenate([[True], words[1:] != words[:-1]]))
    length = np.diff(np.append(head, len(words)))
    name = np.where(length > 1, _mix(words[head] + length.astype(np.uint64)), words[head])
    low, high = head - 1, head + length  # the neighbours show that the run ends
    best = np.zeros(len(words) - size + 1, np.uint64)
    for level, reach in enumerate(REACH, 1):
        left = (_mix(name + np.uint64(level)) >> np.uint64(63)).astype(bool)
        joins = np.flatnonzero(left[:-1] & ~left[1:])
        new = _mix(name[joins] * np.uint64(0x9E3779B97F4A7C15) + name[joins + 1])
        near = (high[joins + 1] - low[joins] < reach) & (low[joins] >= 0)
        value = np.zeros(len(words), np.uint64)
        near &= low[joins] + reach <= len(words)
        at = low[joins[near]]
        full = _mix(new[near] + _window_hashes(words, reach, 11 + level)[at])
        np.maximum.at(value, at, (full >> np.uint64(2)) | np.uint64(level << 62))
        best = np.maximum(best, _sliding_max(value, size - reach + 1)[: len(best)])
        # An unpaired left symbol also depends on the next one, an unpaired right symbol on the one before.
        single = np.ones(len(name), bool)
        single[joins] = single[joins + 1] = False
        new_low, new_high = low.copy(), high.copy()
        new_high[:-1] = np.where(single[:-1] & left[:-1], np.maximum(high[:-1], high[1:]), high[:-1])
        new_low[1:] = np.where(single[1:] & ~left[1:], np.minimum(low[1:], low[:-1]), low[1:])
        new_high[joins] = high[joins + 1]
        name[joins] = new
        stays = np.ones(len(name), bool)
        stays[joins + 1] = False
        name, low, high = name[stays], new_low[stays], new_high[stays]
    bare = np.flatnonzero(best == 0)
    if len(bare):
        best[bare] = _window_hashes(words, size, 11)[bare] >> np.uint64(2)
    return best


def _sliding_max(values: np.ndarray, width: int) -> np.ndarray:
    """The largest of the ``width`` values from each position on."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = np.maximum(out, np.concatenate([out[step:], np.zeros(step, out.dtype)]))
        have += step
    return out


def _inside(words: np.ndarray, size: int) -> np.ndarray:
    """Whether the window from each position on lies within one text."""
    edges = np.cumsum(np.concatenate([[0], words == 0]))
    return edges[size:] == edges[:-size]


# How a document has a symbol or window within its batch: alone, first of several by id, or after a smaller id.
ALONE, FIRST, LATER = range(3)


def _ranks(ids: pa.Array) -> np.ndarray:
    return np.unique(ids.to_numpy(zero_copy_only=False), return_inverse=True)[1]


def _places(rank: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Positions of the different pairs of key and document, and the document's place among those with the key."""
    order = np.lexsort((rank, *keys))
    rank, keys = rank[order], [k[order] for k in keys]
    opens = np.ones(len(order) + 1, bool)
    opens[1:-1] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    fresh = opens[:-1].copy()
    fresh[1:] |= rank[1:] != rank[:-1]
    opens = np.append(opens[:-1][fresh], True)
    place = np.where(opens[:-1], np.where(opens[1:], ALONE, FIRST), LATER)
    return order[fresh], pa.array(place.astype(np.int8))


def _across(*keys: str) -> Window:
    """All that have the same key, but for documents whose batch has settled it.

    Of every batch only the smallest id is compared, so a passage that a large part
    of all documents share brings one row a batch to a task, not one a document.
    """
    return Window.partitionBy(*keys, F.when(F.col("place") == LATER, F.col("doc_id")))


def _name_batches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, limit=4 << 20):
        words, starts, _ = _word_array(utf8(batch.column("text")))
        if len(words) < size:
            continue
        names, inside = _names(words, size), _inside(words, size)
        # Neighbouring windows mostly share their symbol; one row is enough.
        fresh = inside & np.concatenate([[True], (names[1:] != names[:-1]) | ~inside[:-1]])
        at = np.flatnonzero(fresh)
        text = np.searchsorted(starts, at, side="right") - 1
        rows, place = _places(_ranks(batch.column("doc_id"))[text], names[at])
        columns = [batch.column("doc_id").take(pa.array(text[rows])), pa.array(names[at[rows]].view(np.int64)), place]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "name", "place"])


def _sort_out(batches: Iterator[pa.RecordBatch], size: int, digest: bool) -> Iterator[pa.RecordBatch]:
    """Finishes texts without shared symbols; the others keep their text for the comparison."""
    for batch in slices(batches, limit=4 << 20):
        texts = utf8(batch.column("text"))
        shared = batch.column("names").is_valid().to_pylist()
        words = [t.split() for t in texts]
        kept = [None if s else _joined(w, digest) for w, s in zip(words, shared, strict=True)]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(list(map(len, words)), pa.int64()),
                pa.array(kept, pa.string()),
                pa.array([b" ".join(w).decode("utf-8", "replace") if s else None for w, s in zip(words, shared, strict=True)], pa.string()),
                batch.column("names"),
            ],
            ["doc_id", "n_words", "kept", "text", "names"],
        )


def _joined(words: list[bytes], digest: bool) -> str:
    text = b" ".join(words)
    return hashlib.sha256(text).hexdigest() if digest else text.decode("utf-8", "replace")


def _window_batches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Hashes of the windows whose symbol other documents have too."""
    for batch in slices(batches, limit=4 << 20):
        words, starts, _ = _word_array(utf8(batch.column("text")))
        if len(words) < size:
            continue
        at = np.flatnonzero(_inside(words, size))
        names = _names(words, size)[at]
        text = np.searchsorted(starts, at, side="right") - 1
        lists = batch.column("names")
        shared = lists.flatten().to_numpy().view(np.uint64)
        owner = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
        # Text and name in one number; a clash only lets a window through to the comparison.
        hit = np.isin(_mix(names + text.astype(np.uint64)), _mix(shared + owner.astype(np.uint64)))
        at, text = at[hit], text[hit]
        one = _window_hashes(words, size, 101)[at].view(np.int64)
        two = (_window_hashes(words, size, 977)[at] >> np.uint64(32)).astype(np.uint32).view(np.int32)
        rows, place = _places(_ranks(batch.column("doc_id"))[text], one, two)
        columns = [batch.column("doc_id").take(pa.array(text[rows])), pa.array(one[rows]), pa.array(two[rows]), place]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "one", "two", "place"])


def _removal_batches(batches: Iterator[pa.RecordBatch], size: int, digest: bool) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, limit=4 << 20):
        removed, kept = [], []
        for text, seen in zip(utf8(batch.column("text")), batch.column("seen"), strict=True):
            array, _, (words,) = _word_array([text])
            gone = np.zeros(len(array) + 1, np.int64)
            if seen.is_valid and len(array) > size:
                at = np.flatnonzero(np.isin(_window_hashes(array, size, 101).view(np.int64), seen.values.to_numpy()) & _inside(array, size))
                np.add.at(gone, at, 1)
                np.add.at(gone, at + size, -1)
            gone = np.cumsum(gone)[1 : len(words) + 1] > 0
            removed.append(int(gone.sum()))
            kept.append(_joined([w for w, g in zip(words, gone.tolist(), strict=True) if not g], digest))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("n_words"), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            ["doc_id", "n_words", "n_removed", "kept"],
        )


def without_repeats(docs: DataFrame, size: int = WINDOW_WORDS, digest: bool = False, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every text without the words of windows that also start in a document with a smaller id.

    A window is ``size`` consecutive words (runs of characters other than ASCII white
    space). First only the names of high-level symbols are compared across documents
    (see ``_names``); then, for windows whose symbol is shared, 96 bits of hashes of
    their words. So most text, which is unique, sends few and short rows.

    Returns one row per row of ``docs``: doc_id, n_words, n_removed and kept: the
    words left, joined by one space, or their SHA-256 if ``digest``. A null text has
    no words. Rows that repeat an id are one document; rows without an id neither
    lose words nor make others lose any.
    """
    if size <= max(REACH):
        raise ValueError(f"a window needs more than {max(REACH)} words")
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    names = rows.where("doc_id is not null").mapInArrow(partial(_name_batches, size=size), f"doc_id {kind}, name long, place tinyint")
    same = _across("name")
    shared = names.withColumn("shared", (F.col("place") != ALONE) | (F.min("doc_id").over(same) < F.max("doc_id").over(same))).where("shared")
    shared = shared.groupBy("doc_id").agg(F.collect_set("name").alias("names"))
    parts = rows.join(shared, "doc_id", "left").mapInArrow(
        partial(_sort_out, size=size, digest=digest), f"doc_id {kind}, n_words long, kept string, text string, names array<long>"
    )
    parts = stored(parts, "repeat-candidates")

    open_ = parts.where("names is not null")
    windows = open_.select("doc_id", "text", "names").mapInArrow(partial(_window_batches, size=size), f"doc_id {kind}, one long, two int, place tinyint")
    seen = windows.withColumn("first", F.min("doc_id").over(_across("one", "two"))).where((F.col("place") == LATER) | (F.col("doc_id") > F.col("first")))
    seen = seen.groupBy("doc_id").agg(F.collect_set("one").alias("seen"))
    cleaned = open_.select("doc_id", "n_words", "text").join(seen, "doc_id", "left").mapInArrow(
        partial(_removal_batches, size=size, digest=digest), f"doc_id {kind}, n_words long, n_removed long, kept string"
    )
    clean = parts.where("names is null").select("doc_id", "n_words", F.lit(0).cast("long").alias("n_removed"), "kept")
    return clean.unionByName(cleaned)
