"""Near-duplicate documents by SimHash fingerprints, found with Golay-code fuzzy hashing."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medallo.llm.arrow import slices, utf8
from medallo.llm.components import connected_components, local_roots
from medallo.llm.storage import keep_rows, row_key, stored

SHINGLE_WORDS = 3
MAX_BITS = 3
# Fingerprints compared with each other in one piece of a large bucket: twice this number.
BLOCK = 1024
# Generator polynomial of the perfect binary Golay code [23, 12, 7].
GOLAY = 0b101011100011


def fingerprints(texts: list[bytes], words: int = SHINGLE_WORDS) -> np.ndarray:
    """64-bit SimHash of each UTF-8 text; a bit is set if over half the shingle hashes set it.

    A-Z is lower-cased, words are runs of characters other than ASCII white space,
    shingles of ``words`` words count as often as they occur, a text with fewer
    words is one shingle, and a text without words has fingerprint zero.
    """
    out = np.zeros(len(texts), np.uint64)
    for i, text in enumerate(texts):
        tokens = text.lower().split()
        if not tokens:
            continue
        if len(tokens) <= words:
            out[i] = xxhash.xxh64_intdigest(b" ".join(tokens), 42)
            continue
        n = len(tokens) - words + 1
        shingles = map(b" ".join, zip(*(tokens[k:] for k in range(words)), strict=False))
        out[i] = _majority(np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, n))
    return out


def _majority(hashes: np.ndarray) -> int:
    """Counts the 64 bits in byte lanes, 255 hashes at a time, so that no lane overflows."""
    lanes = np.uint64(0x0101010101010101)
    starts = np.arange(0, len(hashes), 255)
    bits = 0
    for k in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(k)) & lanes, starts)
        counts = sums.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
        for byte in np.flatnonzero(2 * counts > len(hashes)).tolist():
            bits |= 1 << (8 * byte + k)
    return bits


@lru_cache(maxsize=1)
def _golay() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Syndromes of the low 12 and high 11 bits, and per syndrome the error patterns to codewords nearby.

    Every word of 23 bits is within 3 bits of one codeword. Words 3 bits away have
    five more codewords at 4 bits: with these, any two words that differ in one bit
    share a codeword.
    """
    syndromes = np.zeros(1 << 23, np.int16)
    power, single = 1, []
    for _ in range(23):
        single.append(power)
        power <<= 1
        if power >> 11:
            power ^= GOLAY
    for i, s in enumerate(single):
        syndromes[1 << i : 2 << i] = syndromes[: 1 << i] ^ s
    patterns = np.full((2048, 6), -1, np.int64)
    filled = np.zeros(2048, int)
    for weight in range(5):
        for bits in combinations(range(23), weight):
            pattern = sum(1 << b for b in bits)
            s = syndromes[pattern]
            patterns[s, filled[s]] = pattern
            filled[s] += 1
    return syndromes[: 1 << 12].copy(), syndromes[:: 1 << 12].copy(), patterns, filled


def codewords(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices (12 bits) of the codewords near each 23-bit segment, and the segment's position for each."""
    low, high, patterns, filled = _golay()
    syndrome = low[segments & 0xFFF] ^ high[segments >> 12]
    row = np.repeat(np.arange(len(segments)), filled[syndrome])
    nth = np.arange(len(row)) - np.repeat(np.cumsum(filled[syndrome]) - filled[syndrome], filled[syndrome])
    return (segments[row] ^ patterns[syndrome[row], nth]) >> 11, row


def bucket_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys such that fingerprints at most 3 bits apart share one, and the fingerprint's position for each.

    Of four blocks of 16 bits, one has no error. The other 48 bits form two segments
    of 24, of which one has at most one error; its first 23 bits are decoded to
    nearby codewords. A key is the clean block with a codeword's index.
    """
    keys, rows = [], []
    blocks = [((prints >> np.uint64(16 * b)) & np.uint64(0xFFFF)).astype(np.int64) for b in range(4)]
    for clean in range(4):
        a, b, c = (blocks[k] for k in range(4) if k != clean)
        for half, segment in enumerate((a << 8 | b >> 8, (b & 0xFF) << 16 | c)):
            index, row = codewords(segment & 0x7FFFFF)
            keys.append((2 * clean + half) << 28 | blocks[clean][row] << 12 | index)
            rows.append(row)
    return np.concatenate(keys), np.concatenate(rows)


def _fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        prints = pa.array(fingerprints(utf8(batch.column("text"))).view(np.int64))
        yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("doc_id"), prints], ["key", "doc_id", "print"])


def _key_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column("print").to_numpy()
        keys, rows = bucket_keys(prints.view(np.uint64))
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(prints[rows])], ["bucket", "print"])


def _bucket_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within runs of equal (bucket, i, j) in sorted batches: a forest of each run, not all its pairs."""
    kept = None
    for batch in _then_none(batches):
        rows = kept if batch is None else np.stack([batch.column(n).to_numpy() for n in ("bucket", "i", "j", "print")])
        if batch is not None and kept is not None:
            rows = np.concatenate([kept, rows], axis=1)
        if rows is None or not rows.shape[1]:
            continue
        run = np.concatenate([[0], np.cumsum((rows[:3, 1:] != rows[:3, :-1]).any(axis=0))])
        end = len(run) if batch is None else int(np.searchsorted(run, run[-1]))  # the last run may go on
        kept = rows[:, end:]
        u, v = _forest(rows[3, :end].view(np.uint64), run[:end])
        yield pa.RecordBatch.from_arrays([pa.array(rows[3, u]), pa.array(rows[3, v])], ["u", "v"])


def _then_none(batches: Iterator) -> Iterator:
    yield from batches
    yield None


def _forest(prints: np.ndarray, run: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    n, step, found, held = len(prints), 0, [], 0
    root = np.arange(n)
    while True:
        step += 1
        same = np.flatnonzero(run[step:] == run[: n - step]) if step < n else np.empty(0, int)
        near = same[np.bitwise_count(prints[same] ^ prints[same + step]) <= MAX_BITS]
        found.append((near, near + step))
        held += len(near)
        if held > 1_000_000 or not len(same):
            a, b = (np.concatenate([p[k] for p in found] + [(np.arange(n), root)[k]]) for k in (0, 1))
            root, found, held = local_roots(n, a, b), [], 0
        if not len(same):
            linked = np.flatnonzero(root != np.arange(n))
            return linked, root[linked]


def _links(prints: DataFrame) -> DataFrame:
    """Links (u, v) between different fingerprints, enough to connect all that are at most 3 bits apart."""
    keys = prints.select("print").mapInArrow(_key_batches, "bucket long, print long")
    full = stored(keys.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "buckets")
    parts = F.ceil(F.col("n") / BLOCK)
    own = F.pmod(F.xxhash64("print"), parts)
    # A large bucket is cut into blocks, and every pair of blocks is a piece of its own.
    pieces = (
        keys.join(full, "bucket")
        .select("bucket", "print", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("other"))
        .select("bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "print")
    )
    sorted_pieces = pieces.repartition("bucket", "i", "j").sortWithinPartitions("bucket", "i", "j")
    return sorted_pieces.mapInArrow(_bucket_links, "u long, v long")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of documents linked by fingerprints that differ in at most 3 of 64 bits.

    Returns one row per row of ``docs``: key (see ``row_key``), doc_id, print (the
    fingerprint), component_id: the smallest id reachable over links, null only if
    the group has no id. A null or empty text has fingerprint zero and links like
    any other. Equal fingerprints are compared once, whatever their number.
    """
    rows = docs.select(row_key(doc_id, text).alias("key"), F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    key = rows.schema["key"].dataType.simpleString()
    rows = stored(rows.mapInArrow(_fingerprint_batches, f"key {key}, doc_id {rows.schema['doc_id'].dataType.simpleString()}, print long"), "prints")
    prints = stored(rows.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-prints")
    roots = connected_components(_links(prints))
    prints = prints.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    smallest = prints.groupBy("root").agg(F.min("first").alias("component_id"))
    named = stored(prints.select("print", "root").join(smallest, "root").select("print", "component_id"), "components")
    return rows.join(named, "print", "left").select("key", "doc_id", "print", "component_id")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with the row of the smallest id of each group, columns unchanged.

    Rows without an id stay unless their group has a row with one.
    """
    groups = near_duplicates(docs)
    return keep_rows(docs, groups.select("key", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))
