"""Toxicity of whole texts: disguised words are restored by a noisy-channel decoder, then the text is scored."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import cycle, groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medallo.llm.arrow import slices, utf8
from medallo.llm.storage import stored

# Letters that digits and signs stand for in disguised words.
LEET = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "¡": "i", "*": "aeiou",
}
MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~“”„«»‘’…¡¿–—"
# Marks before a word; these two signs rather begin it.
OPENING = MARKS.replace("$", "").replace("@", "")
LONG_RUN = re.compile(r"([^\W\d_])\1\1+")
# Costs in nats: a sign read as a letter, a sign left out, a run of one letter written short, and a gap inside a word.
AS_LETTER, LEFT_OUT, SHORTENED, IN_WORD = 1.0, 7.0, 0.5, 4.0
SYMBOLS = 28  # a boundary, a-z, any other letter
WORD_BITS = 20
MIX = 0x9E3779B97F4A7C15
# A word written apart has pieces of at most this length, at most this many, and at least one that is rare as a word.
PIECE, PIECES, RARE = 4, 16, 1e-4
KNOWN = 1e-6  # added to every word's share of all words
UNUSUAL = -math.log(KNOWN)
CACHED_WORDS = 400_000
FEATURE_BITS = 24


def _codes() -> np.ndarray:
    table = np.zeros(256, np.int64)
    for i in range(26):
        table[97 + i] = table[65 + i] = i + 1
    table[128:] = 27
    return table


CODES = _codes()
SYMBOL = CODES.astype(np.uint8).tobytes()
POWER = [pow(1_000_003, i, 1 << 64) for i in range(64)]
POWERS = np.array(POWER, np.uint64)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each letter triple occurs, and each word, by its hashed number."""
    triples, words = np.zeros(SYMBOLS**3, np.int64), np.zeros(1 << WORD_BITS, np.int64)
    for batch in slices(batches, limit=1 << 20):
        text = b"  ".join([b"", *utf8(batch.column("text")), b""])
        codes = CODES[np.frombuffer(text, np.uint8)]
        triples += np.bincount((codes[:-2] * SYMBOLS + codes[1:-1]) * SYMBOLS + codes[2:], minlength=len(triples))
        inside = codes > 0
        starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
        if len(starts):
            place = np.flatnonzero(inside)
            sizes = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1 - starts
            firsts = np.cumsum(sizes) - sizes
            terms = codes[place].astype(np.uint64) * POWERS[(place - np.repeat(starts, sizes)) % len(POWERS)]
            words += np.bincount(_bins(np.add.reduceat(terms, firsts)), minlength=len(words))
    for kind, counts in enumerate((triples, words)):
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), kind)), pa.array(found), pa.array(counts[found])], ["kind", "number", "n"])


def _bins(sums: np.ndarray) -> np.ndarray:
    return ((sums * np.uint64(MIX)) >> np.uint64(64 - WORD_BITS)).astype(np.int64)


@dataclass
class Language:
    """What the texts are like: ``letters`` is the cost in nats of each symbol after two others, ``words`` the share of each word."""

    letters: np.ndarray
    words: np.ndarray

    def share(self, word: str) -> float:
        """How large a part of all words this one is."""
        number = sum(c * p for c, p in zip(word.encode().translate(SYMBOL), cycle(POWER), strict=False)) % (1 << 64)
        return float(self.words[number * MIX % (1 << 64) >> (64 - WORD_BITS)])


def learn_language(docs: DataFrame, text: str = "text") -> Language:
    """Counts the letters and words of all texts; the size of the result depends on the alphabet alone."""
    counts = docs.select(F.col(text).cast("string").alias("text")).mapInArrow(_count_batches, "kind long, number long, n long")
    found = counts.groupBy("kind", "number").agg(F.sum("n").alias("n")).toArrow()
    kind, number, n = (found[c].to_numpy() for c in ("kind", "number", "n"))
    letters, words = np.full(SYMBOLS**3, 0.05), np.zeros(1 << WORD_BITS, np.float32)
    letters[number[kind == 0]] += n[kind == 0]
    words[number[kind == 1]] = n[kind == 1]
    letters = letters.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    pair = letters.sum(axis=0)
    letters = letters + 2 * (pair / pair.sum(axis=1, keepdims=True))[None]
    return Language(-np.log(letters / letters.sum(axis=2, keepdims=True)), words / max(1.0, float(words.sum(dtype=float))))


def restore(word: str, costs: np.ndarray) -> str:
    """The likeliest plain word behind ``word``: the cheapest path through its lattice of readings.

    Each character can be itself, a letter it stands for or a mark to leave out; a run
    of three or more equal letters stands for one or two.
    """
    lattice: list[list[tuple[str, float]]] = []
    for run in re.finditer(r"(.)\1*", word, re.DOTALL):
        char, times = run[1], len(run[0])
        if char.isalpha():
            lattice += [[(char, SHORTENED), (char * 2, SHORTENED)]] if times > 2 else [[(char, 0.0)]] * times
        else:
            lattice += [[(c, AS_LETTER) for c in LEET.get(char, "")] + [("", LEFT_OUT)]] * times
    paths = {(0, 0): (0.0, None)}
    for readings in (*lattice, [(" ", 0.0)]):
        ahead: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for (a, b), (cost, path) in paths.items():
            for reading, price in readings:
                x, y, total = a, b, cost + price
                for char in reading:
                    c = ord(char) - 96 if "a" <= char <= "z" else 27 if char != " " else 0
                    total += costs[x, y, c]
                    x, y = y, c
                if (x, y) not in ahead or total < ahead[x, y][0]:
                    ahead[x, y] = (total, (path, reading) if reading else path)
        paths = ahead
    path, out = min(paths.values(), key=lambda p: p[0])[1], []
    while path:
        path, reading = path
        out.append(reading)
    return "".join(reversed(out)).strip()


def plain_word(word: str, costs: np.ndarray) -> str:
    """The word without the marks around it, restored where it looks disguised."""
    core = word.lstrip(OPENING).rstrip(MARKS)
    if len(core) > 1 and core.isalpha():
        return restore(core, costs) if LONG_RUN.search(core) else core
    return restore(word, costs) if any(c.isalpha() for c in word) or len(word) < 16 else ""


def _features(word: str) -> list[int]:
    """Numbers of the word and its beginnings; insults take endings in many languages."""
    kinds = {"w" + word} | {f"{n}{word[:n]}" for n in (4, 5, 6) if len(word) >= n}
    return [xxhash.xxh32_intdigest(k) >> (32 - FEATURE_BITS) for k in kinds] if word else []


class _Reader:
    """Gives the features of texts; remembers words it has met, up to a number.

    With ``wanted`` features it also reads words written apart, as far as they have some.
    """

    def __init__(self, language: Language, wanted: dict[int, int] | None = None):
        self.language, self.wanted = language, wanted
        self.forget()

    def forget(self) -> None:
        self.met: set[str] = set()
        self.found: dict[str, list[int]] = {}
        self.rare: set[str] = set()
        self.costs: dict[str, float] = {}

    def joined(self, text: str) -> set[str]:
        """Words that gaps part, written in one.

        Every gap in a row of short pieces is a boundary or lies inside a word that
        counts for the score: the cheapest path through the words that these readings
        give decides. Rows of usual words are left alone.
        """
        out = set()
        for short, row in groupby(text.split(), lambda w: len(w) <= PIECE):
            pieces = list(row) if short else []
            if len(pieces) < 2 or self.rare.isdisjoint(pieces):
                continue
            best = [(0.0, 0)]
            for end in range(1, len(pieces) + 1):
                ways = [(best[end - 1][0] + self.costs.get(pieces[end - 1], UNUSUAL), end - 1)]
                word = pieces[end - 1]
                for start in range(end - 2, max(-1, end - PIECES - 1), -1):
                    word = pieces[start] + word
                    self.meet({word})
                    if word in self.found:
                        ways.append((best[start][0] + IN_WORD * (end - start - 1) + self.costs.get(word, UNUSUAL), start))
                best.append(min(ways))
            end = len(pieces)
            while end:
                start = best[end][1]
                if end - start > 1:
                    out.add("".join(pieces[start:end]))
                end = start
        return out

    def meet(self, words: set[str]) -> None:
        for word in words - self.met:
            plain = plain_word(word, self.language.letters)
            numbers = _features(plain)
            if self.wanted is not None:
                numbers = [self.wanted[n] for n in numbers if n in self.wanted]
            if numbers:
                self.found[word] = numbers
            if self.wanted is not None and (numbers or len(word) <= PIECE):
                share = self.language.share(plain)
                self.costs[word] = -math.log(share + KNOWN)
                if share < RARE and len(word) <= PIECE and any(c.isalpha() or c in "$@" for c in word):
                    self.rare.add(word)
        self.met |= words

    def read(self, text: str) -> set[int]:
        text = text.lower()
        words = set(text.split())
        if len(self.met) > CACHED_WORDS:
            self.forget()
        self.meet(words)
        if not self.rare.isdisjoint(words):
            joined = self.joined(text)
            self.meet(joined)
            words |= joined
        return {n for w in self.found.keys() & words for n in self.found[w]}


def _feature_batches(batches: Iterator[pa.RecordBatch], language: Language) -> Iterator[pa.RecordBatch]:
    reader = _Reader(language)
    for batch in slices(batches, limit=1 << 20):
        found = [sorted(reader.read(t or "")) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(found, pa.list_(pa.int32()))], ["label", "features"])


@dataclass
class ToxicityModel:
    """The language of the texts, the known features and their weights; the last weight is the intercept."""

    language: Language
    wanted: dict[int, int]
    weights: np.ndarray

    def scorer(self) -> Callable[[pa.Array], np.ndarray]:
        reader = _Reader(self.language, self.wanted)

        def scores(texts: pa.Array) -> np.ndarray:
            found = [sorted(reader.read(t or "")) for t in texts.to_pylist()]
            logits = np.array([self.weights[-1] + self.weights[f].sum() for f in found])
            return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))

        return scores


def _score_batches(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    scores = model.scorer()
    for batch in slices(batches):
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores(batch.column("text")))], ["doc_id", "score"])


def _clean_batches(batches: Iterator[pa.RecordBatch], model: ToxicityModel, text: str, threshold: float) -> Iterator[pa.RecordBatch]:
    scores = model.scorer()
    for batch in slices(batches, text):
        yield batch.filter(pa.array(scores(batch.column(text)) < threshold))


def _fit(rows: list[tuple[int, list[int]]], size: int, rounds: int = 300) -> np.ndarray:
    """Logistic regression with a ridge penalty; the last weight is the intercept."""
    weights = np.zeros(size + 1)
    if not rows:
        return weights
    truth = np.array([r[0] for r in rows], float)
    column = np.array([f for _, fs in rows for f in (*fs, size)], np.int64)
    row = np.repeat(np.arange(len(rows)), [len(fs) + 1 for _, fs in rows])
    squares = np.full(size + 1, 1e-8)
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(np.bincount(row, weights[column], len(rows)), -30, 30)))
        slope = np.bincount(column, (truth - chance)[row], size + 1) / len(rows) - 2e-5 * weights
        squares += slope**2
        weights += 0.3 * slope / np.sqrt(squares)
    return weights


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    learn_from: Column | None = None,
    max_labelled: int = 12_000,
    max_features: int = 3_000,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Learns what makes a text toxic, as ``labels`` (doc_id, toxic 0/1) marks it.

    The letters and words that restore disguised ones are counted over all texts. The classifier
    learns from at most ``max_labelled`` labelled rows for which ``learn_from`` holds,
    on the ``max_features`` words and word beginnings that set the two classes apart
    most. Without labels every score is 0.5.
    """
    language = learn_language(docs, text)
    known = labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull() & (learn_from if learn_from is not None else F.lit(True)))
    known = known.groupBy(F.col(doc_id).alias("id")).agg(F.max(label).cast("int").alias("label"))
    sample = F.broadcast(known.orderBy(F.xxhash64("id"), "id").limit(max_labelled))  # bounded by max_labelled
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    read = rows.join(sample, F.col("doc_id") == F.col("id")).select("label", "text")
    read = stored(read.mapInArrow(partial(_feature_batches, language=language), "label int, features array<int>"), "toxic-features")

    sizes = {r["label"]: r["count"] for r in read.groupBy("label").count().collect()}
    bad, good = float(max(1, sizes.get(1, 0))), float(max(1, sizes.get(0, 0)))
    each = read.select("label", F.explode("features").alias("feature")).groupBy("feature")
    each = each.agg(F.sum("label").alias("bad"), F.sum(1 - F.col("label")).alias("good")).where("bad + good > 1")
    # Squared difference of the two classes' shares over its variance.
    share = (F.col("bad") + F.col("good")) / F.lit(bad + good)
    gap = F.pow(F.col("bad") / F.lit(bad) - F.col("good") / F.lit(good), 2) / (share * (1 - share) + F.lit(1e-4))
    # As a chi-squared value, 20 hardly arises by chance among many thousand words.
    each = each.withColumn("gap", gap * (bad * good / (bad + good))).where("gap >= 20")
    best = [r[0] for r in each.orderBy(F.desc("gap"), "feature").limit(max_features).select("feature").collect()]
    wanted = {f: i for i, f in enumerate(best)}
    among = F.array(*map(F.lit, best)) if best else F.expr("cast(array() as array<int>)")
    chosen = read.select("label", F.array_intersect("features", among)).collect()
    return ToxicityModel(language, wanted, _fit([(r[0], [wanted[f] for f in r[1]]) for r in chosen], len(best)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How likely each whole text is toxic: one row per row of ``docs`` with doc_id and score from 0 to 1.

    Null and empty texts get the score of a text without any known feature.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(partial(_score_batches, model=model), f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, text: str = "text") -> DataFrame:
    """``docs`` without the texts that score ``threshold`` or more, columns unchanged."""
    return docs.mapInArrow(partial(_clean_batches, model=model, text=text, threshold=threshold), docs.schema)
