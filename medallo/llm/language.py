"""Language of every word of code-switched text, and of the text, by a linear-chain conditional random field."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medallo.llm.arrow import slices

UNKNOWN = "und"
FEATURES = 1 << 16
# A chain is this many consecutive words at most; a longer text is several chains.
CHAIN = 32
# Everything in ASCII but letters parts words.
LETTERS = bytes(c if chr(c).isalpha() or c > 127 else 32 for c in range(256))
CACHED_WORDS = 300_000


def tokens(text: str) -> list[bytes]:
    return text.lower().encode("utf-8", "replace").translate(LETTERS).split()


def word_features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all words one after another, and each word's first position.

    Per word: its pairs and triples of bytes including a mark at either end, which
    also are its short affixes; the first and last four bytes; and the word itself,
    whose weight makes a lexicon.
    """
    flat = np.frombuffer(b"".join(b"\x01\x01" + w + b"\x02\x02" for w in words), np.uint8).astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 4
    starts = np.cumsum(sizes) - sizes
    ends = starts + sizes
    pairs = flat * np.uint64(257) + np.append(flat[1:], np.uint64(0))
    triples = pairs * np.uint64(257) + np.append(flat[2:], np.zeros(2, np.uint64))
    triples = triples[: len(flat)]
    fours = triples * np.uint64(257) + np.append(flat[3:], np.zeros(3, np.uint64))[: len(flat)]
    whole = np.add.reduceat(_scramble(triples + (np.arange(len(flat)) - np.repeat(starts, sizes)).astype(np.uint64) * np.uint64(1 << 40)), starts)
    # Slots: the pairs and triples from each position but the last three, then both affixes and the word.
    n = sizes - 3
    out = np.empty(int((2 * n + 3).sum()), np.uint64)
    begin = np.cumsum(2 * n + 3) - (2 * n + 3)
    offset = np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n)
    source, at = np.repeat(starts, n) + offset, np.repeat(begin, n) + 2 * offset
    out[at], out[at + 1] = _scramble(pairs[source] + np.uint64(1 << 50)), _scramble(triples[source] + np.uint64(2 << 50))
    last = begin + 2 * n
    out[last], out[last + 1] = _scramble(fours[starts + 1] + np.uint64(3 << 50)), _scramble(fours[ends - 5] + np.uint64(4 << 50))
    out[last + 2] = _scramble(whole)
    return (out >> np.uint64(48)).astype(np.int64) % FEATURES, begin


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)


@dataclass
class ChainModel:
    """Weights of the features and of moving from one language to the next."""

    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray

    def scores(self, words: list[bytes]) -> np.ndarray:
        features, begin = word_features(words)
        return np.add.reduceat(self.weights[features], begin, axis=0)


def marginals(scores: np.ndarray, valid: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains (n, words, languages): each word's probabilities, and expected moves."""
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    move = np.exp(moves)
    n, length, k = local.shape
    ahead, back = np.empty_like(local), np.ones_like(local)
    ahead[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, length):
        step = (ahead[:, t - 1] @ move) * local[:, t]
        ahead[:, t] = step / step.sum(axis=1, keepdims=True)
    for t in range(length - 2, -1, -1):
        step = (back[:, t + 1] * local[:, t + 1]) @ move.T
        back[:, t] = np.where(valid[:, t + 1, None], step / step.sum(axis=1, keepdims=True), 1.0)
    both = ahead * back
    both /= both.sum(axis=2, keepdims=True)
    return both, _expected_moves(ahead, back * local, move, valid) if n else np.zeros((k, k))


def _expected_moves(ahead: np.ndarray, after: np.ndarray, move: np.ndarray, valid: np.ndarray) -> np.ndarray:
    a, b = ahead[:, :-1][valid[:, 1:]], after[:, 1:][valid[:, 1:]]
    total = np.einsum("ni,ij,nj->n", a, move, b)
    return np.einsum("ni,nj->ij", a / total[:, None], b) * move


def train(samples: list[tuple[str, str]], rounds: int = 40, chains: int = 4000, seed: int = 1) -> ChainModel:
    """Fits a model to texts of known language.

    Chains join half-length spans of two random texts, so that languages change
    within some of them, as they do in code-switched text.
    """
    languages = sorted({lang for _, lang in samples})
    if len(languages) < 2:
        return ChainModel(languages, np.zeros((FEATURES, max(1, len(languages)))), np.zeros((max(1, len(languages)),) * 2))
    half, random = CHAIN // 2, np.random.default_rng(seed)
    spans: list[list[tuple[list[bytes], int]]] = [[] for _ in languages]
    for text, lang in samples:
        words, k = tokens(text), languages.index(lang)
        spans[k] += [(words[i : i + half], k) for i in range(0, len(words), half)]
    spans = [s for s in spans if s]
    picks = [s[i] for s in spans for i in random.integers(0, len(s), 2 * chains // len(spans))]
    random.shuffle(picks)
    vocabulary: dict[bytes, int] = {}
    word = np.zeros((len(picks) // 2, CHAIN), np.int64)
    label = np.zeros_like(word)
    valid = np.zeros(word.shape, bool)
    for row in range(len(word)):
        at = 0
        for words, k in picks[2 * row : 2 * row + 2]:
            word[row, at : at + len(words)] = [vocabulary.setdefault(w, len(vocabulary)) for w in words]
            label[row, at : at + len(words)], valid[row, at : at + len(words)] = k, True
            at += len(words)
    features, begin = word_features(list(vocabulary))
    owner = np.repeat(np.arange(len(begin)), np.diff(np.append(begin, len(features))))
    k = len(languages)
    weights, moves = np.zeros((FEATURES, k)), np.zeros((k, k))
    squares, move_squares = np.full(weights.shape, 1e-6), np.full(moves.shape, 1e-6)
    truth = np.eye(k)[label]
    seen = np.zeros((k, k))
    np.add.at(seen, (label[:, :-1][valid[:, 1:]], label[:, 1:][valid[:, 1:]]), 1)
    for _ in range(rounds):
        scores = np.add.reduceat(weights[features], begin, axis=0)
        chance, expected = marginals(scores[word], valid, moves)
        miss = (truth - chance)[valid]
        of = word[valid]
        by_word = np.stack([np.bincount(of, miss[:, j], len(begin)) for j in range(k)], axis=1)
        slope = np.stack([np.bincount(features, by_word[owner, j], FEATURES) for j in range(k)], axis=1) / len(word) - 1e-5 * weights
        squares += slope**2
        weights += 0.3 * slope / np.sqrt(squares)
        slope = (seen - expected) / len(word) - 1e-3 * moves
        move_squares += slope**2
        moves += 0.3 * slope / np.sqrt(move_squares)
    return ChainModel(languages, weights, moves)


def training_sample(docs: DataFrame, per_language: int, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> list[tuple[str, str]]:
    """About ``per_language`` texts of each language, drawn by a hash of the id."""
    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    counts = {r[0]: r[1] for r in known.groupBy(lang).count().collect()}
    if not counts:
        return []
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_language / n))]), F.col(lang))
    draw = F.pmod(F.xxhash64(F.col(doc_id), F.lit(5)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    rows = known.where(draw < share).select(text, lang).limit(2 * per_language * len(counts))
    return [(r[0], r[1]) for r in rows.collect()]


def _label_batches(batches: Iterator[pa.RecordBatch], model: ChainModel, by_word: bool) -> Iterator[pa.RecordBatch]:
    known: dict[bytes, int] = {}
    k = len(model.languages)
    table = np.empty((0, k))
    for batch in slices(batches, limit=2 << 20):
        texts = batch.column("text").to_pylist()
        words = [tokens(t or "") for t in texts]
        if len(known) > CACHED_WORDS:
            known, table = {}, table[:0]
        new = list(set().union(*words).difference(known))
        if new and k:
            known.update(zip(new, range(len(known), len(known) + len(new)), strict=True))
            table = np.concatenate([table, model.scores(new)])
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        chains = -(-sizes // CHAIN)
        first = np.cumsum(chains) - chains
        owner = np.repeat(np.arange(len(words)), sizes)
        at = np.repeat(first * CHAIN - np.cumsum(sizes) + sizes, sizes) + np.arange(len(owner))
        total = int(chains.sum())
        scores, valid = np.zeros((total * CHAIN, k)), np.zeros(total * CHAIN, bool)
        lettered = np.array([bool(w) and any(map(str.isalpha, t)) for w, t in zip(words, texts, strict=True)], bool)
        if total and k:
            scores[at] = table[np.fromiter((known[w] for ws in words for w in ws), np.int64, len(owner))]
            valid[at] = True
            chance = marginals(scores.reshape(total, CHAIN, k), valid.reshape(total, CHAIN), model.moves)[0].reshape(-1, k)[at]
        else:
            chance = np.zeros((len(owner), k))
        mean = np.stack([np.bincount(owner, chance[:, j], len(words)) for j in range(k)], axis=1) / np.maximum(sizes, 1)[:, None] if k else np.zeros((len(words), 1))
        top = mean.argmax(axis=1)
        names = [*model.languages, UNKNOWN] if k else [UNKNOWN]
        columns = [
            batch.column("doc_id"),
            pa.array([names[j] if has and k else UNKNOWN for j, has in zip(top.tolist(), lettered.tolist(), strict=True)], pa.string()),
            pa.array(np.where(lettered, np.clip(mean[np.arange(len(words)), top], 0, 1), 0.0)),
        ]
        if by_word:
            ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
            columns.append(pa.ListArray.from_arrays(ends, pa.array([names[j] for j in chance.argmax(axis=1).tolist()] if k else [], pa.string())))
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "word_langs"][: len(columns)])


def label_languages(
    docs: DataFrame, learn_from: Column, per_language: int = 500, by_word: bool = False, doc_id: str = "doc_id", text: str = "text", lang: str = "lang"
) -> DataFrame:
    """The language of every text, from the languages of its words.

    The model learns from about ``per_language`` texts of each language among the
    rows where ``learn_from`` holds. Then every word of every text gets a probability
    for each language from its chain; the text's language is the one with the highest
    mean, and the mean is its score.

    Returns one row per row of ``docs``: doc_id, lang_pred, score and, if asked for,
    word_langs (one per word). A null text or one without a letter is ``und`` with
    score 0, as is every text when no row can be learned from.
    """
    model = train(training_sample(docs.where(learn_from), per_language, doc_id, text, lang))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double" + ", word_langs array<string>" * by_word
    return rows.mapInArrow(partial(_label_batches, model=model, by_word=by_word), schema)
