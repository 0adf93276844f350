"""SentencePiece encoding and decoding with vectorised merge rounds over flat symbol arrays."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medallo.llm.arrow import slices

SPACE = "▁"
NEVER = np.iinfo(np.int64).max
CACHED_WORDS = 300_000
# Longer words whose merges wait for each other leave the common rounds.
LONG_WORD = 256


class PieceModel:
    """The pieces of a byte-pair model with byte fallback, and the ranks of their merges."""

    def __init__(self, model: bytes):
        import sentencepiece

        own = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = own.get_piece_size()
        ids = range(self.size)
        byte_ids = [i for i in ids if own.is_byte(i)]
        if len(byte_ids) != 256:
            raise ValueError("the model has no byte pieces to fall back on")
        self.byte_ids = np.array(byte_ids)
        normal = {own.id_to_piece(i): i for i in ids if not (own.is_byte(i) or own.is_control(i) or own.is_unknown(i))}
        scores = {p: own.get_score(i) for p, i in normal.items()}
        order = {s: r for r, s in enumerate(sorted(set(scores.values()), reverse=True))}

        chars = sorted((ord(p), i) for p, i in normal.items() if len(p) == 1)
        self.chars, self.char_ids = (np.array(x) for x in zip(*chars, strict=True))
        # Symbols that are no piece are numbered after the pieces by code point.
        self.base = self.size + 0x110000
        pairs = sorted(
            (normal[p[:k]] * self.base + normal[p[k:]], i, order[scores[p]])
            for p, i in normal.items() for k in range(1, len(p)) if p[:k] in normal and p[k:] in normal
        )
        self.pairs, self.merged, self.ranks = (np.array(x) for x in zip(*pairs, strict=True))
        # Merging all equal pairs of a word at once is safe if no merge with the new piece comes before it.
        rank = np.full(self.size, -1)
        rank[self.merged] = self.ranks
        soonest = np.full(self.size, NEVER)
        np.minimum.at(soonest, self.pairs // self.base, self.ranks)
        np.minimum.at(soonest, self.pairs % self.base, self.ranks)
        self.safe = soonest > rank

        surface = [b"" if own.is_control(i) else " ⁇ ".encode() if own.is_unknown(i) else own.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        for value, i in enumerate(byte_ids):
            surface[i] = bytes([value])
        self.surface_len = np.array([len(s) for s in surface])
        self.surface_at = np.cumsum(self.surface_len) - self.surface_len
        self.surface = np.frombuffer(b"".join(surface), np.uint8)

    def _lookup(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = left * self.base + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.ranks[at], NEVER), self.merged[at]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all ``words`` one after another, and each word's number of ids.

        Each round finds every word's best pair, merges its leftmost occurrences in
        all words at once and closes the gaps; words without a pair leave. So do long
        words in which each merge decides the next, such as thousands of spaces: those
        take one merge at a time from a heap, not one a round.
        """
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        at = np.minimum(np.searchsorted(self.chars, points), len(self.chars) - 1)
        symbols = np.where(self.chars[at] == points, self.char_ids[at], self.size + points)
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        rank, merged = self._pairs_at(symbols, word, np.arange(len(symbols)))
        done = []
        while len(symbols):
            starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(word))))
            over = best == NEVER
            done.append((word[over], symbols[over]))
            symbols, word, rank, merged, best = (x[~over] for x in (symbols, word, rank, merged, best))
            hits = np.flatnonzero(rank == best)
            if not len(hits):
                break
            first = np.concatenate([[True], word[hits[1:]] != word[hits[:-1]]])
            # Of overlapping hits in a row, every other one is taken from the left.
            head = np.concatenate([[True], np.diff(hits) != 1])
            turn = np.arange(len(hits)) - np.maximum.accumulate(np.where(head, np.arange(len(hits)), 0))
            risky = np.zeros(len(hits), bool)
            unsafe = ~self.safe[merged[hits]]
            if unsafe.any():
                risky = np.isin(word[hits], word[hits[unsafe]])
                long = np.bincount(word[hits[risky]], minlength=len(words)) > 0
                long &= np.bincount(word, minlength=len(words)) > LONG_WORD
                if long.any():
                    for w in np.flatnonzero(long):
                        ids = self._merge_in_order(symbols[slice(*np.searchsorted(word, [w, w + 1]))])
                        done.append((np.full(len(ids), w), ids))
                    symbols, word, rank, merged = (x[~long[word]] for x in (symbols, word, rank, merged))
                    continue
            hits = hits[np.where(risky, first, turn % 2 == 0)]
            symbols[hits] = merged[hits]
            stays = np.ones(len(symbols), bool)
            stays[hits + 1] = False
            changed = np.zeros(len(symbols), bool)
            changed[hits] = True
            symbols, word, rank, merged, changed = (x[stays] for x in (symbols, word, rank, merged, changed))
            changed[:-1] |= changed[1:]
            spots = np.flatnonzero(changed)
            rank[spots], merged[spots] = self._pairs_at(symbols, word, spots)
        word, symbols = (np.concatenate([d[k] for d in done]) if done else np.empty(0, np.int64) for k in (0, 1))
        order = np.argsort(word, kind="stable")
        return self._with_bytes(symbols[order], word[order], len(words))

    def _merge_in_order(self, symbols: np.ndarray) -> np.ndarray:
        """The pieces of one word by single merges, the best pair's leftmost occurrence first."""
        own, n = symbols.tolist(), len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        ranks, merged = self._lookup(symbols[:-1], symbols[1:])
        known: dict[tuple[int, int], tuple[int, int]] = {}
        heap = [(r, i, own[i], own[i + 1], m) for i, (r, m) in enumerate(zip(ranks.tolist(), merged.tolist(), strict=True)) if r != NEVER]
        heapify(heap)
        while heap:
            _, i, left, right, piece = heappop(heap)
            j = after[i]
            if own[i] != left or j == n or own[j] != right:
                continue
            own[i], own[j], after[i] = piece, -1, after[j]
            if after[j] < n:
                before[after[j]] = i
            for a in (before[i], i):
                b = after[a] if a >= 0 else n
                if b < n:
                    pair = own[a], own[b]
                    if pair not in known:
                        known[pair] = tuple(int(x[0]) for x in self._lookup(*(np.array([p]) for p in pair)))
                    if known[pair][0] != NEVER:
                        heappush(heap, (known[pair][0], a, *pair, known[pair][1]))
        return np.array([s for s in own if s >= 0], np.int64)

    def _pairs_at(self, symbols: np.ndarray, word: np.ndarray, spots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        after = np.minimum(spots + 1, len(symbols) - 1)
        rank, merged = self._lookup(symbols[spots], symbols[after])
        return np.where((after > spots) & (word[after] == word[spots]), rank, NEVER), merged

    def _with_bytes(self, symbols: np.ndarray, word: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Symbols that are no piece become the ids of their UTF-8 bytes."""
        times = np.ones(len(symbols), np.int64)
        strange = symbols >= self.size
        points, which = np.unique(symbols[strange] - self.size, return_inverse=True)
        spelled = [np.frombuffer(chr(p).encode("utf-8", "replace"), np.uint8) for p in points.tolist()]
        times[strange] = np.array([len(s) for s in spelled], np.int64)[which] if len(points) else 1
        out = np.repeat(symbols, times)
        if len(points):
            ends = np.cumsum(times)
            at = ends[strange] - times[strange]
            for k, s in enumerate(spelled):
                out[at[which == k][:, None] + np.arange(len(s))] = self.byte_ids[s]
        return out, np.bincount(np.repeat(word, times), minlength=n)

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 bytes of the texts whose ids end at ``ends``, and the texts' ends in them.

        The space that encoding puts before a text is taken off again.
        """
        sizes = self.surface_len[ids]
        stops = np.cumsum(sizes)
        out = self.surface[np.repeat(self.surface_at[ids] - stops + sizes, sizes) + np.arange(stops[-1] if len(ids) else 0)]
        text_ends = np.concatenate([[0], stops])[ends]
        begins = np.concatenate([[0], text_ends[:-1]]).astype(np.int64)
        full = begins < text_ends
        spaced = begins[full][out[begins[full]] == 32]
        keep = np.ones(len(out), bool)
        keep[spaced] = False
        return out[keep], text_ends - np.searchsorted(spaced, text_ends)


@lru_cache(maxsize=2)
def _loaded(model: bytes) -> PieceModel:
    return PieceModel(model)


def _segments(text: str) -> list[str]:
    """The text cut before each space that follows another character; no piece crosses such a cut.

    The text's own first space and the one put before it are left off.
    """
    text = text.replace(SPACE, " ")
    if "  " not in text and text[:1] != " ":
        return text.split(" ") if text else []
    return [m[1:] for m in re.findall(" +[^ ]*", " " + text)]


def _encode_batches(batches: Iterator[pa.RecordBatch], model: bytes, decoded: bool) -> Iterator[pa.RecordBatch]:
    pieces = _loaded(model)
    known: dict[str, int] = {}
    flat, starts, counts = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in slices(batches, limit=4 << 20):
        texts = [_segments(t or "") for t in batch.column("text").to_pylist()]
        if len(known) > CACHED_WORDS:
            known, flat, starts, counts = {}, flat[:0], starts[:0], counts[:0]
        new = list(set().union(*texts).difference(known)) if texts else []
        if new:
            ids, sizes = pieces.encode_words([SPACE + w.replace(" ", SPACE) for w in new])
            known.update(zip(new, range(len(known), len(known) + len(new)), strict=True))
            starts = np.concatenate([starts, len(flat) + np.cumsum(sizes) - sizes])
            counts = np.concatenate([counts, sizes])
            flat = np.concatenate([flat, ids.astype(np.int32)])
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        words = np.fromiter((known[w] for t in texts for w in t), np.int64, int(lengths.sum()))
        sizes = counts[words]
        stops = np.cumsum(sizes)
        ids = flat[np.repeat(starts[words] - stops + sizes, sizes) + np.arange(stops[-1] if len(stops) else 0)]
        ends = np.concatenate([[0], stops])[np.cumsum(lengths)]
        columns = [batch.column("doc_id"), pa.ListArray.from_arrays(_offsets(ends), pa.array(ids, pa.int32()))]
        if decoded:
            out, text_ends = pieces.decode(ids, ends)
            columns.append(pa.StringArray.from_buffers(len(texts), _offsets(text_ends).buffers()[1], pa.py_buffer(out)))
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "tokens", "decoded"][: len(columns)])


def _offsets(ends: np.ndarray) -> pa.Array:
    return pa.array(np.concatenate([[0], ends]).astype(np.int32))


def default_model() -> str:
    """The model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode(docs: DataFrame, model_path: str | None = None, decoded: bool = False, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Piece ids of every text, equal to the sentencepiece library's, without begin or end ids.

    Returns one row per row of ``docs``: doc_id, tokens (array of int) and, if asked
    for, ``decoded``: the text the ids decode to. A null or empty text has no ids. The
    model must be byte-pair encoding with byte fallback and no text normalisation; its
    file is read once and travels with the tasks.
    """
    with open(model_path or default_model(), "rb") as file:
        model = file.read()
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, tokens array<int>" + ", decoded string" * decoded
    return rows.mapInArrow(partial(_encode_batches, model=model, decoded=decoded), schema)
