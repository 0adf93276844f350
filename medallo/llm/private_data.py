"""Personal data in text: plain patterns, and a span classifier trained by weak supervision."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medallo.llm.arrow import slices

PLAIN = ("email", "ip", "card", "phone")
# Kinds that only the classifier reports: credentials and other personal numbers.
LEARNED = ("secret", "number")
SPANS = "array<struct<kind:string,start:int,end:int>>"

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
DIGIT = re.compile("[0-9]")
# Possessive repeats: none of these patterns gains by giving characters back.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Candidates: unbroken strings of letters with digits, and whole chains of digits that no letter follows.
SECRET = re.compile(r"(?<![A-Za-z0-9_/+.@-])(?=[A-Za-z_/+-]*+[0-9])(?=[0-9_/+-]*+[A-Za-z])[A-Za-z0-9_/+-]{10,}+(?!@|\.\w)")
CHAIN = re.compile(r"(?<![\w.+])\(?[0-9](?:[ ().-]{0,2}[0-9])*+")
LETTER = re.compile(r"\w")
CHAIN_DIGITS = 7

# Words that announce a value of each kind.
ANNOUNCED = {
    "secret": ("password", "passwort", "passwd", "pwd", "token", "secret", "key", "auth", "login", "credential", "contraseña", "mot de passe"),
    "number": ("phone", "tel", "call", "mobile", "fax", "ssn", "passport", "iban", "account", "card", "konto", "cuenta", "compte"),
}
KNOWN_FORM = {
    "secret": re.compile(r"(?:AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_\w{20,}|[0-9a-f]{16,}|sk[-_]\w{16,}"),
    "number": re.compile(r"\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4}"),
}


# How a labeler is believed to sign personal spans (-, 0, +) before any counts; for others it is reversed.
BELIEF = (0.1, 0.4, 0.5)


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [d * 2 - 9 * (d > 4) for d in values[1::2]]) % 10 == 0


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the plain patterns by start, then in the order of ``PLAIN``."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            found.append(("email", start, free))
        at = text.find("@", max(at + 1, free))
    if DIGIT.search(text):
        for m in ADDRESS.finditer(text):
            if all(len(part.lstrip("0")) < 4 and int(part[-4:]) < 256 for part in m[0].split(".")):
                found.append(("ip", *m.span()))
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", *m.span()))
        if "+" in text:
            for m in PHONE.finditer(text):
                if 10 <= sum(map(str.isdigit, m[0])) <= 15:
                    found.append(("phone", *m.span()))
    return sorted(found, key=lambda s: (s[1], PLAIN.index(s[0])))


def candidates(text: str, taken: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Spans outside ``taken`` that the labelers vote on."""
    if not DIGIT.search(text):
        return []
    found = [("number", *m.span()) for m in CHAIN.finditer(text) if sum(map(str.isdigit, m[0])) >= CHAIN_DIGITS and not LETTER.match(text, m.end())]
    found += [("secret", *m.span()) for m in SECRET.finditer(text)]
    starts = sorted(s for _, s, _ in taken)
    # Where the spans that begin up to each start reach.
    reach = [0, *accumulate((e for _, _, e in sorted(taken, key=lambda t: t[1])), max)]
    return [(kind, start, end) for kind, start, end in found if reach[bisect_left(starts, end)] <= start]


def votes(text: str, kind: str, start: int, end: int) -> str:
    """One sign per labeler: + for personal, - against, 0 for no opinion.

    A pattern, a gazetteer of announcing words, the assignment before the span, the
    mix of characters, and the words around it.
    """
    value, before = text[start:end], text[max(0, start - 24) : start].lower()
    known = "+" if KNOWN_FORM[kind].fullmatch(value) else "0"
    announced = "+" if any(w in before for w in ANNOUNCED[kind]) else "-" if kind == "number" else "0"
    assigned = "+" if re.search(r"[=:]\s*[\"']?$", before) else "0"
    digits = sum(map(str.isdigit, value)) / len(value)
    if kind == "secret":
        mixed = "+" if len(set(value)) >= 8 and 0.15 < digits < 0.95 else "-"
    else:
        mixed = "+" if 9 <= digits * len(value) <= 13 else "-"
    around = text[end : end + 1]
    return known + announced + assigned + mixed + ("-" if around in "=/_" and around else "0")


def _vote_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: Counter = Counter()
    for batch in slices(batches):
        for text in batch.column("text").to_pylist():
            if text:
                seen.update((kind, votes(text, kind, a, b)) for kind, a, b in candidates(text, plain_spans(text)))
    yield pa.RecordBatch.from_arrays([pa.array([k[i] for k in seen], pa.string()) for i in (0, 1)] + [pa.array(list(seen.values()), pa.int64())], ["kind", "votes", "n"])


def _estimate(patterns: dict[str, int], rounds: int = 50) -> dict[str, float]:
    """Chance that spans with each pattern of votes are personal.

    Expectation-maximisation finds how often each labeler gives each sign for personal
    and for other spans, starting from the majority. A logistic classifier on the signs
    is then trained on these chances; it also weighs signs that depend on each other.
    """
    names = list(patterns)
    n = np.array([patterns[p] for p in names], float)
    signs = np.array([["-0+".index(s) for s in p] for p in names])
    chance = np.clip(0.5 + 0.2 * (signs - 1).sum(axis=1), 0.05, 0.95)
    each = np.arange(signs.shape[1])
    for _ in range(rounds):
        logs = []
        for share, belief in ((n * chance, BELIEF), (n * (1 - chance), BELIEF[::-1])):
            rates = np.tile(np.array(belief) * n.sum() / 2, (signs.shape[1], 1))
            for j in each:
                rates[j] += np.bincount(signs[:, j], share, 3)
            logs.append(np.log(rates / rates.sum(axis=1, keepdims=True))[each, signs].sum(axis=1) + np.log(share.sum() + 1))
        chance = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -30, 30)))
    inputs = np.hstack([np.eye(3)[signs].reshape(len(names), -1), np.ones((len(names), 1))])
    weights, weigh = np.zeros(inputs.shape[1]), n / n.sum()
    for _ in range(2000):
        guess = 1 / (1 + np.exp(-inputs @ weights))
        weights += 2 * (inputs.T @ (weigh * (chance - guess)) - 1e-4 * weights)
    return dict(zip(names, (1 / (1 + np.exp(-inputs @ weights))).tolist(), strict=True))


def learn_spans(docs: DataFrame, text: str = "text") -> dict[str, dict[str, float]]:
    """Per learned kind, the chance that a span with a pattern of votes is personal.

    Counts the patterns of all texts; there are at most 243 per kind.
    """
    seen = docs.select(F.col(text).cast("string").alias("text")).mapInArrow(_vote_batches, "kind string, votes string, n long")
    counts: dict[str, dict[str, int]] = {kind: {} for kind in LEARNED}
    for kind, pattern, n in seen.groupBy("kind", "votes").agg(F.sum("n")).collect():
        counts[kind][pattern] = n
    return {kind: _estimate(patterns) if patterns else {} for kind, patterns in counts.items()}


def _span_batches(batches: Iterator[pa.RecordBatch], chances: dict[str, dict[str, float]], threshold: float) -> Iterator[pa.RecordBatch]:
    order = {kind: i for i, kind in enumerate(PLAIN + LEARNED)}
    kind_of = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for batch in slices(batches):
        rows = []
        for text in batch.column("text").to_pylist():
            text = text or ""
            spans = plain_spans(text)
            more = [c for c in candidates(text, spans) if chances[c[0]].get(votes(text, *c), 0.0) >= threshold]
            spans = sorted(spans + more, key=lambda s: (s[1], order[s[0]])) if more else spans
            rows.append([{"kind": k, "start": a, "end": b} for k, a, b in spans])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, kind_of)], ["doc_id", "spans"])


def find_spans(docs: DataFrame, chances: dict[str, dict[str, float]], threshold: float = 0.5, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Personal data in every whole text.

    Returns one row per row of ``docs``: doc_id and spans (kind, start, end in code
    points, end exclusive) by start, then kind. The plain patterns' spans are always
    there; the classifier from :func:`learn_spans` adds others that don't overlap them.
    A null or empty text has none.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, spans {SPANS}"
    return rows.mapInArrow(partial(_span_batches, chances=chances, threshold=threshold), schema)
