"""Which URLs to keep: rules on host and path decide first, a classifier on their letters decides the rest."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
GRAMS = (3, 4, 5)
BITS = 18
BASE, MIX = np.uint64(1_000_003), np.uint64(0x9E3779B97F4A7C15)

# A small labelled table to learn from; all addresses are invented.
UNWANTED = """
http://royal-casino.example.com/slots           https://www.casinobonus.example.net/en/play
http://lucky-spins.example.org/jackpot          https://poker-cash.example.com/de/bonus
http://win-big-now.example.net/en/lottery       https://m.slotswin.example.org/fr/22
http://betting-tips.example.com/odds            https://sportsbets.example.net/en/live
http://freebet-codes.example.org/es/9           https://www.bets24.example.com/football
http://pills-online.example.com/buy             https://cheapmeds.example.net/en/viagra
http://diet-pills.example.org/order             https://www.cheap-pharmacy.example.com/fr/pills
http://cheap-replica.example.net/watches        https://blog.cheapbags.example.org/en/41
http://adultchat.example.com/live               https://www.adult-dating.example.net/en/5
http://xxx-videos.example.org/free              https://m.sexcams.example.com/es/join
http://hot-x-girls.example.net/gallery          https://escort-x.example.org/de/city
http://adserver.example.com/banner              https://ads.popclicks.example.net/en/track
http://click-track.example.org/pixel            https://www.adtracker.example.com/fr/77
http://ads-network.example.net/serve            https://tracking-ads.example.org/en/imp
http://spamlinks.example.com/seo                https://linkfarm.example.net/en/1
http://buy-backlinks.example.org/farm           https://www.spam-blog.example.com/de/304
http://content-farm.example.net/en/keywords     https://spammy-seo.example.org/es/12
http://mega-casino.example.com/roulette         https://casino24.example.net/en/spin
http://grand-casino.example.org/cards           https://www.bulk-spam.example.com/fr/list
http://spam-mailer.example.net/en/send          https://spamming.example.org/de/2
http://payday-loans.example.com/apply           https://fast-cash-loan.example.net/en/now
http://free-iphone.example.org/winner           https://prize-winner.example.com/fr/claim
http://warez-crack.example.net/keygen           https://free-cracks.example.org/en/serial
"""
WANTED = """
http://riverdale-news.example.com/local         https://www.morningpost.example.net/en/politics
http://citylibrary.example.org/catalogue        https://university.example.com/de/courses
http://gardening-notes.example.net/en/roses     https://m.recipes.example.org/fr/22
http://chess-club.example.com/games             https://football-history.example.net/en/1954
http://museum.example.org/es/9                  https://www.townhall.example.com/services
http://health-service.example.com/advice        https://medicine-journal.example.net/en/vaccines
http://hospital.example.org/visitors            https://www.doctors-guide.example.com/fr/sleep
http://watchmaker.example.net/repairs           https://blog.leatherwork.example.org/en/41
http://language-school.example.com/lessons      https://www.parents-forum.example.net/en/5
http://film-archive.example.org/free            https://m.weather.example.com/es/today
http://photo-walks.example.net/gallery          https://travel-diary.example.org/de/city
http://opensource.example.com/manual            https://docs.toolkit.example.net/en/install
http://hiking-trails.example.org/maps           https://www.birdwatch.example.com/fr/77
http://radio-drama.example.net/episodes         https://mathematics.example.org/en/proofs
http://encyclopedia.example.com/history         https://dictionary.example.net/en/1
http://farmers-market.example.org/opening       https://www.science-blog.example.com/de/304
http://woodcraft.example.net/en/joints          https://theatre.example.org/es/12
http://mega-bridge.example.com/drawings         https://canals24.example.net/en/locks
http://grand-piano.example.org/tuning           https://www.bulk-carriers.example.com/fr/list
http://letter-writing.example.net/en/send       https://swimming.example.org/de/2
http://credit-union.example.com/branches        https://household-budget.example.net/en/saving
http://phone-repair.example.org/battery         https://book-prize.example.com/fr/shortlist
http://programming.example.net/tutorial         https://thornton-family.example.org/en/letters
"""


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path of a URL; both empty where it is null or has no ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, PARTS, i), F.lit("")) for i in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def sample_labels(spark: SparkSession) -> DataFrame:
    """The labelled table above: url and unwanted (0 or 1)."""
    rows = [(url, label) for label, urls in enumerate((WANTED, UNWANTED)) for url in urls.split()]
    return spark.createDataFrame(rows, "url string, unwanted int")


def _grams(texts: Sequence[str], seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hashed number of every run of 3 to 5 bytes of each text, its two ends marked."""
    marked = [b"\x02%s\x03" % t.encode() for t in texts]
    row = np.repeat(np.arange(len(marked)), [len(m) for m in marked])
    text = np.frombuffer(b"".join(marked), np.uint8).astype(np.uint64)
    rows, numbers = [], []
    for n in GRAMS:
        if len(text) < n:
            continue
        value = np.full(len(text) - n + 1, seed * 8 + n, np.uint64)
        for i in range(n):
            value = value * BASE + text[i : i + len(value)]
        whole = row[: len(value)] == row[n - 1 :]
        rows.append(row[: len(value)][whole])
        numbers.append((value[whole] * MIX) >> np.uint64(64 - BITS))
    return np.concatenate([np.zeros(0, int), *rows]), np.concatenate([np.zeros(0, np.uint64), *numbers]).astype(np.int64)


def _features(hosts: Sequence[str], paths: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    (a, b), (c, d) = _grams(hosts, 1), _grams(paths, 2)
    return np.concatenate([a, c]), np.concatenate([b, d])


@dataclass
class UrlModel:
    """One weight per hashed run of letters; their sum counts over the root of a URL's number of runs."""

    weights: np.ndarray
    intercept: float

    def chances(self, hosts: Sequence[str], paths: Sequence[str]) -> np.ndarray:
        """How likely each URL is unwanted."""
        row, number = _features(hosts, paths)
        total = np.bincount(row, self.weights[number], len(hosts))
        size = np.sqrt(np.maximum(np.bincount(row, minlength=len(hosts)), 1))
        return 1 / (1 + np.exp(-np.clip(total / size + self.intercept, -30, 30)))


def learn_urls(
    labelled: DataFrame, unwanted_share: float = 0.3, max_labelled: int = 20_000, penalty: float = 1e-4, rounds: int = 1500
) -> UrlModel:
    """Logistic regression on the runs of letters in host and path.

    ``labelled`` has url and unwanted (0 or 1); at most ``max_labelled`` of its distinct
    rows are used. A table made to learn from holds more unwanted URLs than the web does:
    ``unwanted_share`` is the share expected among the URLs to judge. Rows without url or
    label don't count; unless both labels occur, every URL has that share as its chance.
    """
    host, path = url_parts(F.col("url"))
    known = labelled.where("url is not null and unwanted is not null").select("url", host.alias("host"), path.alias("path"), F.col("unwanted").cast("int")).distinct()
    rows = known.orderBy(F.xxhash64("url"), "url", "unwanted").limit(max_labelled).collect()
    weights, intercept = np.zeros(1 << BITS), 0.0
    expected = float(np.log(unwanted_share / (1 - unwanted_share)))
    if len({r["unwanted"] for r in rows}) < 2:
        return UrlModel(weights, expected)
    row, number = _features([r["host"] for r in rows], [r["path"] for r in rows])
    truth = np.array([r["unwanted"] for r in rows], float)
    share = 1 / np.sqrt(np.maximum(np.bincount(row, minlength=len(rows)), 1))
    used, column = np.unique(number, return_inverse=True)
    found, squares, lift = np.zeros(len(used)), np.full(len(used), 1e-8), 1e-8
    for _ in range(rounds):
        logit = np.bincount(row, found[column], len(rows)) * share + intercept
        missing = truth - 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
        slope = np.bincount(column, (missing * share)[row], len(used)) / len(rows) - penalty * found
        squares += slope**2
        found += 0.1 * slope / np.sqrt(squares)
        lift += missing.mean() ** 2
        intercept += 0.1 * missing.mean() / np.sqrt(lift)
    weights[used] = found
    return UrlModel(weights, float(intercept + expected - np.log(truth.mean() / (1 - truth.mean()))))


class Rules:
    """Rules by host; each is a verdict and the host and path it holds for, written like ``example.com/en/``."""

    def __init__(self, rules: Sequence[tuple[str, str]]):
        self.by_host: dict[str, list[tuple[str, str, str]]] = {}
        # Longest first; of one text twice, block wins.
        for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1], r[0] != "block")):
            host, slash, path = rule.partition("/")
            self.by_host.setdefault(host, []).append((slash + path, rule, verdict))

    def find(self, host: str, path: str) -> tuple[str | None, str | None]:
        """The longest rule whose host is this one or a parent domain of it and whose path begins this one, and its verdict."""
        best: tuple[str | None, str | None] = (None, None)
        while True:
            for start, rule, verdict in self.by_host.get(host, ()):
                if path.startswith(start):
                    if best[0] is None or len(rule) > len(best[0]):
                        best = rule, verdict
                    break
            _, dot, host = host.partition(".")
            if not dot:
                return best


def _judge(batches: Iterator[pa.RecordBatch], rules: Rules, model: UrlModel, threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hosts, paths = batch.column("host").to_pylist(), batch.column("path").to_pylist()
        found = [rules.find(h, p) for h, p in zip(hosts, paths, strict=True)]
        chances = np.concatenate([np.zeros(0), *(model.chances(hosts[i : i + 1000], paths[i : i + 1000]) for i in range(0, len(hosts), 1000))])
        verdicts = [v or ("block" if c >= threshold else "allow") for (_, v), c in zip(found, chances, strict=True)]
        cells = [batch.column("id"), batch.column("host"), batch.column("path"), pa.array([r for r, _ in found], pa.string()), pa.array(verdicts, pa.string()), pa.array(chances)]
        yield pa.RecordBatch.from_arrays(cells, ["id", "host", "path", "rule", "verdict", "chance"])


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str]], model: UrlModel, threshold: float = 0.5, page_id: str = "page_id", url: str = "url"
) -> DataFrame:
    """Whether to keep each URL: one row per row of ``pages`` with id, host, path, rule, verdict and chance.

    ``rules`` are pairs of a verdict, allow or block, and a text like ``example.com/en/``. A
    rule holds for its host and all subdomains where the path begins with the rule's; the
    longest decides. Without a rule the classifier blocks URLs whose ``chance`` of being
    unwanted is ``threshold`` or more. Null URLs and those without ``://`` have an empty host and
    path and are left to the classifier. Every task holds all rules. Repeated rows each return.
    """
    host, path = url_parts(F.col(url).cast("string"))
    rows = pages.select(F.col(page_id).alias("id"), host.alias("host"), path.alias("path"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, host string, path string, rule string, verdict string, chance double"
    return rows.mapInArrow(partial(_judge, rules=Rules(rules), model=model, threshold=threshold), schema)
