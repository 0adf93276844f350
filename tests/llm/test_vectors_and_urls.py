"""Hard negatives, links and whitening against direct computation, URL rules against plain reading; all rows are made up for the tests."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from medallo.llm import hard_negatives, url_filter, vectors, whitening

SCHEMA = "vec_id bigint, label int, embedding array<float>, id string, vector string, score string"
NAN, INF = float("nan"), float("inf")


def _vectors(spark, n=230, width=6, seed=3):
    """Random vectors with ties and copies, then odd ones; extra columns are named like those that operators make."""
    random = np.random.default_rng(seed)
    rows = [(i, int(random.integers(0, 4)), np.round(random.normal(size=width), 1).tolist()) for i in range(n)]
    rows += [(n + i, i % 4, rows[i][2]) for i in range(20)]
    odd = [
        (900, 1, None), (901, 1, []), (902, 2, [1.0] * (width + 3)), (903, 2, [0.5]), (904, 3, [NAN] * width), (905, 3, [1.0, None]),
        (906, 0, [INF] * width), (907, None, [1.0] * width), (None, 1, [1.0] * width),
    ]
    return rows + odd, spark.createDataFrame([(*r, "a", "b", "c") for r in rows + odd], SCHEMA).repartition(5)


def _whole(vector, width):
    return np.array([np.floor(x * 256) for x in np.array(vector, np.float32).astype(float)] + [0] * (width - len(vector)), np.int64)


def _fine(vector):
    return vector is not None and all(x is not None and np.isfinite(x) for x in vector)


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    rows, table = _vectors(spark)
    known = [(i, label, _whole(v, 9)) for i, label, v in rows if i is not None and label is not None and _fine(v)]
    expected = set()
    for a, label, x in known:
        if a % 10:
            continue
        scored = sorted((-int(y @ x), i, other) for i, other, y in known)
        for s, p, _ in [r for r in scored if r[2] == label and r[1] != a][:3]:
            below = [r for r in scored if r[2] != label and -80 * s <= -100 * r[0] <= -100 * s][:4]
            expected |= {(a, p, k + 1, i, -s, -t) for k, (t, i, _) in enumerate(below)}
    for block in (hard_negatives.BLOCK_ANCHORS, 4):  # one block of anchors, then several
        monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block)
        found = hard_negatives.mine(table, F.coalesce(F.col("vec_id") % 10 == 0, F.lit(False)), positives=3, negatives=4).collect()
        assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert hard_negatives.mine(table.where("false"), F.col("vec_id") % 10 == 0).count() == 0


def test_spectrum_follows_added_rows():
    random = np.random.default_rng(1)
    rows = np.floor(random.normal(size=(90, 7)) * np.arange(1, 8) * 20).astype(np.int64)
    rows[40:50] = rows[0]
    one, two = whitening.Spectrum.empty(7), whitening.Spectrum.empty(7)
    for row in rows[:35]:
        one.add_row(row)
    for row in rows[35:]:
        two.add_row(row)
    one.add_spectrum(two)
    centred = rows - rows.mean(axis=0)
    scatter = centred.T @ centred
    assert one.n == 90 and (one.sums == rows.sum(axis=0)).all()
    assert np.allclose(one.vectors * one.values @ one.vectors.T, scatter, atol=1e-9 * np.abs(scatter).max())
    assert np.allclose(one.vectors.T @ one.vectors, np.eye(7), atol=1e-12)


def test_whitening_equals_direct_decomposition(spark):
    rows, table = _vectors(spark)
    known = [(i, _whole(v, 9)) for i, _, v in rows if _fine(v)]
    every = np.stack([x for _, x in known])
    distinct = np.unique(every, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    covariance = np.cov(distinct.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    expected = (every - sums / n) @ axes / np.sqrt(values)
    found = whitening.whiten(table).collect()
    assert len(found) == len(known)
    by_vector = {(i, int(((n * x - sums) ** 2).sum())): w for (i, x), w in zip(known, expected, strict=True)}
    got = np.array([r["whitened"] for r in found])
    want = np.array([by_vector[r["id"], r["deviation"]] for r in found])
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-9)
    assert {r["n"] for r in found} == {n} and found[0]["identity_error"] < 1e-10
    assert np.allclose(found[0]["explained"], values / np.trace(covariance))


def test_whitening_of_few_vectors(spark):
    _, table = _vectors(spark)
    assert whitening.whiten(table.where("false")).count() == 0
    same = whitening.whiten(table.where("vec_id in (0, 230)")).collect()  # equal vectors: nothing varies
    assert [r["whitened"] for r in same] == [[], []] and same[0]["n"] == 1
    assert {len(r["whitened"]) for r in whitening.whiten(table.where("vec_id < 3")).collect()} == {2}


RULES = [("allow", "com/"), ("block", "shop.com/en/"), ("allow", "www.shop.com/en/"), ("block", "net/es/")]
URLS = [
    ("http://SHOP.com/en/1?x=/es/", "shop.com", "/en/1", "shop.com/en/"),
    ("https://www.shop.com/en/", "www.shop.com", "/en/", "www.shop.com/en/"),
    ("https://a.www.shop.com/en/b", "a.www.shop.com", "/en/b", "www.shop.com/en/"),
    ("http://workshop.com/en/", "workshop.com", "/en/", "com/"),
    ("http://shop.com", "shop.com", "", None),
    ("http://shop.com?next=http://a.net/es/", "shop.com", "", None),
    ("ftp://blog.net/es/x#://b", "blog.net", "/es/x", "net/es/"),
    ("http://Ünet.NET/ES/", "Ünet.net", "/ES/", None),
    ("shop.com/en/", "", "", None),
    ("", "", "", None),
    (None, "", "", None),
    ("http://" + "x" * 200_000 + ".com/en", "x" * 200_000 + ".com", "/en", "com/"),
]


def test_url_rules(spark):
    model = url_filter.learn_urls(url_filter.sample_labels(spark))
    pages = spark.createDataFrame([(i, u[0], "h", "r") for i, u in enumerate([*URLS, URLS[0]])], "page_id long, url string, host string, rule string")
    rows = url_filter.judge_urls(pages, RULES, model).orderBy("id").collect()
    assert [(r["host"], r["path"], r["rule"]) for r in rows] == [u[1:] for u in [*URLS, URLS[0]]]
    verdicts = {rule: verdict for verdict, rule in RULES}
    assert all(r["verdict"] == verdicts.get(r["rule"], "block" if r["chance"] >= 0.5 else "allow") for r in rows)
    assert url_filter.judge_urls(pages.where("false"), RULES, model).count() == 0


def test_urls_without_a_rule(spark):
    """Accuracy on addresses that are not in the labelled table."""
    model = url_filter.learn_urls(url_filter.sample_labels(spark))
    unwanted = ["casino-royal", "online-pills", "spamhub", "adsclick", "adult-clips", "bet-now"]
    wanted = ["village-school", "bridge-builders", "cooking", "thenthis", "tionther", "astronomy"]
    hosts = [f"{sub}{name}.example.org" for sub in ("", "www.", "m.") for name in unwanted + wanted]
    chances = model.chances(hosts, ["/en/42"] * len(hosts))
    blocked = [bool(re.search("|".join(unwanted), h)) for h in hosts]
    assert np.mean((chances >= 0.5) == blocked) >= 0.9
    nothing = url_filter.learn_urls(url_filter.sample_labels(spark).where("false"))
    assert nothing.chances(["a.org"], ["/"])[0] == pytest.approx(0.3)


def _links(rows, cosine):
    """Number of other vectors of the same label and length that each one is as near to as ``cosine``, by brute force."""
    kinds, links = {}, {}
    for i, label, v in rows:
        if _fine(v) and label is not None and any(v):
            kinds.setdefault((label, len(v)), []).append((i, np.array(v, np.float32).astype(float)))
    for members in kinds.values():
        units = np.stack([v / np.linalg.norm(v) for _, v in members])
        near = ((units @ units.T) >= cosine).sum(axis=1) - 1
        links |= dict(zip([i for i, _ in members], near.tolist(), strict=True))
    return links


def test_links_between_vectors_of_any_length(spark):
    rows, _ = _vectors(spark)
    random = np.random.default_rng(8)
    for k, width in enumerate((3, 3, 9, 40)):
        base = random.normal(size=width)
        rows += [(1000 + 100 * k + i, 1, (base + 0.1 * random.normal(size=width)).tolist()) for i in range(40)]
    rows = [(i, label, v) for i, label, v in rows if i is not None]
    table = spark.createDataFrame([(*r, "a", "b", "c") for r in rows], SCHEMA)
    found = vectors.link_vectors(table, per_list=10).collect()
    expected = _links(rows, 0.93)
    assert {r["vec_id"]: r["n_links"] for r in found} == {i: expected.get(i, 0) for i, *_ in rows}


@pytest.mark.parametrize("directions", [4, 8, 16, 64])
def test_partners_in_other_lists_are_reached(directions):
    """Partners at a cosine of 0.931 among many lists, in data that varies along few directions."""
    random = np.random.default_rng(directions)
    axes = np.linalg.qr(random.normal(size=(64, directions)))[0].T
    units = random.normal(size=(12_000, directions))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    step = random.normal(size=(1000, directions))
    step -= (step * units[:1000]).sum(axis=1, keepdims=True) * units[:1000]
    partners = 0.931 * units[:1000] + np.sqrt(1 - 0.931**2) * step / np.linalg.norm(step, axis=1, keepdims=True)
    model = vectors.fit(units @ axes, 512)
    vector = pa.array(list(units[:1000] @ axes))
    batch = pa.RecordBatch.from_arrays([pa.array(["a"] * 1000), pa.array(range(1000)), pa.array([1] * 1000), vector], ["label", "node", "n", "vector"])
    searched = pa.Table.from_batches(vectors._list_batches(iter([batch]), model, vectors._radius(0.93))).select(["node", "cell", "search"]).to_pylist()
    searched = {(r["node"], r["cell"]) for r in searched if r["search"]}
    lists = vectors._nearest(partners @ axes, model.centres).tolist()
    assert np.mean([pair in searched for pair in enumerate(lists)]) >= 0.99
