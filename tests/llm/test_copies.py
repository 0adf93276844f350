"""Exact copies, near copies, repeated passages and similar vectors against brute force."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np
import xxhash

from medallo.llm import exact_dedup, repeats, simhash, vectors
from tests.llm.corpus import SCHEMA, TEXTS, documents, plain


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_exact_copies(spark):
    groups = defaultdict(list)
    for i, text in TEXTS:
        groups[_digest(plain(text))].append(i)
    rows = exact_dedup.mark_duplicates(documents(spark), digest_all=True).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        ids = groups[r["text_sha256"]]
        assert r["keep_id"] == max((i for i in ids if i is not None), default=None) and r["group_size"] == len(ids)
    assert Counter(r["text_sha256"] for r in rows if r["kept"]) == Counter(groups.keys())
    left = exact_dedup.deduplicated(documents(spark))
    assert left.columns == documents(spark).columns and left.count() == len(groups)
    assert exact_dedup.deduplicated(spark.createDataFrame([], SCHEMA)).count() == 0


def test_fingerprints_and_keys():
    words = plain(TEXTS[5][1]).encode().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprints([TEXTS[5][1].encode(), b" ", b"One Word"]).tolist() == [expected, 0, xxhash.xxh64_intdigest(b"one word", 42)]
    random = np.random.default_rng(0)
    prints = random.integers(0, 2**63, 600).astype(np.uint64)
    near = prints.copy()
    for i in range(len(near)):  # any three bits
        for bit in random.choice(64, i % 4, replace=False).tolist():
            near[i] ^= np.uint64(1 << bit)
    keys = [defaultdict(set), defaultdict(set)]
    for side, values in zip(keys, (prints, near), strict=True):
        for key, row in zip(*simhash.bucket_keys(values), strict=True):
            side[row].add(key)
    assert all(keys[0][i] & keys[1][i] for i in range(len(prints)))


def test_large_buckets_keep_every_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 4)
    prints = [0x5A5A << 20 | 0b111 << k for k in range(0, 18)]  # a chain: neighbours differ in two bits
    links = simhash._links(spark.createDataFrame([(p,) for p in prints], "print long"))
    from medallo.llm.components import connected_components

    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert len({roots.get(p, p) for p in prints}) == 1


def test_near_copies(spark):
    rows = simhash.near_duplicates(documents(spark)).collect()
    groups = {(r["doc_id"], r["print"]): r["component_id"] for r in rows}
    assert len(rows) == len(TEXTS)
    assert {groups[i, 0] for i in (3, 4, 5)} == {3}
    kept = simhash.one_of_each_group(documents(spark))
    assert kept.columns == documents(spark).columns
    ids = Counter(r["doc_id"] for r in kept.select("doc_id").collect())
    assert ids[11] == 1 and ids[4] == ids[5] == ids[2] == 0 and ids[1] == ids[3] == 1


def _without_repeats(texts: list) -> Counter:
    size, first = repeats.WINDOW_WORDS, {}
    split = [(i, (t or "").encode().split()) for i, t in texts]
    for i, words in split:
        for k in range(len(words) - size + 1):
            if i is not None:
                window = tuple(words[k : k + size])
                first[window] = min(first.get(window, i), i)
    expected = Counter()
    for i, words in split:
        gone = {j for k in range(len(words) - size + 1) if i is not None and first[tuple(words[k : k + size])] < i for j in range(k, k + size)}
        expected[i, len(words), len(gone), b" ".join(w for j, w in enumerate(words) if j not in gone).decode()] += 1
    return expected


def test_repeated_passages(spark):
    expected = _without_repeats(TEXTS)
    assert sum(e[2] for e in expected) > 50
    got = repeats.without_repeats(documents(spark)).collect()
    assert Counter(map(tuple, got)) == expected


def test_passages_that_many_documents_share(spark):
    random = np.random.default_rng(4)
    words = random.integers(0, 50, 120).astype(str)
    cuts = random.integers(0, 100, (80, 2))
    own = random.integers(0, 10**6, (80, 5)).astype(str)
    texts = [(int(random.integers(0, 60)), " ".join([*own[k], *words[a : a + b]])) for k, (a, b) in enumerate(cuts)]  # some ids repeat
    expected = _without_repeats(texts)
    for partitions in (1, 7):
        got = repeats.without_repeats(documents(spark, texts).repartition(partitions)).collect()
        assert Counter(map(tuple, got)) == expected


def test_similar_vectors(spark):
    random = np.random.default_rng(1)
    base = random.normal(size=(60, 16))
    rows = np.concatenate([base, base[:20] + 0.15 * random.normal(size=(20, 16)), 3 * base[:5], base[:5]])
    labels = [i % 2 for i in range(60)] + [i % 2 for i in range(20)] + [i % 2 for i in range(5)] * 2
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, [None] * 16, 0), (904, rows[0].tolist(), None)]
    table = [(i, v.tolist(), label) for i, (v, label) in enumerate(zip(rows, labels, strict=True))] + odd
    got = {r["vec_id"]: r for r in vectors.link_vectors(spark.createDataFrame(table, "vec_id long, embedding array<double>, label int")).collect()}
    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = (units @ units.T >= 0.93) & (np.array(labels)[:, None] == np.array(labels)[None])
    np.fill_diagonal(linked, False)
    found = np.array([got[i]["n_links"] for i in range(len(rows))])
    assert (found <= linked.sum(axis=1)).all() and found.sum() >= 0.9 * linked.sum() > 0
    assert all(got[i]["n_links"] == 0 and got[i]["component_id"] == i and got[i]["kept"] for i, _, _ in odd)
    assert vectors.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>, label int")).count() == 0


def test_vectors_find_partners_across_many_lists(spark):
    random = np.random.default_rng(5)
    base, aside = random.normal(size=(2, 2050, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    aside -= (aside * base).sum(axis=1, keepdims=True) * base
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    rows = np.concatenate([base, 0.931 * base + np.sqrt(1 - 0.931**2) * aside])  # each with one partner just near enough
    table = spark.createDataFrame([(i, v, 0) for i, v in enumerate(rows.tolist())], "vec_id long, embedding array<double>, label int")
    got = vectors.link_vectors(table, max_sample=1100, per_list=4).collect()  # 1,024 lists
    assert sum(r["n_links"] for r in got) >= 0.999 * len(rows)
    assert sum(r["component_id"] == r["vec_id"] % len(base) for r in got) >= 0.999 * len(rows)
