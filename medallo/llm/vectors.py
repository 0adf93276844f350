"""Near-duplicate vectors by product quantisation with inverted lists and exact reranking."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medallo.llm.components import connected_components, local_roots
from medallo.llm.storage import stored

PARTS, CODES = 8, 64
# Vectors of one inverted list, and vectors that search it, that one task compares at once.
BLOCK = 1024
# Vectors that are placed in lists, numbers in a batch of placed ones, and pairs whose cosine is computed, at once.
ROWS_AT_ONCE, NUMBERS_AT_ONCE, PAIRS_AT_ONCE = 2048, 1 << 20, 1 << 15
# Sampled vectors of a list that tell in how many directions it varies.
SPREAD_ROWS = 1024


@dataclass
class Quantiser:
    """Centres of the inverted lists, and per part of a vector the codebook of residuals.

    ``spread`` tells for each list how much of the way to a partner can lie along one
    direction. Vectors of another length than the centres' are cut or filled up with
    zeros: that brings none further apart, so partners are still found.
    """

    centres: np.ndarray
    books: list[np.ndarray]
    edges: np.ndarray
    spread: np.ndarray

    def placed(self, units: np.ndarray) -> np.ndarray:
        width = self.centres.shape[1]
        return np.pad(units[:, :width], ((0, 0), (0, max(0, width - units.shape[1]))))

    def encode(self, units: np.ndarray, cell: int) -> tuple[np.ndarray, np.ndarray]:
        """Codes of each vector of a list, and the length of what they miss."""
        rest = units - self.centres[cell]
        codes = np.stack([_nearest(rest[:, a:b], book) for a, b, book in self._parts()], axis=1)
        missed = rest - np.hstack([book[codes[:, j]] for j, book in enumerate(self.books)])
        return codes.astype(np.uint8), np.linalg.norm(missed, axis=1)

    def distances(self, units: np.ndarray, cell: int, codes: np.ndarray) -> np.ndarray:
        """Distance of each unit vector to each coded one, summed from one table per part."""
        rest = units - self.centres[cell]
        total = np.zeros((len(units), len(codes)))
        for j, (a, b, book) in enumerate(self._parts()):
            table = ((rest[:, None, a:b] - book[None]) ** 2).sum(axis=2)
            total += table[:, codes[:, j]]
        return np.sqrt(total)

    def _parts(self) -> Iterator[tuple[int, int, np.ndarray]]:
        return zip(self.edges[:-1], self.edges[1:], self.books, strict=True)


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def _means(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    centres = points[np.random.default_rng(3).permutation(len(points))[:k]].copy()
    for _ in range(rounds):
        own = _nearest(points, centres)
        sizes = np.bincount(own, minlength=len(centres))
        sums = np.stack([np.bincount(own, points[:, j], len(centres)) for j in range(points.shape[1])], axis=1)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def _spread(rest: np.ndarray) -> float:
    """Four deviations of a unit step's share along one direction, for steps that vary as ``rest`` does; at most all of it.

    The mean squared cosine between different rows is one over the number of directions
    that they vary in.
    """
    rest = rest[:SPREAD_ROWS]
    squares = (rest**2).sum(axis=1)
    pairs = squares.sum() ** 2 - (squares**2).sum()
    alike = ((rest @ rest.T) ** 2).sum() - (squares**2).sum()
    return min(1.0, 4 * np.sqrt(max(alike / pairs, 1 / rest.shape[1]))) if len(rest) >= 8 and pairs > 1e-12 else 1.0


def fit(sample: np.ndarray, lists: int) -> Quantiser:
    centres = _means(sample, max(1, min(lists, len(sample))))
    cell = _nearest(sample, centres)
    rest = sample - centres[cell]
    spread = np.array([_spread(rest[cell == i]) for i in range(len(centres))])
    edges = np.unique(np.linspace(0, sample.shape[1], PARTS + 1).astype(int))
    return Quantiser(centres, [_means(rest[:, a:b], CODES) for a, b in zip(edges[:-1], edges[1:], strict=True)], edges, spread)


def _radius(cosine: float) -> float:
    """Distance of two unit vectors with this cosine."""
    return float(np.sqrt(max(0.0, 2 - 2 * cosine)))


def _units(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # squares of very large or small numbers stay finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


ROW = "label string, cell int, search boolean, node long, n long, vector array<double>"


def _of_one_length(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (b.slice(at, ROWS_AT_ONCE) for b in batches for at in range(0, b.num_rows, ROWS_AT_ONCE)):
        sizes = pc.list_value_length(batch.column("vector"))
        for size in pc.unique(sizes):
            yield batch.filter(pc.equal(sizes, size))


def _list_batches(batches: Iterator[pa.RecordBatch], model: Quantiser, radius: float) -> Iterator[pa.RecordBatch]:
    """Each vector once as a member of its list, and once for every list it searches."""
    squares = (model.centres**2).sum(axis=1)
    gaps = np.sqrt(np.maximum(squares[:, None] + squares[None] - 2 * model.centres @ model.centres.T, 0))
    for batch in _of_one_length(batches):
        units = _units(batch.column("vector"))
        near = squares - 2 * model.placed(units) @ model.centres.T
        own = near.argmin(axis=1)
        # How far each vector is from the border between its own list and another.
        border = (near - near[np.arange(len(units)), own][:, None]) / np.maximum(2 * gaps[own], 1e-12)
        border[np.arange(len(units)), own] = -1
        # A partner in another list lies beyond that border.
        spread = model.spread[own][:, None] if units.shape[1] == model.centres.shape[1] else 1.0
        row, cell = np.nonzero(border <= radius * spread + 1e-9)
        rows, cells = np.concatenate([np.arange(len(units)), row]), np.concatenate([own, cell]).astype(np.int32)
        search = np.arange(len(rows)) >= len(units)
        step = max(1, NUMBERS_AT_ONCE // units.shape[1])
        for part in (slice(at, at + step) for at in range(0, len(rows), step)):
            take = pa.array(rows[part])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("label").take(take),
                    pa.array(cells[part]),
                    pa.array(search[part]),
                    batch.column("node").take(take),
                    batch.column("n").take(take),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(take) + 1, dtype=np.int32) * units.shape[1]), pa.array(units[rows[part]].ravel())),
                ],
                ["label", "cell", "search", "node", "n", "vector"],
            )


def _comparer(model: Quantiser, cosine: float) -> Callable[[pa.Table], pa.Table]:
    def compare(table: pa.Table) -> pa.Table:
        return _compare(table, model, cosine)

    return compare


def _compare(table: pa.Table, model: Quantiser, cosine: float) -> pa.Table:
    """Links between the searching vectors and the members of one block of a list.

    Coded distances rule out what cannot be near enough: they are off by at most what
    a member's codes miss. The cosine of the rest is exact. Returns each searcher's
    weighted number of links, and links enough to connect all that are linked.
    """
    search = table.column("search").to_numpy()
    nodes, n = table.column("node").to_numpy(), table.column("n").to_numpy()
    units = np.stack(table.column("vector").to_numpy()) if len(nodes) else np.empty((0, 1))
    askers, members = np.flatnonzero(search), np.flatnonzero(~search)
    u, v, links = [], [], []
    if len(askers) and len(members):
        cell = table.column("cell")[0].as_py()
        placed = model.placed(units)
        codes, missed = model.encode(placed[members], cell)
        i, j = np.nonzero(model.distances(placed[askers], cell, codes) <= _radius(cosine) + 1e-9 + missed)
        i, j = askers[i], members[j]
        parts = [slice(at, at + PAIRS_AT_ONCE) for at in range(0, len(i), PAIRS_AT_ONCE)]
        cosines = np.concatenate([np.einsum("ij,ij->i", units[i[p]], units[j[p]]) for p in parts] or [np.empty(0)])
        real = (cosines >= cosine) & (nodes[i] != nodes[j])
        i, j = i[real], j[real]
        counts = np.bincount(i, n[j], len(nodes)).astype(np.int64)
        hit = np.flatnonzero(counts)
        every, place = np.unique(nodes, return_inverse=True)
        root = local_roots(len(every), place[i], place[j])
        joined = np.flatnonzero(root != np.arange(len(every)))
        u = np.concatenate([nodes[hit], every[joined]])
        v = np.concatenate([nodes[hit], every[root[joined]]])
        links = np.concatenate([counts[hit], np.zeros(len(joined), np.int64)])
    return pa.table({"u": pa.array(u, pa.int64()), "v": pa.array(v, pa.int64()), "links": pa.array(links, pa.int64())})


def link_vectors(
    vectors: DataFrame,
    cosine: float = 0.93,
    max_sample: int = 20_000,
    per_list: int = 512,
    max_lists: int = 1024,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """Links between vectors of one label whose cosine is ``cosine`` or more, and the groups they form.

    The centres and codebooks are fitted to at most ``max_sample`` vectors; every vector
    is indexed and searches. It searches its own list and all others whose border a
    partner can lie beyond. Where a list's vectors vary in up to 16 directions, that is
    every list whose border is as near as a partner may be; where they vary in more, the
    border must be within four deviations of a partner's distance along one direction.
    Lists are kept per label and vector length, so the largest label sets their number.
    Equal vectors are compared once.

    Returns one row per row of ``vectors``: vec_id, n_links, component_id (smallest id
    reachable, its own included), kept. Vectors that are null, zero, hold null or
    non-finite numbers or have no label link with nothing; others link with vectors of
    their own length. An empty table gives an empty one.
    """
    spark = vectors.sparkSession
    value = F.col(vector).cast("array<double>")
    sound = value.isNotNull() & F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(label).cast("string").alias("label"), value.alias("vector"), F.coalesce(sound, F.lit(False)).alias("sound"))
    same = F.when(F.col("sound") & F.col("label").isNotNull(), F.struct(F.xxhash64("label", "vector").alias("a"), F.xxhash64("vector", "label").alias("b")))
    rows = stored(rows.select("*", same.alias("same"), F.monotonically_increasing_id().alias("row")), "vectors")

    distinct = rows.where("same is not null").groupBy("same").agg(
        F.min("row").alias("node"), F.count("*").alias("n"), F.min("vec_id").alias("first"), F.first("label").alias("label"), F.first("vector").alias("vector")
    )
    distinct = stored(distinct, "distinct-vectors")
    sizes = distinct.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    none = spark.createDataFrame([], "u long, v long, links long")
    found = none
    if sizes:
        fitting = distinct.where(F.size("vector") == sizes["size"])
        sample = fitting.orderBy(F.xxhash64("node")).limit(max_sample).select("vector").toArrow().column("vector").combine_chunks()
        largest = fitting.groupBy("label").count().agg(F.max("count")).first()[0]
        model = fit(_units(sample), min(max_lists, largest // per_list + 1))
        kinds = distinct.select(F.concat_ws(":", F.size("vector"), "label").alias("label"), "node", "n", "vector")
        lists = kinds.mapInArrow(partial(_list_batches, model=model, radius=_radius(cosine)), ROW)
        lists = stored(lists, "lists")
        # Large lists are cut into blocks of members and of searchers; every pair of blocks is one group.
        blocks = [F.ceil(F.count(F.when(F.col("search") == s, 1)) / BLOCK).alias(name) for s, name in ((False, "members"), (True, "searchers"))]
        cut = lists.join(lists.groupBy("label", "cell").agg(*blocks), ["label", "cell"]).where("members > 0 and searchers > 0")
        mine, others = (F.when(F.col("search"), a).otherwise(b) for a, b in ((F.col("searchers"), F.col("members")), (F.col("members"), F.col("searchers"))))
        own = F.pmod(F.xxhash64("node"), mine)
        spread = cut.select("*", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), others - 1)).alias("other"))
        i, j = (F.when(F.col("search"), a).otherwise(b) for a, b in ((F.col("own"), F.col("other")), (F.col("other"), F.col("own"))))
        groups = spread.select("label", "cell", i.alias("i"), j.alias("j"), "search", "node", "n", "vector").groupBy("label", "cell", "i", "j")
        found = stored(groups.applyInArrow(_comparer(model, cosine), "u long, v long, links long"), "vector-links")

    roots = connected_components(found.select("u", "v"))
    links = found.groupBy(F.col("u").alias("node")).agg(F.sum("links").alias("links"))
    known = distinct.select("same", "node", "n", "first").join(links, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = known.groupBy("root").agg(F.min("first").alias("component"))
    known = known.join(smallest, "root").select("same", "component", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("links"))
    out = rows.select("vec_id", "same").join(stored(known, "vector-groups"), "same", "left")
    component = F.coalesce("component", "vec_id")
    return out.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))
