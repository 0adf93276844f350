"""Whitening of embeddings: coordinates along the principal components, each scaled to unit variance.

The eigendecomposition grows row by row. A partition keeps the spectrum of the rows
it has seen; every further row, centred, changes the scatter matrix by a rank-one term,
and the new eigenvalues are the roots of a secular equation between the old ones.
Spectra of partitions are combined in groups, again by rank-one terms. The basis
found so is refined once over all rows: the covariance projected on it is nearly
diagonal, and its eigenvectors (the Rayleigh-Ritz step) correct the rest to double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medallo.llm.fixed_point import matrix, usable, whole
from medallo.llm.storage import stored

EPS = np.finfo(float).eps
MERGED_AT_ONCE = 16
STATE = "part long, n long, sums array<long>, mean array<double>, values array<double>, vectors array<double>"
FLAT = 1e-12  # a component with less than this share of the largest variance counts as having none


def _roots(poles: np.ndarray, squares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of 1 + sum(squares / (poles - x)), one right of each pole: the nearest pole's index and the distance from it.

    Poles ascend. Each step fits a simple rational function through value and slope; one that would
    leave the root's interval is replaced by halving the interval.
    """
    m = len(poles)
    at = np.arange(m)
    width = np.append(np.diff(poles), squares.sum())
    left = np.tri(m)
    middle = 1 + (squares / (poles - (poles + width / 2)[:, None])).sum(axis=1)
    origin = np.where((middle < 0) & (at < m - 1), at + 1, at)
    here = origin == at
    gaps = poles - poles[origin][:, None]
    low = np.where(here, 0.0, -width / 2)
    high = np.where(here, np.where(at < m - 1, width / 2, width), 0.0)
    x = (low + high) / 2
    after = np.append(gaps[at[:-1], at[:-1] + 1], np.inf)
    for _ in range(80):
        inverse = 1 / (gaps - x[:, None])
        terms = inverse * squares
        # Poles up to the root's own give negative terms, those above it positive ones.
        total, negative = terms.sum(axis=1), np.einsum("ij,ij->i", terms, left)
        terms *= inverse
        value, noise = 1 + total, EPS * m * (1 + total - 2 * negative)
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        done = (np.abs(value) <= noise) | (high - low <= EPS * np.abs(x))
        if done.all():
            break
        below = np.einsum("ij,ij->i", terms, left)
        above = terms.sum(axis=1) - below
        d1, d2 = gaps[at, at] - x, np.where(at < m - 1, after - x, 1.0)
        # c + s / (d1 - t) + S / (d2 - t) = 0 for the step t; the last root has no pole above it.
        c = value - d1 * below - d2 * above
        a = (d1 + d2) * value - d1 * d2 * (below + above)
        b = d1 * d2 * value
        root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
            step[-1] = d1[-1] + d1[-1] ** 2 * below[-1] / c[-1]
        guess = x + step
        x = np.where(done, x, np.where((guess > low) & (guess < high), guess, (low + high) / 2))
    return origin, x


@dataclass
class Spectrum:
    """Eigenvalues, ascending, and eigenvectors (columns) of the scatter matrix of ``n`` rows around their mean."""

    n: int
    sums: np.ndarray
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, width: int) -> Spectrum:
        return cls(0, np.zeros(width, np.int64), np.zeros(width), np.zeros(width), np.eye(width))

    def add_term(self, vector: np.ndarray) -> None:
        """Adds the outer product of ``vector`` with itself to the scatter matrix."""
        values, z = self.values, vector @ self.vectors
        size = float(z @ z)
        scale = max(values[-1], size)
        if size <= EPS * EPS * scale:
            return
        # Equal eigenvalues: turn their eigenvectors so that one of them takes the whole of z.
        cuts = np.flatnonzero(np.diff(values) > 8 * EPS * scale) + 1
        if len(cuts) < len(values) - 1:
            for start, end in zip([0, *cuts], [*cuts, len(values)]):
                part = z[start:end]
                length = np.linalg.norm(part)
                if end - start > 1 and length > 0:
                    mirror = part.copy()
                    mirror[-1] += length if part[-1] >= 0 else -length
                    kept = -length if part[-1] >= 0 else length
                    block = self.vectors[:, start:end]
                    block -= np.outer(block @ mirror, mirror * (2 / (mirror @ mirror)))
                    z[start:end] = 0
                    z[end - 1] = kept
        # Eigenvectors that the term hardly touches stay as they are.
        active = np.flatnonzero(z * z > (EPS * EPS) * scale)
        poles, part = values[active], z[active]
        origin, x = _roots(poles, part * part)
        apart = (poles - poles[origin][:, None]) - x[:, None]  # old eigenvalue minus new one
        # The z that has exactly these roots gives orthogonal eigenvectors.
        between = poles - poles[:, None]
        np.fill_diagonal(between, 1.0)
        exact = np.exp((np.log(np.abs(apart)).sum(axis=0) - np.log(np.abs(between)).sum(axis=0)) / 2)
        turn = (np.copysign(exact, part) / apart).T
        turn /= np.linalg.norm(turn, axis=0)
        self.vectors[:, active] = self.vectors[:, active] @ turn
        values = values.copy()
        values[active] = poles[origin] + x
        order = np.argsort(values, kind="stable")
        self.values, self.vectors = values[order], self.vectors[:, order]

    def add_row(self, row: np.ndarray) -> None:
        away = row - self.mean
        if self.n:
            self.add_term(away * np.sqrt(self.n / (self.n + 1)))
        self.n += 1
        self.sums += row
        self.mean = self.mean + away / self.n

    def add_spectrum(self, other: Spectrum) -> None:
        """The rows behind ``other``: one term for each of its eigenvectors and one for the distance of the means."""
        if other.n == 0:
            return
        n, away = self.n + other.n, other.mean - self.mean
        for value, vector in zip(other.values, other.vectors.T, strict=True):
            if value > 0:
                self.add_term(vector * np.sqrt(value))
        if self.n:
            self.add_term(away * np.sqrt(self.n * other.n / n))
        self.n, self.sums, self.mean = n, self.sums + other.sums, self.mean + away * (other.n / n)

    def batch(self, part: int) -> pa.RecordBatch:
        cells = [part, self.n, self.sums, self.mean, self.values, self.vectors.ravel()]
        return pa.RecordBatch.from_arrays([pa.array([c]) for c in cells], ["part", "n", "sums", "mean", "values", "vectors"])


def _spectra(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    found = Spectrum.empty(width)
    for batch in batches:
        for row in matrix(batch.column("vector"), width):
            found.add_row(row)
    if found.n:
        yield found.batch(TaskContext.get().partitionId())


def _read(table: pa.Table | pa.RecordBatch) -> Iterator[Spectrum]:
    for row in table.to_pylist():
        values = np.array(row["values"])
        vectors = np.array(row["vectors"]).reshape(len(values), -1)
        yield Spectrum(row["n"], np.array(row["sums"], np.int64), np.array(row["mean"]), values, vectors)


def _merge(table: pa.Table) -> pa.Table:
    first, *others = _read(table)
    for other in others:
        first.add_spectrum(other)
    return pa.Table.from_batches([first.batch(min(table["part"].to_pylist()) // MERGED_AT_ONCE)])


def _spectrum(rows: DataFrame, width: int) -> Spectrum:
    """The spectrum of all rows; each task merges at most ``MERGED_AT_ONCE`` spectra."""
    states = stored(rows.mapInArrow(partial(_spectra, width=width), STATE), "spectra")
    last = states.agg(F.max("part")).first()[0]
    while last:
        states = states.groupBy(F.floor(F.col("part") / MERGED_AT_ONCE).alias("group")).applyInArrow(_merge, STATE)
        states, last = stored(states, "spectra"), last // MERGED_AT_ONCE
    return next(_read(states.toArrow()))


def _centred(vectors: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    return vectors - sums / n


def _moment_batches(batches: Iterator[pa.RecordBatch], n: int, sums: np.ndarray, basis: np.ndarray) -> Iterator[pa.RecordBatch]:
    total = np.zeros((basis.shape[1],) * 2)
    for batch in batches:
        seen = _centred(matrix(batch.column("vector"), len(sums)), n, sums) @ basis
        total += seen.T @ seen
    i, j = np.triu_indices(len(total))
    yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j] / n)], ["i", "j", "share"])


def _covariance(rows: DataFrame, n: int, sums: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Covariance of the centred rows projected on the columns of ``basis``."""
    parts = rows.mapInArrow(partial(_moment_batches, n=n, sums=sums, basis=basis), "i long, j long, share double")
    out = np.zeros((basis.shape[1],) * 2)
    for i, j, share in parts.groupBy("i", "j").agg(F.sum("share")).collect():
        out[i, j] = out[j, i] = share
    return out


@dataclass
class Whitening:
    """What centres, turns and scales a vector; ``identity_error`` is measured over the rows it was fitted to."""

    n: int
    sums: np.ndarray
    scaled: np.ndarray  # a column per component: eigenvector over the root of its eigenvalue
    explained: np.ndarray
    identity_error: float


def fit_whitening(vectors: DataFrame, components: int) -> Whitening:
    """Fits to every distinct vector once; ``vectors`` holds column ``vector`` of longs.

    Components without variance are left out. At most the square of the vectors'
    length is held in one task or on the driver.
    """
    distinct = stored(vectors.select("vector").distinct(), "distinct-vectors")
    width = distinct.agg(F.max(F.size("vector"))).first()[0]
    if not width:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)
    found = _spectrum(distinct, width)
    basis = np.linalg.qr(found.vectors[:, ::-1])[0]
    projected = _covariance(distinct, found.n, found.sums, basis)
    values, turn = np.linalg.eigh(projected)
    values, turn = values[::-1][:components], turn[:, ::-1][:, :components]
    keep = values > FLAT * values[0]
    values, axes = values[keep], (basis @ turn)[:, keep]
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(values))])
    scaled = axes / np.sqrt(values)
    error = np.abs(_covariance(distinct, found.n, found.sums, scaled) - np.eye(len(values))).max(initial=0)
    return Whitening(found.n, found.sums, scaled, values / np.trace(projected), float(error))


def _whiten_batches(batches: Iterator[pa.RecordBatch], model: Whitening) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = matrix(batch.column("vector"), len(model.sums))
        away = vectors * np.int64(model.n) - model.sums
        # Longs wrap around, so the sum is exact wherever it fits one.
        deviation = (away * away).sum(axis=1)
        centred = _centred(vectors, model.n, model.sums)
        too_large = (centred**2).sum(axis=1) * float(model.n) ** 2 >= 2.0**63
        cells = [batch.column("id"), pa.array(list(centred @ model.scaled), pa.list_(pa.float64())), pa.array(deviation, mask=too_large)]
        yield pa.RecordBatch.from_arrays(cells, ["id", "whitened", "deviation"])


def whiten(rows: DataFrame, components: int = 4, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Every vector along the first ``components`` principal components, at unit variance.

    Vectors count in components times 256, rounded down. The fit takes each distinct
    vector once. Returns one row per vector: ``id``, ``whitened`` (largest variance first),
    ``deviation`` (squared distance from the mean times the square of ``n``, exact; null where it
    exceeds a long), and the same for all rows ``n`` (distinct vectors), ``explained`` (each
    component's share of the variance) and ``identity_error`` (largest entry by which
    the whitened covariance differs from the identity).

    Vectors that are null or hold null or non-finite components are left out; shorter
    vectors count as ending in zeros; repeated rows each return. Where fewer components vary,
    ``whitened`` is shorter, and empty where all vectors are equal. An empty table gives no rows.
    """
    kept = rows.where(usable(F.col(vector))).select(F.col(vec_id).alias("id"), whole(F.col(vector)).alias("vector"))
    kept = stored(kept, "whole-vectors")
    model = fit_whitening(kept, components)
    kind = kept.schema["id"].dataType.simpleString()
    out = kept.mapInArrow(partial(_whiten_batches, model=model), f"id {kind}, whitened array<double>, deviation long")
    shares = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return out.withColumns({"n": F.lit(model.n).cast("long"), "explained": shares, "identity_error": F.lit(model.identity_error)})
