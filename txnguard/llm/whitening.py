"""Whitened embeddings by incremental eigendecomposition.

Whitening turns embeddings so that their dimensions no longer vary together and all vary alike, which
makes distances between them fair.  It needs the eigenvectors of the covariance.  Every partition keeps a spectrum, the
eigenvalues and axes of what it has read so far, and takes in more rows by centred rank-one updates: the new
eigenvalues are the roots of the secular equation, and axes that an update does not touch are deflated, that is left as they
are.  The partitions' spectra are joined by the same updates.  The result spans the whole space, so one more pass over the
data, which projects it on these axes, gives the eigenvectors to double precision (Rayleigh-Ritz).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.llm.staging import read_table, stage

#: Scaled components are held within this size, so that sums over eight billion vectors stay exact.
LARGEST = 2.0**30
WHITENED = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
            "identity_error double")


def integer_vectors(vectors: DataFrame, levels: int = 64, shift: int = 1_000_000) -> DataFrame:
    """(vec_id, x): each component c of ``embedding`` as floor(levels * c) + shift.

    Vectors that are null, or hold a null or non-finite component, are left out.
    """
    usable = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    scaled = F.transform("embedding", lambda c: F.floor(
        F.greatest(F.least(levels * c.cast("double"), F.lit(LARGEST)), F.lit(-LARGEST))).cast("long") + F.lit(shift))
    return vectors.where(usable).select("vec_id", scaled.alias("x"))


def secular_roots(poles: np.ndarray, z: np.ndarray) -> np.ndarray:
    """``poles[j] - root[i]`` for the roots of 1 + sum(z**2 / (poles - root)) = 0, with rising poles.

    Each root lies between two poles, the last one above all.  It is sought from the nearer pole, so that the
    differences keep their precision however close the two are.
    """
    gaps = np.append(np.diff(poles), z @ z)
    middle = poles + gaps / 2
    left = 1 + (z**2 / (poles - middle[:, None])).sum(1) > 0
    left[-1] = True
    origin = np.where(left, poles, poles + gaps)
    low, high = np.where(left, 0.0, -gaps / 2), np.where(left, gaps / 2, 0.0)
    high[-1] = gaps[-1]
    apart = poles - origin[:, None]
    for _ in range(60):
        at = (low + high) / 2
        above = 1 + (z**2 / (apart - at[:, None])).sum(1) > 0
        low, high = np.where(above, low, at), np.where(above, at, high)
    return apart - ((low + high) / 2)[:, None]


def add_rank_one(values: np.ndarray, axes: np.ndarray, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and axes of a matrix, given as its own, plus the outer product of ``vector`` with itself."""
    order = np.argsort(values)
    values, axes = values[order], axes[:, order]
    z = axes.T @ vector
    length = np.linalg.norm(z)
    least = 8 * np.finfo(float).eps * max(np.abs(values).max(), length**2)
    live: list[int] = []
    for i in np.flatnonzero(np.abs(z) * length > least).tolist():
        if live:  # of two equal eigenvalues, one axis can be turned away from the vector
            j = live[-1]
            both = np.hypot(z[i], z[j])
            c, s = z[i] / both, z[j] / both
            if (values[i] - values[j]) * abs(c * s) <= least:
                axes[:, [j, i]] = axes[:, [j, i]] @ np.array([[c, s], [-s, c]])
                values[j], values[i] = c * c * values[j] + s * s * values[i], s * s * values[j] + c * c * values[i]
                z[j], z[i] = 0.0, both
                live.pop()
        live.append(i)
    if not live:
        return values, axes
    poles, z = values[live], z[live]
    apart = secular_roots(poles, z)
    # The vector for which these roots are exact: with it the new axes are at right angles.
    between = poles[:, None] - poles
    np.fill_diagonal(between, 1.0)
    exact = np.sqrt(np.abs((-apart / between).prod(0))) * np.sign(z)
    turned = exact / apart
    turned /= np.linalg.norm(turned, axis=1, keepdims=True)
    axes[:, live] = axes[:, live] @ turned.T
    values[live] = poles - np.diag(apart)
    return values, axes


@dataclass
class Spectrum:
    """The number of vectors read, their mean, and the eigenvalues and axes of their centred squares' sum."""

    n: float
    mean: np.ndarray
    values: np.ndarray
    axes: np.ndarray

    @classmethod
    def empty(cls, width: int) -> Spectrum:
        return cls(0.0, np.zeros(width), np.zeros(width), np.eye(width))

    @classmethod
    def unpack(cls, state: np.ndarray) -> Spectrum:
        width = int(np.sqrt(len(state))) - 1  # of 1 + 2 * width + width**2 numbers
        return cls(state[0], state[1:width + 1], state[width + 1:2 * width + 1], state[2 * width + 1:].reshape(width, width))

    def pack(self) -> np.ndarray:
        return np.concatenate([[self.n], self.mean, self.values, self.axes.ravel()])

    def update(self, n: float, mean: np.ndarray, rows: np.ndarray) -> None:
        """Takes in ``n`` vectors with this mean; ``rows`` have the same squares' sum as the vectors less the mean."""
        total = self.n + n
        between = (mean - self.mean) * np.sqrt(self.n * n / total)
        for row in [*rows, between]:
            self.values, self.axes = add_rank_one(self.values, self.axes, row)
        self.n, self.mean = total, self.mean + (mean - self.mean) * (n / total)

    def add(self, vectors: np.ndarray) -> None:
        """Takes in the rows of a matrix, first condensed to no more rows than there are dimensions."""
        mean = vectors.mean(0)
        self.update(len(vectors), mean, np.linalg.qr(vectors - mean, mode="r"))

    def join(self, other: Spectrum) -> None:
        """Takes in what another spectrum has read."""
        self.update(other.n, other.mean, (other.axes * np.sqrt(np.maximum(other.values, 0))).T)


def _matrix(vectors: Sequence[np.ndarray], width: int) -> np.ndarray:
    """Vectors as rows; missing dimensions are zero."""
    out = np.zeros((len(vectors), width), np.int64)
    for i, values in enumerate(vectors):
        out[i, :len(values)] = values
    return out


def _reduced(vectors: DataFrame, read: Callable[[Iterator[pd.DataFrame]], np.ndarray | None],
             merge: Callable[[list[np.ndarray]], np.ndarray], fan_in: int = 32) -> np.ndarray:
    """``read`` turns each partition into one array, and ``merge`` joins them, ``fan_in`` at a time; the
    last ones, no more than that, are joined here."""
    def first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = read(batches)
        if state is not None:
            yield pd.DataFrame({"part": [TaskContext.get().partitionId()], "state": [state]})

    def join(states: pd.DataFrame) -> pd.DataFrame:
        states = states.sort_values("part")
        return pd.DataFrame({"part": [states["part"].iloc[0] // fan_in], "state": [merge(states["state"].tolist())]})

    schema = "part long, state array<double>"
    states = stage(vectors.mapInPandas(first, schema), "partition-states")
    while states.count() > fan_in:
        states = stage(states.groupBy(F.floor(F.col("part") / fan_in)).applyInPandas(join, schema), "partition-states")
    return merge([np.array(row.state) for row in states.orderBy("part").collect()])


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: exact sums of the distinct vectors, the components (one a column) and their eigenvalues."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float
    identity_error: float = 0.0

    def from_mean(self, vectors: Sequence[np.ndarray]) -> np.ndarray:
        """``n`` times each vector, less the sums: exact integers, even where their parts exceed 64 bits."""
        return self.n * _matrix(vectors, len(self.sums)) - self.sums

    def apply(self, from_mean: np.ndarray) -> np.ndarray:
        return from_mean / self.n @ (self.components / np.sqrt(self.eigenvalues))


def _batches(frames: Iterator[pd.DataFrame]) -> Iterator[list[np.ndarray]]:
    return (frame["x"].tolist() for frame in frames if len(frame))


def fit_whitening(vectors: DataFrame, components: int = 16) -> Whitening | None:
    """Fits the first ``components`` on each distinct vector of ``vectors`` (x) once.

    A vector with fewer dimensions than the widest has zeros there.  Directions in which nothing varies have no component, so
    there may be fewer; None if there are none at all.  Memory holds a square matrix of the dimensions for each task.
    """
    distinct = stage(vectors.select("x").distinct(), "distinct-vectors")
    n = distinct.count()
    totals = distinct.select(F.posexplode("x").alias("place", "x")).groupBy("place").agg(F.sum("x").alias("total")).collect()
    if not totals:
        return None
    sums = np.zeros(len(totals), np.int64)
    for place, total in totals:  # one row for each dimension
        sums[place] = total
    width = len(sums)
    plain = Whitening(n, sums, np.eye(width), np.ones(width), 1.0)

    def spectrum(frames: Iterator[pd.DataFrame]) -> np.ndarray | None:
        found = Spectrum.empty(width)
        for rows in _batches(frames):
            found.add(plain.from_mean(rows) / n)
        return found.pack() if found.n else None

    def joined(states: list[np.ndarray]) -> np.ndarray:
        found = Spectrum.empty(width)
        for state in states:
            found.join(Spectrum.unpack(state))
        return found.pack()

    def squares(model: Whitening) -> np.ndarray:
        """The covariance of the vectors that ``model`` has turned."""
        def read(frames: Iterator[pd.DataFrame]) -> np.ndarray:
            size = model.components.shape[1]
            total = np.zeros((size, size))
            for rows in _batches(frames):
                turned = model.apply(model.from_mean(rows))
                total += turned.T @ turned
            return total.ravel()

        size = model.components.shape[1]
        return _reduced(distinct, read, lambda states: np.sum(states, axis=0)).reshape(size, size) / n

    axes, _ = np.linalg.qr(Spectrum.unpack(_reduced(distinct, spectrum, joined)).axes)
    values, turn = np.linalg.eigh(squares(Whitening(n, sums, axes, np.ones(width), 1.0)))
    best = [i for i in np.argsort(-values, kind="stable")[:components] if values[i] > 1e-12 * values.max() > 0]
    if not best:
        return None
    model = Whitening(n, sums, (axes @ turn)[:, best], values[best], float(values.sum()))
    error = float(np.abs(squares(model) - np.eye(len(best))).max())
    return Whitening(n, sums, model.components, model.eigenvalues, model.trace, error)


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Every row of ``vectors`` (vec_id, x), repeated ones too, on each component, the one that explains most first.

    Returns vec_id, component (from 1), n (distinct vectors), deviation (the squared distance from the mean, times n squared;
    null if it exceeds 64 bits), whitened, explained (the component's share of all variance) and identity_error (how far
    the covariance of the whitened vectors is from the identity).  No rows if the vectors do not vary.
    """
    model = fit_whitening(vectors, components)
    if model is None:
        return vectors.sparkSession.createDataFrame([], WHITENED)
    size = len(model.eigenvalues)

    def turn(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            from_mean = model.from_mean(frame["x"].tolist())
            exact = pd.Series((from_mean**2).sum(1), dtype="Int64")
            exact[(from_mean.astype(float)**2).sum(1) >= 2.0**63] = pd.NA
            yield pd.DataFrame({
                "vec_id": frame["vec_id"].astype("Int64").repeat(size).array,
                "component": np.tile(np.arange(1, size + 1, dtype=np.int32), len(frame)), "n": model.n,
                "deviation": exact.repeat(size).array, "whitened": model.apply(from_mean).ravel(),
                "explained": np.tile(model.eigenvalues / model.trace, len(frame)), "identity_error": model.identity_error})

    return vectors.select("vec_id", "x").mapInPandas(turn, WHITENED)


def whitening_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ``embeddings`` table on its first 16 whitened components."""
    return whiten(stage(integer_vectors(read_table(spark, tables_dir, "embeddings")), "integer-vectors"))
