"""Whitened embeddings by Golub-Kahan-Lanczos bidiagonalisation of the centred vectors.

Each step multiplies all rows by a direction and the result by the transposed
rows, in one pass that adds up one number per dimension.  The left vectors,
as long as the table, are never stored: each is the rows times a known short
vector, which also serves to keep them orthogonal.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read, settled

COMPONENTS = 16
#: An entry c becomes the integer floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 64, 1_000_000
#: Beyond this, an integer entry cannot be trusted as such in a double.
LARGEST = 2**52
#: Directions with less than this share of the total deviation count as none.
NOTHING = 1e-13


class Whitening(NamedTuple):
    """Rows and sums of the fitted vectors; a column of ``directions`` and a variance for each component."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float


def _entries(vectors: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are usable, and their entries as integers, one row each."""
    lengths = np.asarray(pc.fill_null(pc.list_value_length(vectors), -1))
    fitting = np.flatnonzero(lengths == size)
    flat = np.asarray(pc.fill_null(pc.list_flatten(vectors.take(pa.array(fitting))).cast(pa.float64()), np.nan)).reshape(-1, size)
    scaled = np.floor(SCALE * flat) + SHIFT
    whole = (np.abs(np.nan_to_num(scaled, nan=np.inf)) <= LARGEST).all(axis=1)
    return fitting[whole], scaled[whole].astype(np.int64)


def _blocks(vectors: DataFrame, size: int) -> DataFrame:
    """The distinct usable vectors, many to a row, as the bytes of an integer matrix."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, x = _entries(batch["vector"], size)
            yield pa.record_batch({"x": pa.array([row.tobytes() for row in x], pa.binary())})

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.record_batch({"x": pa.array([b"".join(batch["x"].to_pylist())], pa.binary())})

    return settled(vectors.mapInArrow(packed, "x binary").distinct().mapInArrow(joined, "x binary"))


def _summed(blocks: DataFrame, size: int, of: Callable[[np.ndarray], np.ndarray], width: int, kind: str = "double") -> np.ndarray:
    """The sum of ``of(matrix)``, ``width`` numbers, over all blocks."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(of(np.frombuffer(x, np.int64).reshape(-1, size)) for batch in batches for x in batch["x"].to_pylist())
        if np.ndim(total):
            yield pa.record_batch({"at": pa.array(np.arange(width), pa.int32()), "part": pa.array(total)})

    sums = blocks.mapInArrow(partial, f"at int, part {kind}").groupBy("at").agg(F.sum("part")).collect()
    out = np.zeros(width, np.int64 if kind == "long" else float)
    for at, value in sums:
        out[at] = value
    return out


def _orthogonal(v: np.ndarray, to: np.ndarray) -> np.ndarray:
    """``v`` without its share in the orthonormal columns of ``to``; twice is enough."""
    for _ in range(2):
        v = v - to @ (to.T @ v)
    return v


def fitted(vectors: DataFrame, components: int = COMPONENTS, seed: int = 7) -> Whitening | None:
    """The whitening of ``vectors (vector)`` over its distinct usable vectors, or None if there are none.

    Vectors that are null, hold null or non-finite entries or entries beyond
    ``LARGEST / SCALE``, or have another length than most, are not usable.
    The steps end when the components have converged and the deviation not
    yet seen is too small to hide another one as large; at the latest, after
    as many steps as there are dimensions.  Directions without any deviation
    are no components, so there may be fewer than asked for.
    """
    most = vectors.groupBy(F.size("vector").alias("size")).count().where("size > 0").orderBy(F.desc("count"), F.desc("size")).first()
    if most is None:
        return None
    size = most["size"]
    blocks = _blocks(vectors, size)
    n, *sums = _summed(blocks, size, lambda x: np.r_[len(x), x.sum(axis=0)], size + 1, "long").tolist()
    if not n:
        return None
    sums = np.array(sums)
    centred = lambda x: (n * x - sums) / n

    rng = np.random.default_rng(seed)
    right, known, left = np.zeros((size, 0)), np.zeros((size, 0)), np.zeros((size, 0))
    band, v, beta, total = np.zeros((size, size)), None, 0.0, 0.0
    for step in range(size):
        if v is None:
            v = _orthogonal(rng.standard_normal(size), right)
            v, beta = v / np.linalg.norm(v), 0.0
        right = np.c_[right, v]
        # Rows times q is the next left vector, once freed from the earlier ones (rows times the columns of ``left``).
        q = v
        for _ in range(2):
            q = q - left @ (known.T @ q)

        def products(x: np.ndarray, q: np.ndarray = q) -> np.ndarray:
            rows = centred(x)
            u = rows @ q
            return np.r_[rows.T @ u, u @ u, np.einsum("ij,ij", rows, rows)]

        *back, square, total = _summed(blocks, size, products, size + 2)
        if total == 0:
            break
        alpha = np.sqrt(square) if square > NOTHING**2 * total else 0.0
        band[step, step] = alpha
        if step:
            band[step - 1, step] = beta
        if alpha:
            left, known = np.c_[left, q / alpha], np.c_[known, np.array(back) / alpha]
            rest = _orthogonal(known[:, -1], right)
        else:
            left, known, rest = np.c_[left, np.zeros(size)], np.c_[known, np.zeros(size)], np.zeros(size)
        beta = np.linalg.norm(rest)
        v = rest / beta if beta > NOTHING * np.sqrt(total) else None
        if step + 1 >= components:
            u, s, _ = np.linalg.svd(band[:step + 1, :step + 1])
            unseen = total - (s**2).sum()
            if (beta * np.abs(u[-1, :components]) <= NOTHING * s[0]).all() and unseen < s[components - 1]**2:
                break

    _, s, turned = np.linalg.svd(band[:right.shape[1], :right.shape[1]])
    count = int((s[:components] > 1e-7 * np.sqrt(total)).sum()) if total else 0
    directions, variances = right @ turned[:count].T, s[:count]**2 / n
    whiten = directions / np.sqrt(variances)
    covariance = _summed(blocks, size, lambda x: np.ravel((y := centred(x) @ whiten).T @ y), count * count) / n if count else np.zeros(0)
    error = float(np.abs(covariance.reshape(count, count) - np.eye(count)).max(initial=0))
    return Whitening(n, sums, directions, variances, total / n, error)


def deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """For each row the sum of squares of ``n * x - sums``, exact; None where a long cannot hold it."""
    largest = n * int(np.abs(x).max(initial=0)) + int(np.abs(sums).max(initial=0))
    if largest < 2**62:
        apart = n * x - sums
        if x.shape[1] * int(np.abs(apart).max(initial=0))**2 < 2**63:
            return (apart * apart).sum(axis=1).tolist()
    exact = ((n * x.astype(object) - sums.astype(object))**2).sum(axis=1)
    return [value if value < 2**63 else None for value in exact]


def whitened(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each usable row of ``vectors (vec_id, vector)`` and component, largest variance first.

    Returns ``vec_id, component, n, deviation, whitened, explained,
    identity_error``: the number of distinct vectors fitted, the squared
    distance from their mean (times n squared, exact), the coordinate in units
    of the component's deviation, the component's share of all variance, and
    how far the covariance of the fitted vectors' coordinates is from the
    identity.  Repeated rows give repeated results.  See ``fitted`` for the
    rows left out and for tables with fewer components.  Other columns are
    ignored.
    """
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    model = fitted(vectors.select("vector"), components)
    if model is None or not len(model.variances):
        return vectors.sparkSession.createDataFrame([], schema)
    scale, count = model.directions / np.sqrt(model.variances), len(model.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, x = _entries(batch["vector"], len(model.sums))
            repeated = np.repeat(np.arange(len(at)), count)
            yield pa.record_batch({
                "vec_id": batch["vec_id"].take(pa.array(at)).take(pa.array(repeated)),
                "component": pa.array(np.tile(np.arange(1, count + 1), len(at)), pa.int32()),
                "n": pa.array(np.full(len(repeated), model.n), pa.int64()),
                "deviation": pa.array(deviations(x, model.n, model.sums), pa.int64()).take(pa.array(repeated)),
                "whitened": pa.array((((model.n * x - model.sums) / model.n) @ scale).ravel()),
                "explained": pa.array(np.tile(model.variances / model.total, len(at))),
                "identity_error": pa.array(np.full(len(repeated), model.identity_error))})

    return vectors.select("vec_id", "vector").mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16 leading whitened components of every usable row of the whole ``embeddings`` table."""
    return whitened(read(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector")))
