"""Whitening of embeddings: uncorrelated components of variance one.

1. Vectors become whole numbers (STEPS to a unit, plus an offset), so that sums do
   not depend on how rows are spread.
2. Two passes give the sums, then the covariance of the centred vectors.  Each task
   adds up its rows in one small matrix; Spark adds the matrices entry by entry.
3. The driver gets one number for each pair of dimensions, however many rows there
   are.  Single-precision eigenvectors are a start; Ogita and Aishima's iteration
   corrects them with matrix products in extended precision, doubling the right
   digits each time.  Eigenvalues too close for it form clusters, which are solved
   again on their own, shifted to near zero where their differences show.
4. A third pass projects every vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.llm.corpus import written
from riskbook.sources.tables import read_table

COMPONENTS = 8
STEPS = 1024
OFFSET = 100_000
# Entries beyond this are read as this, so that sums stay exact.
LARGEST = 2.0 ** 20
# Directions with a smaller share of the variance are rounding, not data.
LEAST_SHARE = 1e-15
_ROWS = 4096


def _clusters(near: np.ndarray) -> list[np.ndarray]:
    """Groups of two or more indexes linked by `near`."""
    group = np.arange(len(near))
    for _ in group:
        least = np.where(near, group, len(group)).min(axis=1)
        if (least >= group).all():
            break
        group = np.minimum(group, least)
    return [np.flatnonzero(group == g) for g in np.unique(group) if (group == g).sum() > 1]


def eigen(matrix: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix."""
    matrix = np.asarray(matrix, np.longdouble)
    scale = np.abs(matrix).max(initial=0)
    if not scale:
        return np.zeros(len(matrix), np.longdouble), np.eye(len(matrix), dtype=np.longdouble)
    a = matrix / scale
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    one = np.eye(len(a), dtype=np.longdouble)
    for _ in range(rounds):
        lack = one - x.T @ x
        turned = x.T @ a @ x
        values = np.diag(turned) / (1 - np.diag(lack))
        gap = values[None, :] - values[:, None]
        error = 2 * (np.linalg.norm(turned - np.diag(values)) + np.linalg.norm(a) * np.linalg.norm(lack))
        near = np.abs(gap) <= error
        step = np.where(near, lack / 2, (turned + values[None, :] * lack) / np.where(near, 1, gap))
        x = x + x @ step
        for members in _clusters(near):
            # Only the differences inside the cluster are left to solve.
            part = x[:, members]
            inner = part.T @ (a @ part - values[members].mean() * part)
            size = np.abs(inner).max()
            if size:
                turn = np.linalg.eigh((inner / size).astype(np.float64))[1].astype(np.longdouble)
                # One step of Newton's method keeps the columns orthonormal to all digits.
                x[:, members] = part @ (turn @ (3 * np.eye(len(turn)) - turn.T @ turn) / 2)
        if np.abs(step).max() < 1e-17:
            break
    values = np.diag(x.T @ a @ x) / np.diag(x.T @ x)
    order = np.argsort(-values)
    return values[order] * scale, x[:, order] / np.sqrt(np.diag(x.T @ x))[order]


def _usable(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """`key` and the vector as doubles, where every entry is a finite number."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return rows.where(F.col(vector).isNotNull() & finite).select(F.col(key), F.col(vector).cast("array<double>").alias("vector"))


def _whole(column: pa.Array, dims: int) -> np.ndarray:
    """Vectors as whole numbers, without the offset."""
    flat = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
    return np.floor(STEPS * np.clip(flat, -LARGEST, LARGEST))


def _blocks(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, len(batch), _ROWS):
            part = batch.slice(at, _ROWS)
            yield part, _whole(part.column("vector"), dims)


def _sums(vectors: DataFrame, dims: int) -> np.ndarray:
    """Per dimension the sum of the whole numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(dims, np.int64)
        for _, x in _blocks(batches, dims):
            total += x.sum(axis=0).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"i": pa.array(np.arange(dims, dtype=np.int32)), "total": pa.array(total)})

    rows = vectors.mapInArrow(run, "i int, total long").groupBy("i").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    return np.array([int(r["total"]) for r in sorted(rows)], object)


def _products(vectors: DataFrame, middle: np.ndarray) -> np.ndarray:
    """Sum of outer products of the vectors less `middle`, a whole vector near
    their mean.  Whole numbers add up exactly below 2 ** 53."""
    dims = len(middle)
    row, column = np.triu_indices(dims)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims, dims))
        for _, x in _blocks(batches, dims):
            y = x - middle
            total += y.T @ y
        yield pa.RecordBatch.from_pydict({"i": pa.array(row.astype(np.int32)), "j": pa.array(column.astype(np.int32)), "total": pa.array(total[row, column])})

    out = np.zeros((dims, dims), np.longdouble)
    for r in vectors.mapInArrow(run, "i int, j int, total double").groupBy("i", "j").agg(F.sum("total").alias("total")).collect():
        out[r["i"], r["j"]] = out[r["j"], r["i"]] = r["total"]
    return out


def whiten(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component.

    component counts from 1 by falling variance; n is the number of usable vectors;
    deviation is the vector's squared distance from the mean times n squared, exact;
    whitened has mean 0 and variance 1; explained is the component's share of all
    variance; identity_error is the largest entry by which the covariance of
    `whitened` differs from the identity.

    Vectors that are null or hold null or non-finite entries are left out.  So are
    vectors shorter or longer than most, which no matrix can hold.  Rows given
    twice count twice, a null key is kept, other columns are ignored.  Directions
    without variance get no rows; without vectors, or with equal ones, there are none.
    """
    usable = _usable(rows, key, vector)
    key_type = usable.schema[key].dataType.simpleString()
    sizes = usable.groupBy(F.size("vector").alias("dims")).count().where("dims > 0").orderBy(F.desc("count"), "dims").first()
    types = (f"`{key}` {key_type}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")
    if sizes is None:
        return rows.sparkSession.createDataFrame([], types)
    dims, n = sizes["dims"], sizes["count"]
    vectors = usable.where(F.size("vector") == dims)

    sums = _sums(vectors, dims)
    middle = np.array([round(int(s) / n) for s in sums], np.int64)
    rest = np.array([int(s) - n * int(m) for s, m in zip(sums, middle)], np.int64)  # n * (mean - middle)
    shift = rest.astype(np.longdouble) / n
    covariance = _products(vectors, middle) / n - np.outer(shift, shift)
    values, axes = eigen(covariance)
    trace = np.trace(covariance)
    k = int((values[:components] > LEAST_SHARE * trace).sum())
    if not k:
        return rows.sparkSession.createDataFrame([], types)
    project = (axes[:, :k] / np.sqrt(values[:k])).astype(np.float64)
    centre = shift.astype(np.float64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _blocks(batches, dims):
            y = x - middle
            white = (y - centre) @ project
            squares = np.einsum("ij,ij->i", y, y).astype(np.int64)
            cross = y.astype(np.int64) @ rest
            flat = pa.FixedSizeListArray.from_arrays(pa.array(white.ravel()), k).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([part.column(key), pa.array(squares), pa.array(cross), flat], [key, "squares", "cross", "white"])

    projected = written(vectors.mapInArrow(run, f"`{key}` {key_type}, squares long, cross long, white array<double>"), "whitened")
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    found = projected.agg(*[F.covar_pop(F.col("white")[i], F.col("white")[j]) for i, j in pairs]).first()
    error = max(abs(c - (i == j)) for c, (i, j) in zip(found, pairs))

    # (n x - S)^2 summed, with x = y + middle and S = n middle + rest.
    exact = f"CAST({n} AS DECIMAL(19,0)) * CAST({n} AS DECIMAL(19,0)) * squares - CAST({2 * n} AS DECIMAL(19,0)) * cross + {sum(int(r) ** 2 for r in rest)}"
    shares = F.array(*[F.lit(float(v / trace)) for v in values[:k]])
    spread = projected.select(key, F.expr(exact).cast("decimal(38,0)").alias("deviation"), F.posexplode("white").alias("at", "whitened"))
    return spread.select(key, (F.col("at") + 1).cast("int").alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                         shares[F.col("at")].alias("explained"), F.lit(float(error)).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened components of all embeddings; a deviation too large for a long is null."""
    rows = whiten(read_table(spark, data_dir, "embeddings"))
    return rows.withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))
