"""Whitening of embeddings by their principal components, found by Golub-Kahan-Lanczos bidiagonalisation.

Vectors are first put on a grid of ``1 / scale``: ``floor(scale * part)``. Each distinct grid vector counts
once in all statistics, so copies don't pull the components. The centred vectors are the rows of a matrix X
that never leaves the executors. Right vectors v and left vectors u are made in turn by the products Xv and
Xᵀu, each with full reorthogonalisation, and turn X into a small bidiagonal matrix, whose singular values and
vectors give those of X. A left vector has one entry a row; it is kept as the short vector w with u = Xw, and
its entries are made anew where a task needs them. One step reads the distinct vectors once and returns a
sum for each dimension. There are as many steps as dimensions, so equal variances are all found.

Rows whose vector is null or empty or has null or non-finite parts are left out. So are rows whose vector
is not as long as most are (the longer ones, if equally many). Repeated rows and rows without an id are kept.
Only components with a variance are given: none for an empty table or equal vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgraph.llm.stages import staged
from relgraph.sources.tables import table_path

WHITENED = "id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists."""
    return np.asarray(column.flatten()).reshape(len(column), -1)


def summed(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], size: int, kind: type = np.float64) -> np.ndarray:
    """The sum over all blocks of vectors of what ``part`` makes of each: ``size`` numbers."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = sum((part(matrix(batch.column(0))) for batch in batches if batch.num_rows), np.zeros(size, kind))
        yield pa.record_batch({"at": np.arange(size), "value": own})

    found = np.zeros(size, kind)
    name = "long" if kind is np.int64 else "double"
    for at, value in rows.mapInArrow(add, f"at long, value {name}").groupBy("at").agg(F.sum("value")).collect():
        found[at] = value
    return found


def bidiagonalise(times: Callable[[np.ndarray], tuple[float, np.ndarray]], size: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Right vectors V (as columns) and a bidiagonal matrix B with XV = UB for orthonormal left vectors U. ``times(w)``
    gives the length of Xw, and Xᵀ(Xw). What rounding leaves beside the two diagonals of B is kept in it."""
    rnd = np.random.default_rng(seed)
    right, left, back, b = np.zeros((size, size)), np.zeros((size, size)), np.zeros((size, size)), np.zeros((size, size))
    v, largest = rnd.standard_normal(size), 0.0  # left: W with U = XW; back: XᵀU
    for step in range(size):
        before = np.linalg.norm(v)
        for _ in range(3):
            v = v - right @ (right.T @ v)
        if np.linalg.norm(v) <= 1e-12 * max(before, largest):  # the directions so far are closed in themselves
            v = rnd.standard_normal(size)
            for _ in range(3):
                v = v - right @ (right.T @ v)
                v /= np.linalg.norm(v)
        right[:, step] = w = v / np.linalg.norm(v)
        for _ in range(2):
            along = back.T @ w  # of Xw along each left vector
            b[:, step] += along
            w = w - left @ along
        length, product = times(w)
        largest = max(largest, length)
        if length <= 1e-12 * largest:  # X has nothing new in this direction
            v = np.zeros(size)
            continue
        b[step, step] += length
        left[:, step], back[:, step] = w / length, product / length
        v = back[:, step]
    return right, b


def _deviation(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """The squared distance of ``n * x`` from ``sums``, in whole numbers. Fails where 64 bits don't hold it."""
    if x.shape[1] * (n * float(np.abs(x).max()) + float(np.abs(sums).max())) ** 2 >= 2.0 ** 62:
        x, sums = x.astype(object), sums.astype(object)
    return ((n * x - sums) ** 2).sum(axis=1).astype(np.int64)


def whiten(df: DataFrame, id_col: str = "vec_id", vector: str = "embedding", components: int = 4, scale: int = 256) -> DataFrame:
    """For each row and each of the first components (numbered from 1, by falling variance): ``whitened``, the vector's
    place along the component in standard deviations; ``explained``, the component's share of all variance;
    ``deviation``, the vector's squared distance from the mean, times ``n`` squared; ``identity_error``, how far the
    covariance of the whitened vectors is from the identity; ``n``, the number of distinct vectors."""
    spark = df.sparkSession
    v = F.col(vector)
    finite = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    grid = df.where(finite & (F.size(v) > 0)).select(F.col(id_col).cast("long").alias("id"), F.transform(v, lambda c: F.floor(c.cast("double") * scale)).alias("x"))
    usual = grid.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if usual is None:
        return spark.createDataFrame([], WHITENED)
    size = usual["size"]
    grid = grid.where(F.size("x") == size)
    distinct = staged(grid.select("x").distinct(), "distinct-vectors")
    n = distinct.count()
    sums = summed(distinct, lambda x: x.sum(axis=0), size, np.int64)
    centre = sums / n

    def product(w: np.ndarray) -> tuple[float, np.ndarray]:
        def part(x: np.ndarray) -> np.ndarray:
            x = x - centre
            u = x @ w
            return np.append(x.T @ u, u @ u)

        total = summed(distinct, part, size + 1)
        return np.sqrt(total[-1]), total[:-1]

    right, b = bidiagonalise(product, size)
    _, lengths, turned = np.linalg.svd(b)
    kept = [i for i in range(min(components, size)) if lengths[i] > 1e-10 * lengths[0]]
    if not kept:
        return spark.createDataFrame([], WHITENED)
    axes = right @ turned[kept].T
    scaled = axes / (lengths[kept] / np.sqrt(n))

    def moments(x: np.ndarray) -> np.ndarray:
        x = x - centre
        z = x @ scaled
        return np.concatenate([z.sum(axis=0), (z.T @ z).ravel(), [(x * x).sum()]])

    k = len(kept)
    total = summed(distinct, moments, k + k * k + 1)
    mean = total[:k] / n
    error = float(np.abs(total[k:-1].reshape(k, k) / n - np.outer(mean, mean) - np.eye(k)).max())
    explained = lengths[kept] ** 2 / total[-1]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, rows = matrix(batch.column("x")), np.repeat(np.arange(batch.num_rows), k)
                yield pa.record_batch({
                    "id": batch.column("id").take(pa.array(rows)), "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)),
                    "n": np.full(len(rows), n), "deviation": _deviation(x, n, sums)[rows], "whitened": ((x - centre) @ scaled).ravel(),
                    "explained": np.tile(explained, len(x)), "identity_error": np.full(len(rows), error)})

    return grid.mapInArrow(project, WHITENED)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings along their first four principal components."""
    return whiten(spark.read.parquet(table_path(data_dir, "embeddings"))).withColumnRenamed("id", "vec_id")
