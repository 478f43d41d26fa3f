"""Neighbourhood layers, readouts and classification heads on node and edge tables.

Vectors are stored as arrays. Neighbours are aggregated with the built-in
``sum``/``avg``/``min``/``max`` on each array position (so a node with millions
of edges is combined map-side, partially, before the shuffle). The dense
linear algebra after each aggregate (``W x + b``, activations, normalisation)
runs in NumPy on whole Arrow batches: a column of vectors becomes one matrix. The
weights travel with the function and are small, fixed by the model.

A weight matrix ``W`` has shape (out, in) and maps a vector ``x`` to ``W x``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relgraph.models.numeric import BN_EPS, LEAKY_SLOPE


def items(col: str | Column, width: int, fill: float | None = 0.0) -> list[Column]:
    """The first ``width`` elements of an array column as doubles; nulls become ``fill``."""
    c = F.col(col) if isinstance(col, str) else col
    out = [c.getItem(j).cast("double") for j in range(width)]
    if fill is not None:
        out = [F.coalesce(x, F.lit(float(fill))) for x in out]
    return out


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """A column of lists as a (rows, width) matrix. Null lists, null elements and missing ones become 0."""
    sizes = np.asarray(vectors.value_lengths().fill_null(0)).astype(np.int64)
    values = np.nan_to_num(np.asarray(vectors.flatten().cast(pa.float64()).fill_null(0.0)))
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    places = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    kept, out = places < width, np.zeros((len(sizes), width))
    out[rows[kept], places[kept]] = values[kept]
    return out


def dense(fn, *cols: Column, widths: Sequence[int]) -> Column:
    """An array<double> column computed by ``fn`` from the input array columns, one Arrow
    batch at a time: ``fn`` receives one (rows, width) matrix per input and returns a
    (rows, out) matrix. Used for the dense linear algebra of the layers, so that Spark
    does the joins and grouping and NumPy the matrix products."""
    widths = list(widths)

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def _apply(*columns: pa.Array) -> pa.Array:
        out = np.asarray(fn(*[_matrix(c, w) for c, w in zip(columns, widths)]), dtype=float)
        return pa.ListArray.from_arrays(np.arange(len(out) + 1, dtype=np.int32) * out.shape[1], out.ravel())

    return _apply(*cols)


def leaky_relu_np(x: np.ndarray, slope: float = LEAKY_SLOPE) -> np.ndarray:
    return np.where(x > 0, x, slope * x)


def neighbour_aggregate(rows: DataFrame, key: str, width: int, how: str = "mean",
                        x: str = "x", out: str = "agg") -> DataFrame:
    """Per ``key``: element-wise mean or sum of ``x`` over its rows (one row per edge)
    and the row count ``deg``. A null element counts as 0."""
    if how not in ("mean", "sum"):
        raise ValueError(f"unknown aggregation {how!r}")
    xs = items(x, width)
    sums = [F.sum(v).alias(f"_s{j}") for j, v in enumerate(xs)]
    agg = rows.groupBy(key).agg(F.count(F.lit(1)).alias("deg"), *sums)
    parts = [F.col(f"_s{j}") for j in range(width)]
    if how == "mean":
        parts = [p / F.col("deg") for p in parts]
    return agg.select(key, "deg", F.array(*parts).alias(out))


def conv(targets: DataFrame, neighbours: DataFrame, key: str, w_neigh: np.ndarray, w_self: np.ndarray,
         bias: np.ndarray, how: str = "mean", x: str = "x", out: str = "h") -> DataFrame:
    """One neighbourhood layer: ``W_n agg(neighbour x) + b + W_s x`` for every target.

    ``targets`` has one row per target (``key``, ``x``); ``neighbours`` one row per
    edge (``key`` of the target, ``x`` of the neighbour). Targets without
    neighbours use a zero aggregate. Other target columns are kept.
    """
    w_neigh, w_self, bias = (np.asarray(a, dtype=float) for a in (w_neigh, w_self, bias))
    d_n, d_s = w_neigh.shape[1], w_self.shape[1]
    agg = neighbour_aggregate(neighbours.select(key, x), key, d_n, how)
    joined = targets.join(agg.drop("deg"), on=key, how="left")
    h = dense(lambda a, s: a @ w_neigh.T + bias + s @ w_self.T, F.col("agg"), F.col(x), widths=[d_n, d_s])
    keep = [c for c in targets.columns if c not in (x, out)]
    return joined.select(*keep, h.alias(out))


def elementwise_max(cols: Sequence[Column], width: int) -> Column:
    """Element-wise maximum of several equally wide array columns."""
    if len(cols) == 1:
        return cols[0]
    return F.array(*[F.greatest(*[c.getItem(j) for c in cols]) for j in range(width)])


def readout(nodes: DataFrame, node_types: Sequence[str], width: int, h: str = "h",
            graph: str = "graph_id", out: str = "r") -> DataFrame:
    """Per graph: for each node type the mean, min and max of ``h`` per position,
    concatenated (3 * width), then the element-wise max over the node types.

    ``nodes`` holds one row per node copy (``graph``, ``node_type``, ``h``). A type
    that a graph lacks contributes 3 * width zeros. Nodes are first summed up by graph
    and type, then the few types of a graph are merged.
    """
    hs = items(h, width)
    stats = [fn(v).alias(f"_{i * width + j}") for i, fn in enumerate((F.avg, F.min, F.max)) for j, v in enumerate(hs)]
    per_type = nodes.where(F.col("node_type").isin(*node_types)).groupBy(graph, "node_type").agg(*stats)
    merged = per_type.groupBy(graph).agg(F.count(F.lit(1)).alias("_types"), *[F.max(f"_{i}").alias(f"_{i}") for i in range(3 * width)])
    zeros = F.when(F.col("_types") < len(node_types), F.lit(0.0))
    return merged.select(graph, F.array(*[F.greatest(F.col(f"_{i}"), zeros) for i in range(3 * width)]).alias(out))


def softmax(z: Column) -> Column:
    top = F.array_max(z)
    ex = F.transform(z, lambda v: F.exp(v - top))
    total = F.aggregate(ex, F.lit(0.0), lambda acc, v: acc + v)
    return F.transform(ex, lambda v: v / total)


def argmax(z: Column) -> Column:
    """0-based position of the largest element; the first one on ties."""
    return (F.array_position(z, F.array_max(z)) - 1).cast("int")


def classify(rows: DataFrame, weight: np.ndarray, bias: np.ndarray, r: str = "r") -> DataFrame:
    """Add ``z = W r + b``, ``probs = softmax(z)`` and ``predicted = argmax(z)``."""
    weight, bias = np.asarray(weight, dtype=float), np.asarray(bias, dtype=float)
    z = dense(lambda m: m @ weight.T + bias, F.col(r), widths=[weight.shape[1]])
    scored = rows.withColumn("z", z)
    return scored.withColumn("probs", softmax(F.col("z"))).withColumn("predicted", argmax(F.col("z")))


def log_sum_exp(z: Column) -> Column:
    top = F.array_max(z)
    return top + F.log(F.aggregate(z, F.lit(0.0), lambda acc, v: acc + F.exp(v - top)))


def cross_entropy(z: Column, label: Column) -> Column:
    """``logsumexp(z) - z[label]`` per row."""
    return log_sum_exp(z) - F.element_at(z, label.cast("int") + 1)


def batch_statistics(rows: DataFrame, group: Sequence[str], width: int, x: str = "x") -> DataFrame:
    """Per group: mean and population variance of each position (arrays ``mean``, ``var``)."""
    xs = items(x, width)
    aggs = [F.avg(v).alias(f"_m{j}") for j, v in enumerate(xs)]
    aggs += [F.var_pop(v).alias(f"_v{j}") for j, v in enumerate(xs)]
    stats = rows.groupBy(*group).agg(*aggs)
    return stats.select(*group, F.array(*[F.col(f"_m{j}") for j in range(width)]).alias("mean"),
                        F.array(*[F.col(f"_v{j}") for j in range(width)]).alias("var"))


def running_statistics(stats: DataFrame, width: int, momentum: float = 0.1, batch: str = "batch_id") -> tuple[np.ndarray, np.ndarray]:
    """Mean and variance to score with: each batch in turn, numbered from 0, moves them by ``momentum`` towards its own
    ``mean`` and ``var``, from 0 and 1 on. The share that is left of each batch follows from its number, so this is one sum."""
    n = stats.agg(F.coalesce(F.max(batch) + 1, F.lit(0))).first()[0]
    share = momentum * F.pow(F.lit(1.0 - momentum), F.lit(n - 1) - F.col(batch))
    row = stats.agg(*[F.sum(share * F.col(c)[j]) for c in ("mean", "var") for j in range(width)]).first()
    sums = np.array([v or 0.0 for v in row])
    return sums[:width], sums[width:] + (1.0 - momentum) ** n


def normalise_np(x: np.ndarray, mean: np.ndarray, var: np.ndarray, gamma, beta) -> np.ndarray:
    """``gamma (x - mean) / sqrt(var + eps) + beta`` per position."""
    return np.asarray(gamma) * (x - mean) / np.sqrt(var + BN_EPS) + np.asarray(beta)


def normalise(x: Column, mean: Column, var: Column, gamma: Sequence[float], beta: Sequence[float],
              width: int) -> Column:
    """Batch normalisation of ``x`` with per-row ``mean`` and ``var`` arrays."""
    g, b = np.asarray(gamma, dtype=float), np.asarray(beta, dtype=float)
    return dense(lambda m, mu, v: normalise_np(m, mu, v, g, b), x, mean, var, widths=[width] * 3)


def vector_width(df: DataFrame, x: str = "x") -> int:
    """Width of a fixed-width vector column (0 for an empty table)."""
    value = df.agg(F.max(F.size(x))).first()[0]
    return int(value) if value is not None and value > 0 else 0
