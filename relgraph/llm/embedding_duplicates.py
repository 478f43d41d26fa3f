"""Near-duplicate embeddings within each label, by tiled comparison in the order of principal axes.

Unit vectors are turned to their principal axes, so that the leading dimensions hold most of the
length. Two blocks of vectors are compared tile by tile: products of the leading dimensions come
first, the rest is bounded by the product of the remaining lengths, and a pair is dropped as soon as
its cosine cannot reach the threshold. What is left is verified in double precision on the vectors as
given, so the axes decide only how fast it goes. They are fitted on about ``SAMPLE_ROWS`` rows.

A label's vectors are cut into cells along the first axis, as wide as two linked vectors can lie
apart, and each cell into blocks of about ``BLOCK_ROWS``; only blocks of a cell and the next one meet.
Equal vectors are first collapsed to the one of smallest id. A task returns link counts and the links
that join components, at most one a vector, never all pairs.

Rows with a null label, and vectors that are null, empty, zero or hold null or non-finite parts, link
with nothing. Vectors of different lengths never link. Rows without an id are left out of all links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgraph.llm.arrays import runs
from relgraph.llm.components import connected_components, joining_links
from relgraph.llm.stages import staged
from relgraph.sources.tables import table_path

SAMPLE_ROWS = 20_000
BLOCK_ROWS = 2048
STEPS = (8, 16, 32)
PAIR_SCHEMA = "id long, links long, other long"


def usable(vector: str) -> F.Column:
    """Whether a vector has only finite parts and is not zero."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long vectors as a matrix in double precision."""
    flat = column.combine_chunks().flatten() if isinstance(column, pa.ChunkedArray) else column.flatten()
    return np.asarray(flat).astype(np.float64).reshape(len(column), -1)


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def principal_axes(df: DataFrame, vector: str, rows: int = SAMPLE_ROWS) -> dict[int, np.ndarray]:
    """Axes of the unit vectors of a sample, by vector length, in falling order of variance."""
    total = df.count()
    sample = df.sample(min(1.0, rows / max(total, 1)), seed=5).select(vector).limit(2 * rows).toArrow().column(0)
    sizes = np.asarray(sample.combine_chunks().value_lengths())
    found = {}
    for size in np.unique(sizes).tolist():
        units = unit(matrix(sample.filter(pa.array(sizes == size))))
        found[size] = np.linalg.eigh(units.T @ units)[1][:, ::-1]
    return found


def linked(a: np.ndarray, b: np.ndarray, axes: np.ndarray, threshold: float, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Rows of two blocks of unit vectors whose cosine reaches the threshold; ``same``: one block,
    each pair once."""
    x, y = a @ axes, b @ axes
    cuts = [0, *(s for s in STEPS if s < x.shape[1]), x.shape[1]]
    first = x[:, :cuts[1]] @ y[:, :cuts[1]].T
    rest = lambda v, cut: np.sqrt(np.maximum(1 - np.einsum("ij,ij->i", v[:, :cut], v[:, :cut]), 0))
    alive = first + rest(x, cuts[1])[:, None] * rest(y, cuts[1]) >= threshold - 1e-7
    i, j = np.nonzero(np.triu(alive, 1) if same else alive)
    part = first[i, j]
    for start, stop in zip(cuts[1:], cuts[2:]):
        if not len(i):
            break
        part = part + np.einsum("ij,ij->i", x[i, start:stop], y[j, start:stop])
        alive = part + rest(x, stop)[i] * rest(y, stop)[j] >= threshold - 1e-7
        i, j, part = i[alive], j[alive], part[alive]
    exact = np.einsum("ij,ij->i", a[i], b[j]) >= threshold
    return i[exact], j[exact]


def embedding_components(df: DataFrame, id_col: str = "vec_id", vector: str = "embedding", label: str = "label",
                         threshold: float = 0.98) -> DataFrame:
    """``(id, n_links, component_id, kept)`` of every row: how many other vectors it links with, the
    smallest id that links reach, and whether this is its own."""
    rows = df.select(F.col(id_col).alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    able = rows.where(usable("vector") & F.col("label").isNotNull() & F.col("id").isNotNull())
    classes = staged(able.groupBy("label", "vector").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")), "vectors")
    axes = principal_axes(classes, "vector")
    width = float(np.sqrt(2 - 2 * threshold)) + 1e-6

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The cell of each vector along the first axis."""
        for batch in batches:
            sizes, cells = np.asarray(batch.column("vector").value_lengths()), np.zeros(batch.num_rows, np.int64)
            for size in np.unique(sizes).tolist():
                first = axes[size][:, 0] if size in axes else np.eye(size)[:, 0]
                cells[sizes == size] = np.floor(unit(matrix(batch.column("vector").filter(pa.array(sizes == size)))) @ first / width)
            yield batch.append_column("size", pa.array(sizes, pa.int32())).append_column("cell", pa.array(cells))

    placed = classes.mapInArrow(place, classes.schema.simpleString()[7:-1].replace(":", " ") + ", size int, cell long")
    cell = ["label", "size", "cell"]
    blocks = placed.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    after = blocks.select("label", "size", (F.col("cell") - 1).alias("cell"), F.col("blocks").alias("after"))
    before = blocks.select("label", "size", (F.col("cell") + 1).alias("cell"), F.col("blocks").alias("before"))
    sized = placed.join(blocks.join(after, cell, "left").join(before, cell, "left").fillna(0, ["after", "before"]), cell)
    own = F.pmod(F.xxhash64("first"), F.col("blocks")).cast("int")
    upto = lambda n: F.filter(F.sequence(F.lit(0), n), lambda k: k < n)
    meet = lambda c, left, right, side: F.struct(c.alias("at"), left.alias("left"), right.alias("right"), F.lit(side).alias("side"))
    # Within a cell blocks meet as (smaller, larger); the next cell's blocks are numbered from the cell's own on.
    pairs = F.concat(
        F.transform(upto(F.col("blocks")), lambda k: F.struct(F.col("cell").alias("at"), F.least(k, own).alias("left"), F.greatest(k, own).alias("right"),
                                                              F.when(own <= k, 0).otherwise(1).alias("side"))),
        F.transform(upto(F.col("after")), lambda k: meet(F.col("cell"), own, k + F.col("blocks"), 0)),
        F.transform(upto(F.col("before")), lambda k: meet(F.col("cell") - 1, k, own + F.col("before"), 1)))
    keys = ["label", "size", "at", "left", "right"]
    dealt = sized.select("label", "size", "first", "copies", "vector", F.explode(pairs).alias("pair")).select("label", "size", "pair.*", "first", "copies", "vector")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, len(keys)):
            ids, copies, side = (np.asarray(table.column(c)) for c in ("first", "copies", "side"))
            vectors = unit(matrix(table.column("vector")))
            turn = axes.get(vectors.shape[1], np.eye(vectors.shape[1]))
            same = table.column("left")[0] == table.column("right")[0]
            a, b = (np.flatnonzero(side == 0),) * 2 if same else (np.flatnonzero(side == 0), np.flatnonzero(side == 1))
            i, j = linked(vectors[a], vectors[b], turn, threshold, same)
            i, j = a[i], b[j]
            if len(i):
                links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
                root, has = joining_links(i, j, len(ids)), links > 0
                yield pa.record_batch({"id": ids[has], "links": links[has].astype(np.int64), "other": ids[root[has]]})

    found = staged(dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, PAIR_SCHEMA), "vector-links")
    joined = connected_components(found, "id", "other").withColumnRenamed("node", "first")
    counts = found.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links"))
    whole = classes.join(counts, "first", "left").join(joined, "first", "left").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    given = rows.withColumn("known", F.col("id").isNotNull())
    out = given.join(whole.withColumn("known", F.lit(True)), ["label", "vector", "known"], "left")
    component = F.coalesce("component_id", "id")
    return out.select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                      F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of at least 0.98 within a label."""
    return embedding_components(spark.read.parquet(table_path(data_dir, "embeddings"))).withColumnRenamed("id", "vec_id")
