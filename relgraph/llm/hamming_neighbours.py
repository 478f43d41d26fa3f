"""Nearest neighbours by multi-index hashing of learned binary codes.

Vectors are centred, turned to principal axes, rotated so that signs lose least, and cut to sign bits.
A code is split into substrings and each substring is indexed. Codes within a Hamming radius ``r`` of a
query differ by at most ``r / substrings`` bits in one substring (the pigeonhole principle), so probing
those values finds every code within the radius. Found rows are ranked by their true distance.

The rotation and the radius are fitted on about ``SAMPLE_ROWS`` rows: the radius holds ``RECALL`` of the
true neighbours within the sample. More rows bring neighbours nearer, so this holds for larger tables.
Where a block has fewer than k codes in the radius, its k nearest codes are taken, so each query gets k
neighbours if there are so many. All rows are indexed, in blocks of about ``BLOCK_ROWS``; queries pass
by each block as a stream, and the best k of all blocks are kept.

Vectors that are null, zero, of another length than most, or hold null or non-finite parts take no part,
as queries or as neighbours; nor do rows without an id. Ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relgraph.llm.embedding_duplicates import matrix, usable
from relgraph.sources.tables import table_path

SAMPLE_ROWS = 20_000
BLOCK_ROWS = 16_384
RECALL = 0.97
SUBSTRING_BITS = 8


def sign_bits(values: np.ndarray) -> np.ndarray:
    """Sign bits, packed into bytes: each byte is one substring."""
    return np.packbits(values > 0, axis=1)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hamming distances of all codes of two sets."""
    return np.bitwise_count(a[:, None] ^ b).sum(axis=2, dtype=np.int64)


@dataclass
class BinaryCodes:
    """A fitted code: mean, rotation and search radius."""

    mean: np.ndarray
    rotation: np.ndarray
    radius: int

    @classmethod
    def fit(cls, sample: np.ndarray, k: int, recall: float = RECALL, rounds: int = 30) -> BinaryCodes:
        mean = sample.mean(axis=0)
        centred = sample - mean
        axes = np.linalg.eigh(centred.T @ centred)[1][:, ::-1]
        turned = centred @ axes
        rotation = np.linalg.qr(np.random.default_rng(3).normal(size=axes.shape))[0]
        for _ in range(rounds):  # the rotation that brings vectors nearest to their signs
            left, _, right = np.linalg.svd(np.sign(turned @ rotation).T @ turned)
            rotation = (left @ right).T
        codes = sign_bits(turned @ rotation)
        queries = np.random.default_rng(4).choice(len(sample), min(500, len(sample)), replace=False)
        apart = (sample ** 2).sum(axis=1) - 2 * sample[queries] @ sample.T
        apart[np.arange(len(queries)), queries] = np.inf
        nearest = np.argsort(apart, axis=1)[:, :min(k, max(len(sample) - 1, 1))]
        bits = np.bitwise_count(codes[queries][:, None] ^ codes[nearest]).sum(axis=2, dtype=np.int64)
        return cls(mean, axes @ rotation, int(np.quantile(bits, recall, method="higher")))

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        return sign_bits((vectors - self.mean) @ self.rotation)


class SubstringIndex:
    """The codes of a block of vectors, indexed by each of their substrings."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, codes: BinaryCodes):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors, self.model = ids[order], vectors[order], codes
        self.codes = codes.encode(self.vectors)
        self.rows = np.argsort(self.codes, axis=0, kind="stable")
        self.starts = np.stack([np.searchsorted(np.sort(c), np.arange(257)) for c in self.codes.T])
        masks = np.arange(256, dtype=np.uint8)
        self.masks = masks[np.bitwise_count(masks) <= codes.radius // self.codes.shape[1]]

    def within_radius(self, code: np.ndarray) -> np.ndarray:
        """Rows whose code lies within the radius of ``code``."""
        seen = np.zeros(len(self.ids), bool)
        for part, value in enumerate(code):
            for probe in value ^ self.masks:
                seen[self.rows[self.starts[part, probe]:self.starts[part, int(probe) + 1], part]] = True
        rows = np.flatnonzero(seen)
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(axis=1, dtype=np.int64) <= self.model.radius]

    def nearest(self, query: int, vector: np.ndarray, code: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        rows = self.within_radius(code)
        rows = rows[self.ids[rows] != query]
        if len(rows) < k:
            others = np.flatnonzero(self.ids != query)
            rows = np.sort(others[np.argsort(distances(code[None], self.codes[others])[0], kind="stable")[:k]])
        apart = np.sqrt(((self.vectors[rows] - vector) ** 2).sum(axis=1))
        best = np.argsort(apart, kind="stable")[:k]
        return self.ids[rows[best]], apart[best]


def nearest_neighbours(df: DataFrame, queries: Column, id_col: str = "vec_id", vector: str = "embedding", k: int = 10) -> DataFrame:
    """``(query_id, rank, id, distance)``: the k nearest other rows of each row where ``queries`` holds."""
    rows = (df.select(F.col(id_col).alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks"))
            .where(usable("vector") & F.col("id").isNotNull()))
    schema = "query_id long, id long, distance double"
    size = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if size is None:
        ranked = df.sparkSession.createDataFrame([], schema)
    else:
        rows, total = rows.where(F.size("vector") == size["size"]), size["count"]
        sample = rows.select("vector").sample(min(1.0, SAMPLE_ROWS / total), seed=6).limit(2 * SAMPLE_ROWS).toArrow().column(0)
        if not len(sample):
            sample = rows.select("vector").limit(1).toArrow().column(0)
        codes, blocks = BinaryCodes.fit(matrix(sample), k), -(-total // BLOCK_ROWS)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """In each block the indexed rows come first, then the queries."""
            block, kept, index = None, [], None
            for batch in batches:
                numbers, asks = np.asarray(batch.column("block")), np.asarray(batch.column("query").to_numpy(zero_copy_only=False), bool)
                ids, vectors = np.asarray(batch.column("id")), matrix(batch.column("vector"))
                for number in np.unique(numbers).tolist():
                    if number != block:
                        block, kept, index = number, [], None
                    own = numbers == number
                    kept.append((ids[own & ~asks], vectors[own & ~asks]))
                    asked = np.flatnonzero(own & asks)
                    if not len(asked):
                        continue
                    if index is None:
                        index = SubstringIndex(*(np.concatenate(x) for x in zip(*kept)), codes)
                    found = [(ids[q], *index.nearest(ids[q], vectors[q], code, k)) for q, code in zip(asked, codes.encode(vectors[asked]))]
                    yield pa.record_batch({"query_id": np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]),
                                           "id": np.concatenate([i for _, i, _ in found]), "distance": np.concatenate([d for _, _, d in found])})

        indexed = rows.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), F.lit(False).alias("query"), "id", "vector")
        asked = rows.where("asks").select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), F.lit(True).alias("query"), "id", "vector")
        ranked = indexed.unionByName(asked).repartition("block").sortWithinPartitions("block", "query").mapInArrow(search, schema)
    order = Window.partitionBy("query_id").orderBy("distance", "id")
    return ranked.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "distance")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every row whose id is divisible by 100, among all rows."""
    found = nearest_neighbours(spark.read.parquet(table_path(data_dir, "embeddings")), F.col("vec_id") % 100 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))
