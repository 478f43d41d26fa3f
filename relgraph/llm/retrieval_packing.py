"""Packing of documents into training sequences, each filled with lexically related documents.

Tokens get BM25 weights from counts over the whole corpus. Each document is posted under its ``LEADING``
tokens of the highest weight, the most widespread of them first, and the corpus is range-partitioned in
the order of these postings. Documents anywhere in the corpus that share characteristic tokens thus come to
stand together, and a group of any size spreads over as many tasks as it fills.

Each run of about ``SHARD_TOKENS`` tokens in that order is a shard of the inverted index. A sequence starts
with a seed document; the index scores all documents of the shard by all tokens of the seed, and the best
unused ones fill the sequence one after another. The last one is cut where the sequence is full, and its
rest is the next seed. Only the last sequence of a shard is shorter than ``window``; it is to be padded
unless its length is a power of two.

Null and empty texts consist of the end id alone.

Where a column names the documents' parts, such as their languages, a shard ends with its part, so that no
sequence mixes two of them.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgraph.llm.arrays import slices
from relgraph.llm.stages import staged
from relgraph.llm.tokens import byte_encoder, id_type
from relgraph.sources.tables import table_path

SHARD_TOKENS = 1 << 18
LEADING = 8
TEXTS = 1000  # handed to an encoding task at a time
PIECES = "id long, part string, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class TermWeights:
    """BM25 weights of the tokens of a document, by how many documents of the corpus hold each token."""

    def __init__(self, held: np.ndarray, docs: int, mean_length: float, k1: float = 1.2, b: float = 0.75):
        self.held, self.mean_length, self.k1, self.b = held, mean_length, k1, b
        self.rarity = np.log1p((docs - held + 0.5) / (held + 0.5))

    def __call__(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct tokens and their weights."""
        terms, counts = np.unique(ids, return_counts=True)
        saturation = self.k1 * (1 - self.b + self.b * len(ids) / self.mean_length)
        return terms, self.rarity[terms] * (self.k1 + 1) * counts / (counts + saturation)

    def leading(self, ids: np.ndarray) -> bytes:
        """The tokens of the highest weight that other documents hold too, the most widespread first, as sortable bytes."""
        terms, weights = self(ids)
        shared = self.held[terms] > 1
        terms, weights = terms[shared], weights[shared]
        best = terms[np.argsort(-weights, kind="stable")[:LEADING]]
        return best[np.argsort(-self.held[best], kind="stable")].astype(">u4").tobytes()


class InvertedIndex:
    """The documents of a shard by token, with their weights."""

    def __init__(self, docs: list[np.ndarray], weigh: TermWeights):
        found = [weigh(d) for d in docs]
        rows = np.repeat(np.arange(len(docs)), [len(t) for t, _ in found])
        tokens, weights = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(tokens, kind="stable")
        self.rows, self.weights = rows[order], weights[order]
        _, place, self.held = np.unique(tokens, return_inverse=True, return_counts=True)
        self.first = np.cumsum(self.held) - self.held
        self.terms = np.split(place, np.cumsum([len(t) for t, _ in found])[:-1])

    def neighbours(self, seed: int) -> np.ndarray:
        """All documents that share a token with the seed, best first."""
        query = self.terms[seed]
        held = self.held[query]
        ends = np.cumsum(held)
        places = np.arange(ends[-1]) + np.repeat(self.first[query] - ends + held, held)
        scores = np.bincount(self.rows[places], self.weights[places])
        order = np.argsort(-scores, kind="stable")
        return order[:np.count_nonzero(scores)]


def fill_windows(docs: list[np.ndarray], window: int, weigh: TermWeights) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` that cover all documents."""
    index, unused, pieces = InvertedIndex(docs, weigh), np.ones(len(docs), bool), []
    sequence = offset = following = 0
    neighbours: Iterator[int] = iter(())
    for _ in docs:
        doc = next((d for d in neighbours if unused[d]), None)
        if doc is None:
            while not unused[following]:
                following += 1
            doc = following
        unused[doc] = False
        seeds = offset == 0
        start = 0
        while start < len(docs[doc]):
            length = min(window - offset, len(docs[doc]) - start)
            pieces.append((doc, start, length, sequence, offset))
            start, offset = start + length, offset + length
            if offset == window:
                sequence, offset, seeds = sequence + 1, 0, True
        if seeds:
            neighbours = iter(index.neighbours(doc).tolist())
    return pieces


def encoded(df: DataFrame, tokenizer: str, end_id: int, dtype: str) -> DataFrame:
    """The token ids of each ``text`` and the end id, as ``ids``, and their number ``n``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, end = byte_encoder(tokenizer, dtype), np.array([end_id], dtype).tobytes()
        for batch in batches:
            for part in slices(batch, "text"):
                found = [ids.tobytes() + end for ids in ids_of([t or "" for t in part.column("text").to_pylist()])]
                sizes = np.fromiter(map(len, found), np.int64, len(found)) // np.dtype(dtype).itemsize
                yield pa.record_batch({"id": part.column("id"), "part": part.column("part"), "n": sizes, "ids": pa.array(found, pa.binary())})

    return df.mapInArrow(encode, "id long, part string, n long, ids binary")


def corpus_weights(docs: DataFrame, dtype: str) -> TermWeights:
    """Weights from all documents. What reaches the driver is one row for each token of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                terms = np.unique(np.frombuffer(ids.as_buffer(), dtype))
                if terms[-1] >= len(held):
                    held = np.append(held, np.zeros(int(terms[-1]), np.int64))
                held[terms] += 1
        token = np.flatnonzero(held)
        yield pa.record_batch({"token": token, "held": held[token]})

    total = docs.agg(F.count("*").alias("docs"), F.avg("n").alias("mean")).first()
    found = docs.select("ids").mapInArrow(count, "token long, held long").groupBy("token").agg(F.sum("held").alias("held")).toPandas()
    held = np.zeros(int(found.token.max()) + 1 if len(found) else 1, np.int64)
    held[found.token.to_numpy(np.int64)] = found.held
    return TermWeights(held, total.docs, total.mean or 1.0)


def shards(batches: Iterator[pa.RecordBatch], dtype: str) -> Iterator[tuple[str | None, list[int | None], list[np.ndarray]]]:
    """The part, ids and tokens of consecutive documents of one part, ``SHARD_TOKENS`` tokens or a little more at a time."""
    held, keys, docs, size = None, [], [], 0
    for batch in batches:
        for part, key, ids in zip(*(batch.column(c).to_pylist() for c in ("part", "id", "ids"))):
            if docs and (size >= SHARD_TOKENS or part != held):
                yield held, keys, docs
                keys, docs, size = [], [], 0
            held = part
            keys.append(key)
            docs.append(np.frombuffer(ids, dtype))
            size += len(docs[-1])
    if docs:
        yield held, keys, docs


def pack_documents(df: DataFrame, tokenizer: str, end_id: int = 0, id_col: str = "doc_id", text: str = "text", window: int = 1024,
                   part_col: str | None = None) -> DataFrame:
    """One row for each piece of a document: where it starts in the document's ids, its length, the
    document's number of ids with the end id, the sequence it lies in, its offset there, and its ids as
    little-endian 4-byte integers. With ``part_col``, a string column that is returned too, each sequence
    holds documents of one value alone."""
    dtype = id_type(tokenizer)
    part = F.col(part_col) if part_col else F.lit(None).cast("string")
    docs = staged(encoded(df.select(F.col(id_col).alias("id"), part.alias("part"), F.col(text).alias("text")), tokenizer, end_id, dtype), "encoded", TEXTS)
    weigh = corpus_weights(docs, dtype)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leading = [weigh.leading(np.frombuffer(ids.as_buffer(), dtype)) for ids in batch.column("ids")]
            yield pa.record_batch({"part": batch.column("part"), "leading": pa.array(leading, pa.binary()), "id": batch.column("id"), "ids": batch.column("ids")})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for part, keys, held in shards(batches, dtype):
            doc, start, length, sequence, offset = (np.array(x, np.int64) for x in zip(*fill_windows(held, window, weigh)))
            yield pa.record_batch({
                "id": pa.array(keys, pa.int64()).take(pa.array(doc)), "part": pa.array([part] * len(doc), pa.string()), "start": start, "length": length,
                "doc_tokens": np.array([len(d) for d in held], np.int64)[doc], "sequence_id": number + sequence, "offset": offset,
                "ids": pa.array([held[d][s:s + n].astype("<u4").tobytes() for d, s, n in zip(doc, start, length)], pa.binary())})
            number += int(sequence[-1]) + 1

    posted = docs.select("part", "id", "ids").mapInArrow(post, "part string, leading binary, id long, ids binary")
    order = ["part", "leading", "id", "ids"]  # equal rows alone are left in any order, so that a repeated task packs alike
    pieces = posted.repartitionByRange("part", "leading", "id").sortWithinPartitions(*order).mapInArrow(pack, PIECES)
    return pieces.withColumnRenamed("part", part_col) if part_col else pieces.drop("part")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens: one row a piece, with its ids' checksum."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    pieces = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pieces.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
