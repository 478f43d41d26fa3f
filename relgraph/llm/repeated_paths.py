"""Removal of repeated word passages through a compacted De Bruijn graph.

Runs of ``k - 1`` words are the nodes of a graph, and each window of ``k`` words is an edge from its first
node to its last. A text is a walk through the graph, and a passage that several texts share is a path that
they all take. A word is removed if it lies in a window that also starts earlier: in a document with a
smaller id, or further up in the same one. It takes these steps:

1. Each window is named by its ``ANCHOR`` words in a row with the smallest hash. Equal windows have equal
   anchors, and neighbouring ones mostly share one, so counting anchors costs a fraction of counting windows.
   Windows whose anchor stands at one place only are unique and leave the graph.
2. An edge is a junction if it has not the same neighbours at all its places. Between junctions all walks
   go the same way, so such a stretch is compacted to one path: its first edge, its length and its hash.
   Both steps mark what they find in a bitmap of fixed size (``hash_filter``). A bit set by chance leaves a
   unique window in the graph or cuts a path in two, at all its places alike, and changes no result.
3. Paths are grouped and joined with their first place. The first places are written before that, so that Spark
   can split the join where a path stands in a large part of all texts. These source
   coordinates settle it: wherever else a path stands, the words that its windows cover are cut out of the text.

Null texts have no words. An id names one text; repeated rows are treated alike. Rows without an id lose
nothing and do not count as earlier. Columns of the table keep their values but for those added.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgraph.llm.arrays import SPACE_SEPARATED, blank_separated, mix, sequence_hashes, slices, span_hashes, strings, utf8, word_spans
from relgraph.llm.hash_filter import hash_filter, marked
from relgraph.llm.stages import staged
from relgraph.sources.tables import table_path

ANCHOR = 10
PATH = ["edge", "path", "size"]


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - width + reach], values[width - reach:]) if width > reach else values


class Walks:
    """The walks of a batch of texts: all its windows, text after text."""

    def __init__(self, texts: pa.Array, k: int):
        data, offsets = utf8(texts)
        starts, ends, first = word_spans(data, offsets, SPACE_SEPARATED)
        self.words, self.k = span_hashes(data, starts, ends), k
        sizes = np.maximum(np.diff(first) - k + 1, 0)
        self.rows = np.repeat(np.arange(len(sizes)), sizes)
        self.starts = np.arange(len(self.rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)  # within the text
        self.at = self.starts + first[self.rows]
        if len(self.rows):
            gram = min(ANCHOR, k)
            begin = np.arange(len(self.words) - gram + 1)
            hashes = sequence_hashes(self.words, begin, begin + gram)
            least = (hashes & np.uint64(0xFFFFFFFF00000000)) | begin.astype(np.uint64)  # ties go to the first place
            self.anchors = (sliding_least(least, k - gram + 1)[self.at] & np.uint64(0xFFFFFFFF)).astype(np.int64)
            self.hashes = hashes
        else:
            self.anchors, self.hashes = np.zeros(0, np.int64), np.zeros(0, np.uint64)

    def edges(self, shared: Broadcast) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The windows whose anchor is shared, as positions in this batch, their hashes, and whether the one before is the
        window that stands just before in the text."""
        kept = np.flatnonzero(marked(shared, self.hashes[self.anchors]))
        follows = np.zeros(len(kept), bool)
        follows[1:] = (np.diff(kept) == 1) & (self.rows[kept[1:]] == self.rows[kept[:-1]])
        return kept, sequence_hashes(self.words, self.at[kept], self.at[kept] + self.k), follows


def repeated_paths(df: DataFrame, id_col: str = "doc_id", text: str = "text", k: int = 20) -> DataFrame:
    """All unbranched paths of windows that may be repeated, at each of their places: ``(edge, path, size, id, start)``.
    ``size`` counts windows, ``start`` words from 0. Equal values of the first three columns mean equal words."""
    docs = df.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    texts = docs.select("text")

    def walks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Walks]]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield part, Walks(part.column("text"), k)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, walk in walks(batches):
            hashes, counts = np.unique(walk.hashes[np.unique(walk.anchors)], return_counts=True)
            yield pa.record_batch({"hash": hashes.view(np.int64), "count": counts})

    shared = hash_filter(texts.mapInArrow(anchors, "hash long, count long").groupBy("hash").agg(F.sum("count").alias("count")).where("count > 1"))

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, walk in walks(batches):
            kept, edges, follows = walk.edges(shared)
            leads = np.append(follows[1:], False)[:len(kept)]
            before, after = np.zeros(len(kept), np.uint64), np.zeros(len(kept), np.uint64)
            before[follows] = walk.words[walk.at[kept[follows]] - 1]
            after[leads] = walk.words[walk.at[kept[leads]] + k]
            yield pa.record_batch({"hash": edges.view(np.int64), "context": (mix(before + np.uint64(1)) + after).view(np.int64)})

    places = texts.mapInArrow(contexts, "hash long, context long").groupBy("hash").agg(F.min("context").alias("low"), F.max("context").alias("high"))
    junctions = hash_filter(places.where("low != high"))

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, walk in walks(batches):
            kept, edges, follows = walk.edges(shared)
            single = marked(junctions, edges)
            follows[1:] &= ~(single[1:] | single[:-1])
            first = np.flatnonzero(~follows)
            sizes = np.diff(np.append(first, len(kept)))
            heads = kept[first]
            yield pa.record_batch({
                "edge": edges[first].view(np.int64), "path": sequence_hashes(walk.words, walk.at[heads], walk.at[heads] + sizes + k - 1).view(np.int64),
                "size": sizes, "id": part.column("id").take(pa.array(walk.rows[heads])), "start": walk.starts[heads]})

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(paths, f"edge long, path long, size long, id {kind}, start long")


def remove_repeated_words(df: DataFrame, id_col: str = "doc_id", text: str = "text", k: int = 20) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept_words``, the remaining words one blank apart. Columns of ``df`` with these
    names are replaced."""
    added = ["n_words", "n_removed", "kept_words"]
    found = staged(repeated_paths(df, id_col, text, k), "paths")
    sources = found.groupBy(*PATH).agg(F.min(F.struct("id", "start")).alias("source"), F.count(F.lit(1)).alias("places")).where("places > 1").drop("places")
    later = found.join(staged(sources, "path-sources"), PATH).where(F.struct("id", "start") != F.col("source"))
    spans = later.groupBy("id").agg(F.collect_list(F.struct("start", (F.col("start") + F.col("size") + k - 1).alias("stop"))).alias("spans"))

    @F.arrow_udf("n_words long, n_removed long, kept_words string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for part in slices(pa.record_batch({"text": texts, "spans": spans}), "text"):
            data, offsets = utf8(part.column("text"))
            starts, ends, first = word_spans(data, offsets, SPACE_SEPARATED)
            own = part.column("spans")
            rows = np.repeat(np.arange(len(part)), np.asarray(own.value_lengths().fill_null(0)))
            begin, stop = (np.minimum(np.asarray(c) + first[rows], first[rows + 1]) for c in own.flatten().flatten())
            depth = np.zeros(len(starts) + 1, np.int64)
            np.add.at(depth, begin, 1)
            np.add.at(depth, stop, -1)
            kept = np.cumsum(depth[:-1]) == 0
            text, heads, _ = blank_separated(data, starts[kept], ends[kept])
            left = np.append(0, np.cumsum(kept))[first]  # kept words before each row
            heads = np.append(heads, len(text))[left]
            out.append(pa.StructArray.from_arrays([pa.array(np.diff(first)), pa.array(np.diff(first) - np.diff(left)),
                                                   strings(text, heads[:-1], np.maximum(heads[1:] - 1, heads[:-1]))], added))
        return pa.concat_arrays(out) if out else pa.array([], pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_words", pa.string())]))

    rest = [c for c in df.columns if c not in added]
    packed = df.select(F.struct(*rest).alias("row"), F.col(id_col).alias("id"), F.col(text).cast("string").alias("text"))
    return packed.join(spans, "id", "left").select("row.*", cut("text", "spans").alias("cut")).select(*rest, "cut.*")


def word_passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without runs of 20 words that stand earlier in the corpus."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return remove_repeated_words(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_words", 256).alias("kept_sha256"))
