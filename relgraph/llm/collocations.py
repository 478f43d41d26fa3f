"""Phrases whose words stand together far more often than chance would have it, by rolling fingerprints.

Texts are lower-cased (A-Z), cut into pieces at ``. , ; : ! ?`` and line breaks, and pieces into words at
blanks and tabs. A phrase is two to ``max_words`` words in a row within a piece; everything is counted per
language. It takes four scans of the corpus:

1. Prefix sums of a polynomial over the bytes of the texts give each word, and each phrase of any length, a
   64-bit fingerprint in one subtraction. Fingerprints are counted by a shuffle: in the first scan those of
   words, in the second those of pairs of frequent words, in the third those of longer phrases made of
   frequent pairs. Each scan marks what is frequent in a bitmap of fixed size (``hash_filter``), which spares
   the next one all else.
2. The last scan visits the places of frequent fingerprints. A task keeps a pointer to one place of each,
   compares the text of all other places with it, adds up what it counts, and sends each phrase once. So only
   frequent phrases become text, and texts are what is counted: fingerprints that collide change nothing.
3. A phrase counted ``a`` times whose parts are counted ``l`` and ``r`` times, among ``n`` words, scores
   ``1000 * a * n / (l * r)``, rounded down, at the cut where this is lowest.

Null texts count as empty. Each row counts by itself, repeated ones too; ids don't matter. Rows without a
language form the language ``und``. Without frequent phrases the result is empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relgraph.llm.arrays import LOWER, blank_separated, mix, slices, span_hashes, strings, utf8, word_spans
from relgraph.llm.hash_filter import hash_filter, marked
from relgraph.llm.stages import staged
from relgraph.sources.tables import table_path

PIECE_ENDS = np.zeros(256, bool)
PIECE_ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
WORD = ~PIECE_ENDS
WORD[[0x20, 0x09]] = False
HELD_PHRASES = 1 << 18  # that a task of the last scan counts at a time


class Phrases:
    """The words of a batch of texts, written one blank apart, so that each phrase is a span of bytes."""

    def __init__(self, texts: pa.Array, languages: pa.Array):
        data, offsets = utf8(texts)
        data = LOWER[data]
        starts, ends, first = word_spans(data, offsets, WORD)
        rows = np.repeat(np.arange(len(first) - 1), np.diff(first))
        self.piece = np.cumsum(PIECE_ENDS[data])[starts] + rows  # the same for words of one piece only
        self.data, self.starts, self.ends = blank_separated(data, starts, ends)
        names = languages.dictionary_encode()
        self.languages = names.dictionary.to_pylist()
        self.language = np.asarray(names.indices)[rows]
        self.seeds = np.array([int.from_bytes(blake2b(name.encode(), digest_size=8).digest()) for name in self.languages], np.uint64)

    def fingerprints(self, size: int, likely: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the words at which phrases of ``size`` words start, and their fingerprints. ``likely``: at which
        words frequent phrases of one word less start; only phrases made of two such are given."""
        at = np.arange(max(len(self.starts) - size + 1, 0))
        kept = self.piece[at] == self.piece[at + size - 1]
        if likely is not None:
            kept &= likely[at] & likely[at + 1]
        at = at[kept]
        return at, mix(span_hashes(self.data, self.starts[at], self.ends[at + size - 1]) ^ self.seeds[self.language[at]])

    def frequent(self, filters: list[Broadcast], max_words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Size, places and fingerprints of the phrases that may be frequent. The first filter holds words, the second
        pairs, the third all longer phrases; where one is missing, phrases made of frequent shorter ones are given."""
        likely = None
        for size in range(1, max_words + 1):
            at, found = self.fingerprints(size, likely)
            if min(size, 3) <= len(filters):
                kept = marked(filters[min(size, 3) - 1], found)
                at, found = at[kept], found[kept]
            yield size, at, found
            likely = np.zeros(len(self.starts) + 1, bool)
            likely[at] = True


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[Phrases]:
    for batch in batches:
        for part in slices(batch, "text"):
            yield Phrases(part.column("text"), part.column("lang"))


def _frequent_fingerprints(docs: DataFrame, filters: list[Broadcast], max_words: int, least: int) -> Broadcast:
    """Count the fingerprints of the next size (from three words on, of all sizes), and mark the frequent ones."""
    sizes = range(len(filters) + 1, (len(filters) + 1 if len(filters) < 2 else max_words) + 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for phrases in _scan(batches):
            found = [f for size, _, f in phrases.frequent(filters, sizes[-1] if sizes else 0) if size in sizes]
            hashes, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
            yield pa.record_batch({"hash": hashes.view(np.int64), "count": counts})

    counts = docs.mapInArrow(count, "hash long, count long").groupBy("hash").agg(F.sum("count").alias("count"))
    return hash_filter(counts.where(F.col("count") >= least))


def same_text(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, pointers: np.ndarray) -> np.ndarray:
    """Whether each span holds the same bytes as the span that its pointer names."""
    sizes = ends - starts
    equal = sizes == sizes[pointers]
    own = np.flatnonzero(equal)
    stops = np.cumsum(sizes[own])
    inside = np.arange(stops[-1] if len(own) else 0) - np.repeat(stops - sizes[own], sizes[own])
    differ = data[inside + np.repeat(starts[own], sizes[own])] != data[inside + np.repeat(starts[pointers[own]], sizes[own])]
    equal[own[np.searchsorted(stops, np.flatnonzero(differ), "right")]] = False
    return equal


def summed(counts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counts of a task, added up by language and phrase; handed on earlier where there are too many to hold."""
    held, rows = [], 0

    def total() -> list[pa.RecordBatch]:
        sums = pa.Table.from_batches(held).group_by(["lang", "phrase"], use_threads=False).aggregate([("count", "sum")])
        return sums.select(["lang", "phrase", "count_sum"]).rename_columns(["lang", "phrase", "count"]).combine_chunks().to_batches()

    for batch in counts:
        held.append(batch)
        rows += len(batch)
        if rows > 2 * HELD_PHRASES:
            held = total()
            rows = sum(map(len, held))
            if rows > HELD_PHRASES:
                yield from held
                held, rows = [], 0
    if held:
        yield from total()


def phrase_counts(df: DataFrame, text: str = "text", language: str = "lang", max_words: int = 5, least: int = 100) -> DataFrame:
    """``(lang, phrase, count)`` of all words and phrases that occur ``least`` times in a language; in the row without a
    phrase, the number of the language's words."""
    docs = df.select(F.col(text).alias("text"), F.coalesce(F.col(language).cast("string"), F.lit("und")).alias("lang"))
    filters: list[Broadcast] = []
    for _ in range(min(max_words, 3)):
        filters.append(_frequent_fingerprints(docs, filters, max_words, least))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for phrases in _scan(batches):
            names = pa.array(phrases.languages, pa.string())
            words = np.bincount(phrases.language, minlength=len(names))
            yield pa.record_batch({"lang": names, "phrase": pa.nulls(len(names), pa.string()), "count": words})
            for size, at, found in phrases.frequent(filters, max_words):
                starts, ends = phrases.starts[at], phrases.ends[at + size - 1]
                _, pointer, same = np.unique(found, return_index=True, return_inverse=True)
                equal = same_text(phrases.data, starts, ends, pointer[same])
                places = np.append(pointer, np.flatnonzero(~equal))
                counts = np.append(np.bincount(same[equal], minlength=len(pointer)), np.ones(len(places) - len(pointer), np.int64))
                yield pa.record_batch({"lang": names.take(pa.array(phrases.language[at[places]])), "phrase": strings(phrases.data, starts[places], ends[places]), "count": counts})

    counts = docs.mapInArrow(lambda batches: summed(read(batches)), "lang string, phrase string, count long").groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
    return counts.where((F.col("count") >= least) | F.col("phrase").isNull())


def mine_collocations(df: DataFrame, text: str = "text", language: str = "lang", max_words: int = 5, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by score, then count, then text: ``(lang, rank, phrase, a, l, r, n, score)``.
    A phrase that never occurs outside one longer phrase is left out."""
    counts = staged(phrase_counts(df, text, language, max_words, least), "phrase-counts")
    known = counts.where("phrase is not null")
    phrases = known.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 1)
    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    inner = phrases.where(F.size("words") > 2).select("lang", F.explode(F.array(part(F.lit(1), F.size("words") - 1), part(F.lit(2), F.size("words") - 1))).alias("phrase"), "count")
    covered = inner.join(known.withColumnRenamed("count", "own"), ["lang", "phrase"]).where("count >= own").select("lang", "phrase").distinct()
    kept = phrases.join(covered, ["lang", "phrase"], "left_anti")
    cuts = (kept.select("lang", "phrase", F.col("count").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.size("words") - F.col("k")).alias("right")))
    left = known.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l"))
    right = known.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r"))
    words = counts.where("phrase is null").select("lang", F.col("count").alias("n"))
    whole = "cast({} as decimal(19, 0))".format  # products of two have up to 38 digits
    score = F.expr(f"({whole('1000 * a')} * {whole('n')}) div ({whole('l')} * {whole('r')})")
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(words, "lang").withColumn("score", score)
    least_cut = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return least_cut.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language of the corpus."""
    return mine_collocations(spark.read.parquet(table_path(data_dir, "documents")))
