"""Near-duplicate documents: an exact Jaccard join of word shingles through signature trees.

Two documents link when their sets of distinct word shingles share at least ``percent`` of their union.
Such sets must share one of their first few shingles in any fixed order, so documents meet by these.
Within a group that shares a shingle a signature tree is built: each node holds the OR of the token
bitmaps below it and their range of sizes. Two trees' nodes are walked together, and a pair of nodes is
left as soon as its largest possible overlap is too small. Pairs of documents that remain are verified
on whole sets, unless a chain of links joins them already.

It runs in two passes. The first joins documents by their very first shingle, which finds most groups
of copies. In the second only shingles shared by different groups matter, so large groups of copies
are not compared again for every shingle. There the trees first run on bitmaps alone; whole texts are
then fetched once for each document that may still link with another group. Documents with equal sets count as one from the start. The
order puts shingles last that are frequent in a sample of about ``SAMPLE_ROWS`` documents: this keeps
groups small and has no effect on the result. A group of more than ``BLOCK_ROWS`` documents is cut into
blocks that meet in pairs, each in a task of its own.

Words are separated by ASCII white space; A-Z match a-z. A document with fewer words than a shingle has
its whole sequence as one; null, empty and blank texts have none and link with nothing. Rows that share
an id count as one document in links. Rows without an id link with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgraph.llm.arrays import LOWER, SPACE_SEPARATED, gram_hashes, mix, runs, slices, span_hashes, utf8, word_spans
from relgraph.llm.components import connected_components, joining_links
from relgraph.llm.stages import released_shuffles, staged
from relgraph.sources.tables import table_path

SAMPLE_ROWS = 20_000
FREQUENT = 0.0002  # share of the sample
MAX_FREQUENT = 1 << 18
BLOCK_ROWS = 4096
HASHED_BYTES = 1 << 19  # of text at once, which takes some hundred times as much memory
FANOUT = 8
_HIGH = np.uint64(1 << 62)
NO_TOKENS = np.zeros(0, np.uint64)


def shingle_sets(texts: pa.Array, words: int, frequent: np.ndarray = NO_TOKENS) -> list[np.ndarray]:
    """Sorted distinct shingles of each text as 62-bit hashes; frequent ones get a higher bit."""
    data, offsets = utf8(texts)
    data = LOWER[data]
    starts, ends, rows = word_spans(data, offsets, SPACE_SEPARATED)
    hashes = span_hashes(data, starts, ends)
    grams, sets = gram_hashes(hashes, words), []
    for start, stop in zip(rows[:-1].tolist(), rows[1:].tolist()):
        own = grams[start:stop - words + 1] if stop - start >= words else gram_hashes(hashes[start:stop], stop - start) if stop > start else NO_TOKENS
        own = np.unique(own >> np.uint64(2))
        if len(frequent) and len(own):
            common = frequent[np.searchsorted(frequent, own).clip(0, len(frequent) - 1)] == own
            if common.any():
                own = np.concatenate([own[~common], own[common] | _HIGH])
        sets.append(own)
    return sets


def frequent_shingles(df: DataFrame, text: str, words: int) -> np.ndarray:
    """Shingles held by many documents of a sample."""
    total = df.count()
    sample = df.sample(min(1.0, SAMPLE_ROWS / max(total, 1)), seed=8).select(F.col(text).alias("text"))

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", HASHED_BYTES):
                yield pa.record_batch({"token": np.concatenate([NO_TOKENS, *shingle_sets(part.column(0), words)]).view(np.int64)})

    least = max(4, int(FREQUENT * min(total, SAMPLE_ROWS)))
    counts = sample.mapInArrow(explode, "token long").groupBy("token").count().where(F.col("count") >= least)
    with released_shuffles(df.sparkSession):
        found = counts.orderBy(F.desc("count"), "token").limit(MAX_FREQUENT).select("token").toArrow().column(0)
    return np.sort(np.asarray(found).astype(np.int64).view(np.uint64))


def signature(tokens: np.ndarray, bits: int) -> np.ndarray:
    """A bitmap of ``bits`` bits, a power of two, with one set for each token."""
    marks = np.zeros(bits, bool)
    marks[(tokens & np.uint64(bits - 1)).astype(np.int64)] = True
    return np.packbits(marks, bitorder="little")


def size_class(sizes: np.ndarray) -> np.ndarray:
    """The power of two below each size, at least 64."""
    return np.maximum(np.floor(np.log2(np.maximum(sizes, 1))).astype(np.int64), 6)


class SignatureTree:
    """Sets under nodes with OR-combined token bitmaps and ranges of sizes."""

    def __init__(self, signs: np.ndarray, sizes: np.ndarray):
        signs = np.ascontiguousarray(signs).view(np.uint64)
        #: Tokens beyond the set bits: an overlap has at most so many more tokens than common bits.
        spare = sizes - np.bitwise_count(signs).sum(axis=1, dtype=np.int64)
        self.levels = [(signs, sizes, sizes, spare)]
        while len(self.levels[-1][0]) > 1:
            signs, least, most, spare = self.levels[-1]
            heads = np.arange(0, len(signs), FANOUT)
            self.levels.append((np.bitwise_or.reduceat(signs, heads), np.minimum.reduceat(least, heads), np.maximum.reduceat(most, heads), np.maximum.reduceat(spare, heads)))

    @classmethod
    def of_sets(cls, sets: list[np.ndarray]) -> SignatureTree:
        sizes = np.array([len(s) for s in sets])
        bits = 4 << int(size_class(np.median(sizes))[()])
        while bits > 64 and bits * len(sets) > 1 << 30:
            bits //= 2
        return cls(np.stack([signature(s, bits) for s in sets]), sizes)

    def _may_link(self, level: int, i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
        """Whether the largest possible overlap of two nodes is enough for their smallest sets."""
        signs, least, most, spare = self.levels[level]
        enough = percent * (least[i] + least[j])
        possible = (100 + percent) * np.minimum(most[i], most[j]) >= enough
        i, j = i[possible], j[possible]
        common = np.bitwise_count(signs[i] & signs[j]).sum(axis=1, dtype=np.int64) + np.minimum(spare[i], spare[j])
        possible[possible] = (100 + percent) * common >= enough[possible]
        return possible

    def candidates(self, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of sets that the walk over pairs of nodes does not rule out, in parts."""
        top = np.zeros(1, np.int64)
        waiting = [(len(self.levels) - 1, top, top)]
        children = np.arange(FANOUT)
        while waiting:
            level, i, j = waiting.pop()
            if not level:
                yield i, j
                continue
            size = len(self.levels[level - 1][0])
            for start in range(0, len(i), 1024):
                a = (i[start:start + 1024, None, None] * FANOUT + children[:, None] + 0 * children).ravel()
                b = (j[start:start + 1024, None, None] * FANOUT + 0 * children[:, None] + children).ravel()
                kept = (a < size) & (b < size) & ((a < b) if level == 1 else (a <= b))
                a, b = a[kept], b[kept]
                kept = self._may_link(level - 1, a, b, percent)
                if kept.any():
                    waiting.append((level - 1, a[kept], b[kept]))


def tree_links(sets: list[np.ndarray], percent: int, groups: np.ndarray) -> np.ndarray:
    """Join sets by links: the smallest place that each set reaches. ``groups``: places joined before."""
    root = groups.copy()

    def join(i: int, j: int) -> None:
        a, b = sets[i], sets[j]
        shared = len(a) + len(b) - len(np.union1d(a, b))
        if 100 * shared >= percent * (len(a) + len(b) - shared):
            low, high = sorted((root[i], root[j]))
            root[root == high] = low

    for i, j in SignatureTree.of_sets(sets).candidates(percent):
        while len(i):
            apart = root[i] != root[j]
            i, j = i[apart], j[apart]
            for a, b in zip(i[:32].tolist(), j[:32].tolist()):
                if root[a] != root[b]:
                    join(a, b)
            i, j = i[32:], j[32:]
    return root


def _group_links(docs: DataFrame, meetings: DataFrame, words: int, percent: int) -> DataFrame:
    """Links within groups. ``meetings``: ``(key, id, component)``; texts are fetched for these only."""
    sizes = meetings.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(F.least(k, own).alias("left"), F.greatest(k, own).alias("right")))
    dealt = docs.join(meetings.join(sizes, "key"), "id").select("key", F.explode(pairs).alias("pair"), "id", "component", "text").select("key", "pair.*", "id", "component", "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, 3):
            if len(group) < 2:
                continue
            sets = [s for batch in group.to_batches() for part in slices(batch, "text", HASHED_BYTES) for s in shingle_sets(part.column("text"), words)]
            order = np.lexsort(([s[0] if len(s) else 0 for s in sets], [len(s) for s in sets]))
            ids, components = (np.asarray(group.column(c))[order] for c in ("id", "component"))
            _, first, place = np.unique(components, return_index=True, return_inverse=True)
            before = first[place]
            root = tree_links([sets[i] for i in order], percent, before)
            new = np.flatnonzero(root != before)
            if len(new):
                yield pa.record_batch({"a": ids[new], "b": ids[root[new]]})

    keys = ["key", "left", "right"]
    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a long, b long")


def _possible_links(meetings: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Documents of different components that bitmaps and sizes do not keep apart, joined to one of each
    group of such. ``meetings``: ``(key, meets, id, component)``, where ``meets`` is a size class."""
    sized = meetings.join(sketches.select("id", "n", "bits", "class").dropDuplicates(["id"]), "id").select(
        "key", "meets", "id", "component", "n", "class", "bits")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, 2):
            if len(group) < 2:
                continue
            ids, components, sizes, own = (np.asarray(group.column(c)) for c in ("id", "component", "n", "class"))
            if (components == components[0]).all():
                continue
            width = (2 << group.column("meets")[0].as_py()) // 8  # that of the class below; its own class has twice as many bits
            signs = np.stack([np.frombuffer(b, np.uint8)[:width] | np.frombuffer(b, np.uint8)[-width:] for b in group.column("bits").to_pylist()])
            order = np.lexsort((components, sizes))
            ids, components, root = ids[order], components[order], np.arange(len(ids))
            for i, j in SignatureTree(signs[order], sizes[order]).candidates(percent):
                apart = (components[i] != components[j]) & (root[i] != root[j])
                if apart.any():
                    root = joining_links(root[i[apart]], root[j[apart]], len(root))[root]
            new = np.flatnonzero(root != np.arange(len(root)))
            if len(new):
                yield pa.record_batch({"a": ids[new], "b": ids[root[new]]})

    return sized.repartition("key", "meets").sortWithinPartitions("key", "meets").mapInArrow(compare, "a long, b long")


def _distinct_meetings(dealt: DataFrame) -> DataFrame:
    """``(key, meets, id, component)``: documents that meet by a shingle and a size class, where these belong to
    several components. A passage makes the same documents meet by many shingles; one of these is kept."""
    classes = F.sequence("class", "upper")
    groups = (dealt.select("key", F.explode(classes).alias("meets"), "id", "component").groupBy("key", "meets")
              .agg(F.min("component").alias("low"), F.max("component").alias("high"),
                   F.bit_xor(F.xxhash64("id")).alias("p"), F.bit_xor(F.xxhash64(F.lit(1), "id")).alias("q")).where("low < high"))
    chosen = groups.groupBy("meets", "low", "high", "p", "q").agg(F.min("key").alias("key")).groupBy("key").agg(F.collect_set("meets").alias("chosen"))
    return dealt.join(chosen, "key").select("key", F.explode(F.array_intersect(classes, "chosen")).alias("meets"), "id", "component")


def near_duplicate_components(df: DataFrame, id_col: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``(id, n_shingles, component_id)`` of every row: the size of its set and the smallest id that
    links reach, its own included."""
    docs = df.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    frequent = frequent_shingles(docs, "text", words)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Size, a 128-bit fingerprint and the first shingles of each set, in the fixed order."""
        for batch in batches:
            for part in slices(batch, "text", HASHED_BYTES):
                sets = shingle_sets(part.column("text"), words, frequent)
                sizes = np.array([len(s) for s in sets], np.int64)
                sums = np.zeros((2, len(sets) + 1), np.uint64)
                ends = np.concatenate(([0], np.cumsum(sizes)))
                every = np.concatenate([NO_TOKENS, *sets])
                for i, salt in enumerate((1, 2)):
                    total = np.concatenate(([np.uint64(0)], np.cumsum(mix(every * np.uint64(2) + np.uint64(salt << 62)), dtype=np.uint64)))
                    sums[i, :-1] = total[ends[1:]] - total[ends[:-1]]
                # Linked sets of sizes a <= b share at least percent / 100 of b's tokens.
                classes = size_class(sizes).astype(np.int32)
                firsts = [s[:len(s) - -(-percent * len(s) // 100) + 1] for s in sets]
                yield pa.record_batch({
                    "id": part.column("id"), "class": classes, "bits": pa.array([signature(s, 4 << c).tobytes() for s, c in zip(sets, classes.tolist())], pa.binary()), "n": sizes, "p": sums[0, :-1].view(np.int64), "q": sums[1, :-1].view(np.int64),
                    "firsts": pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, firsts)]), pa.int32()), pa.array(np.concatenate([NO_TOKENS, *firsts]).view(np.int64)))})

    sketches = staged(docs.mapInArrow(sketch, "id long, class int, bits binary, n long, p long, q long, firsts array<long>"), "shingle-sketches")
    equal = ["n", "p", "q"]
    able = sketches.where("n > 0 and id is not null")
    classes = staged(able.groupBy(*equal).agg(F.min("id").alias("first")), "shingle-classes")
    one_each = able.join(classes.select(F.col("first").alias("id")), "id", "left_semi").select("id", "n", "class", "firsts").dropDuplicates(["id"])
    keyed = one_each.select(F.element_at("firsts", 1).alias("key"), "id")
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("c")).where("c > 1").select("key")
    meetings = staged(keyed.join(shared, "key").withColumn("component", F.col("id")), "shingle-meetings")
    links = staged(_group_links(docs, meetings, words, percent), "shingle-links")
    found = staged(connected_components(links, "a", "b"), "shingle-components")

    # Documents meet by size class; one near the end of its class also meets the next.
    upper = F.col("class") + (F.col("n") * 100 >= F.pow(F.lit(2.0), F.col("class") + 1) * percent).cast("int")
    grouped = one_each.join(found.withColumnRenamed("node", "id"), "id", "left").select(
        F.explode("firsts").alias("key"), "id", F.coalesce("component", "id").alias("component"), "class", upper.alias("upper"))
    dealt = grouped.repartition("key")  # grouped and joined on this one exchange
    possible = connected_components(_possible_links(_distinct_meetings(dealt), sketches, percent), "a", "b")
    meetings = staged(possible.select(F.col("node").alias("id"), F.col("component").alias("key")).join(found.withColumnRenamed("node", "id"), "id", "left")
                      .select("key", "id", F.coalesce("component", "id").alias("component")), "shingle-meetings")
    more = staged(_group_links(docs, meetings, words, percent), "shingle-links")
    same = able.join(classes, equal).where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    known = found.select(F.col("node").alias("a"), F.col("component").alias("b"))
    whole = connected_components(known.unionByName(more).unionByName(same), "a", "b").withColumnRenamed("node", "id")
    return sketches.join(whole, "id", "left").select("id", F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return near_duplicate_components(docs).withColumnRenamed("id", "doc_id")
