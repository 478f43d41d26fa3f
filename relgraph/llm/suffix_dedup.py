"""Removal of repeated passages through suffix arrays, built by external induced sorting.

A byte is removed if it lies in a string of ``length`` bytes that also starts in a document with a
smaller id. It is done in three steps:

1. Every string of that length is assigned an anchor: its 20-byte piece with the smallest hash. Equal
   strings have equal anchors, and neighbouring strings mostly share one. Anchors that stand in a single
   document are dropped; what remains are segments of text around shared anchors.
2. Where all segments around an anchor are equal, as in the midst of copies, the document with the smallest id keeps
   its own. The others are dealt out by anchor. Before that, each task settles the ones that it has met in a document
   with a smaller id; so of a passage that many documents share, few copies leave a task. Each shard's suffix array is built by induced sorting: the seeds
   (suffixes that start lower than both neighbours) are sorted, and all other suffixes are induced from
   them, smallest first, then largest first. Suffixes wait in one queue for each first byte, carrying the
   length of the prefix that they share with the one before. Queues and the shard's text move to disk
   when they outgrow ``MEMORY_BYTES``; what else a shard needs is some ten times its bytes of memory, so it
   is ``SHARDS_EACH`` times smaller than a shuffle partition. Strings that agree in
   ``length`` bytes are then neighbours, and the smallest id among them is known.
3. The spans found are gathered by document and cut out of its text.

Queue and text files are anonymous scratch of one task, like Spark's own spill files: nothing reads them
later, and a task that is lost starts anew.

Null texts count as empty. An id names one text; repeated rows are treated alike. Rows without an id
lose nothing and do not count as earlier.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relgraph.llm.arrays import mix, slices, span_hashes, strings, utf8
from relgraph.llm.stages import staged
from relgraph.sources.tables import table_path

ANCHOR = 20
MEMORY_BYTES = 1 << 28
SHARDS_EACH = 8  # shards for each shuffle partition: sorting takes some ten times a shard's bytes
BATCH = 1 << 20
SLICE = 1 << 19  # bytes of text hashed at once, which takes some hundred times as much memory
SUFFIX = np.dtype([("at", "<i8"), ("shared", "u1")])
COUNT_BITS = 20  # of a place, for the number of strings that start there in a row


def packed(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """Runs of 64-bit numbers as binary values."""
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer((8 * cuts).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values, np.int64))])


def unpacked(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of packed values, and how many each has."""
    data, offsets = utf8(column.cast(pa.large_binary()).combine_chunks())
    return data.copy().view(np.int64), np.diff(offsets) // 8


def anchored_segments(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings with one anchor: row, first start within it, number of starts, anchor's hash."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none
    at = np.arange(len(data) - ANCHOR + 1)
    hashes = span_hashes(data, at, at + ANCHOR)
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)  # ties go to the first place
    width, reach = length - ANCHOR + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if width > reach:
        least = np.minimum(least[:reach - width], least[width - reach:])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    sizes = np.maximum(np.diff(offsets) - length + 1, 0)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    starts = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    anchor = anchor[starts + offsets[rows]]
    first = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (rows[1:] != rows[:-1]))[:len(rows) + 1])) if len(rows) else none
    return rows[first], starts[first], np.diff(np.append(first, len(rows))), hashes[anchor[first]].view(np.int64)


class SuffixQueues:
    """A first-in-first-out queue for each byte, moved to disk when it grows."""

    def __init__(self):
        self.files, self.read, self.written = {}, {}, {}

    def push(self, byte: int, at: np.ndarray, shared: np.ndarray) -> None:
        if byte not in self.files:
            self.files[byte] = tempfile.SpooledTemporaryFile(max_size=MEMORY_BYTES // 256)
            self.read[byte] = self.written[byte] = 0
        rows = np.empty(len(at), SUFFIX)
        rows["at"], rows["shared"] = at, shared
        if not self.written[byte]:
            rows["shared"][0] = 0
        self.files[byte].seek(self.written[byte])
        self.files[byte].write(rows.tobytes())
        self.written[byte] += rows.nbytes

    def pop(self, byte: int) -> np.ndarray | None:
        """The next suffixes, at most ``BATCH``; None if none wait."""
        if self.read.get(byte, 0) == self.written.get(byte, 0):
            return None
        self.files[byte].seek(self.read[byte])
        rows = np.frombuffer(self.files[byte].read(min(BATCH * SUFFIX.itemsize, self.written[byte] - self.read[byte])), SUFFIX)
        self.read[byte] += rows.nbytes
        return rows

    def all(self, byte: int, backwards: bool = False) -> Iterator[np.ndarray]:
        """Everything that was ever pushed. Backwards, a suffix carries what it shares with the next one."""
        total = self.written.get(byte, 0) // SUFFIX.itemsize
        cuts = range(0, total, BATCH)
        after = 0
        for start in reversed(cuts) if backwards else cuts:
            self.files[byte].seek(start * SUFFIX.itemsize)
            rows = np.frombuffer(self.files[byte].read(min(BATCH, total - start) * SUFFIX.itemsize), SUFFIX)
            if backwards:
                turned = rows[::-1].copy()
                turned["shared"] = np.concatenate(([after], turned["shared"][:-1]))
                after, rows = rows["shared"][0], turned
            yield rows


def _induce(text: np.ndarray, induced: np.ndarray, runs: np.ndarray, seeds: SuffixQueues, order: range, backwards: bool, cap: int) -> SuffixQueues:
    """Sort the suffixes marked ``induced`` from the sorted ``seeds``. Suffixes are visited in order; each
    puts the one that starts a byte before it at the end of that byte's queue. Two suffixes share one
    byte more than the least that any neighbours between their successors share."""
    found, least = SuffixQueues(), np.full(256, 0, np.int64)

    def visit(rows: np.ndarray) -> None:
        shared = rows["shared"].astype(np.int64)
        before = rows["at"] - 1
        kept = np.flatnonzero((before >= 0) & induced[before])
        bytes_ = text[before[kept]]
        low = int(shared.min())
        untouched = np.ones(256, bool)
        for byte in np.flatnonzero(np.bincount(bytes_, minlength=256)).tolist():
            own = kept[bytes_ == byte]
            between = np.minimum.reduceat(shared, np.append(0, own + 1)[:len(own) + (own[-1] + 1 < len(shared))])
            common = between[:len(own)].copy()
            common[0] = min(common[0], least[byte])
            found.push(byte, before[own], np.minimum(common + 1, cap))
            least[byte] = between[len(own)] if len(between) > len(own) else cap
            untouched[byte] = False
        least[untouched] = np.minimum(least[untouched], low)

    for byte in order:
        last = None
        while (rows := found.pop(byte)) is not None:
            last = rows["at"][-1]
            visit(rows)
        for number, rows in enumerate(seeds.all(byte, backwards)):
            if not number:  # one kind goes on with a smaller byte after its run, the other with a larger one
                rows = rows.copy()
                rows["shared"][0] = 0 if last is None else min(runs[last], runs[rows["at"][0]], cap)
            visit(rows)
    return found


def _sort_seeds(text: np.ndarray, seeds: np.ndarray, cap: int) -> tuple[np.ndarray, np.ndarray]:
    """Seeds in order of their first ``cap`` bytes or a few more, and what each shares with the one before.
    Ties are sorted again by their next eight bytes."""
    padded = np.concatenate([text, np.zeros(cap + 16, np.uint8)])
    order, group = seeds.copy(), np.zeros(len(seeds), np.int64)
    tied = np.arange(len(seeds))
    for depth in range(0, cap, 8):
        words = padded[(order[tied] + depth)[:, None] + np.arange(8)].view(">u8").ravel().astype(np.uint64)
        turn = np.lexsort((words, group[tied])) if depth else np.argsort(words, kind="stable")
        order[tied], words, groups = order[tied][turn], words[turn], group[tied]
        new = np.concatenate(([True], (words[1:] != words[:-1]) | (groups[1:] != groups[:-1])))
        heads = np.flatnonzero(new)
        sizes = np.diff(np.append(heads, len(tied)))
        group[tied] = np.repeat(tied[heads], sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        if not len(tied):
            break
    shared, step = np.zeros(len(order), np.uint8), max(BATCH // 8, 1)
    for start in range(1, len(order), step):
        stop = min(start + step, len(order))
        rows = padded[order[start - 1:stop][:, None] + np.arange(cap + 1)]
        apart = rows[1:] != rows[:-1]
        apart[:, cap] = True
        shared[start:stop] = apart.argmax(axis=1)
    return order, shared


def suffix_order(text: np.ndarray, cap: int) -> Iterator[np.ndarray]:
    """All suffixes of ``text`` but the last byte, sorted by at least ``cap`` bytes, each with the length (up to ``cap``) that
    it shares with the one before. ``text`` must end with its smallest byte."""
    change = np.flatnonzero(np.append(text[1:] != text[:-1], True))
    runs = np.repeat(change, np.diff(np.append(-1, change))) - np.arange(len(text)) + 1
    after = np.append(text, 0)[np.arange(len(text)) + runs]
    rises = after > text
    rises[-1] = True
    seeds = np.flatnonzero(rises[1:] & ~rises[:-1]) + 1
    order, shared = _sort_seeds(text, seeds, cap)
    first = SuffixQueues()
    for byte in np.unique(text[order]).tolist():
        own = text[order] == byte
        first.push(byte, order[own], shared[own])
    falling = _induce(text, ~rises, runs, first, range(256), False, cap)
    rising = _induce(text, rises, runs, falling, range(255, -1, -1), True, cap)
    for byte in range(256):
        last = None
        for rows in falling.all(byte):
            last = rows["at"][-1]
            yield rows
        for number, rows in enumerate(rising.all(byte, backwards=True)):
            if not number and last is not None:
                rows = rows.copy()
                rows["shared"][0] = min(runs[last], runs[rows["at"][0]], cap)
            yield rows


def repeated_strings(segments: np.ndarray, offsets: np.ndarray, ids: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which strings of ``length`` bytes of the segments also start in one with a smaller id: segment and
    start of each. Equal segments are sorted once."""
    hashes = span_hashes(segments, offsets[:-1], offsets[1:])
    _, one, same = np.unique(hashes, return_index=True, return_inverse=True)
    first = np.full(len(one), np.iinfo(np.int64).max)
    np.minimum.at(first, same, ids)
    sizes = np.diff(offsets)[one]
    ends = np.cumsum(sizes + 1)
    heads = ends - sizes - 1
    shape = int(ends[-1]) if len(ends) else 0
    text = np.memmap(tempfile.TemporaryFile(), np.uint8, shape=shape) if shape > MEMORY_BYTES else np.zeros(shape, np.uint8)
    owner = np.repeat(np.arange(len(one)), sizes)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    text[heads[owner] + inside] = segments[offsets[one][owner] + inside] + 1  # UTF-8 has no byte 0xFF; 0 ends a segment
    earliest = np.full(shape, np.iinfo(np.int64).max)
    open_at, open_first = np.zeros(0, np.int64), None
    for rows in suffix_order(text, length):
        at = rows["at"]
        groups = np.cumsum(rows["shared"] < length)
        lowest = np.full(groups[-1] + 1, np.iinfo(np.int64).max)
        if open_first is not None:
            lowest[0] = open_first
        np.minimum.at(lowest, groups, first[np.searchsorted(ends, at, "right").clip(0, len(first) - 1)])
        if groups[0] == 0 or lowest[0] != np.iinfo(np.int64).max:
            earliest[open_at] = lowest[0]
        earliest[at] = lowest[groups]
        tail = at[groups == groups[-1]]
        open_at = np.concatenate([open_at, tail]) if groups[-1] == 0 else tail
        open_first = lowest[-1]
    starts = np.maximum(np.diff(offsets) - length + 1, 0)
    owner = np.repeat(np.arange(len(ids)), starts)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(starts) - starts, starts)
    repeated = earliest[heads[same[owner]] + inside] < ids[owner]
    return owner[repeated], inside[repeated]


class FirstHolders:
    """The smallest id met so far for each segment of text, in one task."""

    def __init__(self):
        self.hashes, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def split(self, hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which rows hold a segment that a smaller id holds too, and which hold one that no id up to theirs held before.
        The latter come in order of their hashes."""
        order = np.lexsort((ids, hashes))
        segment, own = hashes[order], ids[order]
        new = np.append(True, segment[1:] != segment[:-1])[:len(order)]
        group, kinds, least = np.cumsum(new) - 1, segment[new], own[new]
        at = np.searchsorted(self.hashes, kinds)
        known = np.zeros(len(kinds), bool)
        inner = at < len(self.hashes)
        known[inner] = self.hashes[at[inner]] == kinds[inner]
        before = np.full(len(kinds), np.iinfo(np.int64).max)
        before[known] = self.ids[at[known]]
        self.ids[at[known]] = np.minimum(before, least)[known]
        self.hashes, self.ids = np.insert(self.hashes, at[~known], kinds[~known]), np.insert(self.ids, at[~known], least[~known])
        return order[own > np.minimum(before, least)[group]], order[(own == least[group]) & (least < before)[group]]


def merged_spans(rows: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping spans of a row joined to one."""
    order = np.lexsort((starts, rows))
    rows, starts, stops = rows[order], starts[order], stops[order]
    reach = np.maximum.accumulate(stops + (rows << 40)) if len(rows) else stops  # no text has 2^40 bytes
    first = np.flatnonzero(np.append(True, (starts + (rows << 40))[1:] > reach[:-1])[:len(rows)])
    last = np.append(first[1:], len(rows))[:len(first)] - 1
    return rows[first], starts[first], reach[last] - (rows[first] << 40)


def repeated_spans(df: DataFrame, id_col: str = "doc_id", text: str = "text", length: int = 50) -> DataFrame:
    """``(id, start, stop)``: the byte spans of each text to remove. They may overlap and repeat."""
    docs = df.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text).alias("text"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                data, offsets = utf8(part.column("text"))
                rows, starts, counts, hashes = anchored_segments(data, offsets, length)
                begin = offsets[rows] + starts
                yield pa.record_batch({"anchor": hashes, "id": part.column("id").take(pa.array(rows)), "place": (starts << COUNT_BITS) + counts,
                                       "content": span_hashes(data, begin, begin + counts + length - 1).view(np.int64)})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Segments around shared anchors, each once for all its places in a text. Of one that is settled, or that a smaller
        id of the same task holds too, all bytes go, and only their spans are passed on."""
        holders = FirstHolders()
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                data, offsets = utf8(part.column("text"))
                places = part.column("places")
                rows = np.repeat(np.arange(len(part)), np.asarray(places.value_lengths()))
                anchor, place, settled = (np.asarray(x.to_numpy(zero_copy_only=False)) for x in places.flatten().flatten())
                starts = place >> COUNT_BITS
                stops = starts + (place & ((1 << COUNT_BITS) - 1)) + length - 1
                ids = np.asarray(part.column("id"))
                hashes, open_ = span_hashes(data, offsets[rows] + starts, offsets[rows] + stops), np.flatnonzero(~settled)
                later, sent = (open_[x] for x in holders.split(hashes[open_], ids[rows[open_]]))
                later = np.append(later, np.flatnonzero(settled))
                found, begin, end = merged_spans(rows[later], starts[later], stops[later])
                yield pa.record_batch({"anchor": mix(begin.view(np.uint64) + ids[found].view(np.uint64)).view(np.int64), "id": ids[found],
                                       "starts": packed(np.column_stack([begin, end]).ravel(), np.arange(0, 2 * len(found) + 1, 2)), "segment": pa.nulls(len(found), pa.binary())})
                first = np.flatnonzero(np.append(True, hashes[sent][1:] != hashes[sent][:-1])[:len(sent)])
                one = sent[first]
                yield pa.record_batch({"anchor": anchor[one], "id": ids[rows[one]], "starts": packed(starts[sent], np.append(first, len(sent))),
                                       "segment": strings(data, offsets[rows[one]] + starts[one], offsets[rows[one]] + stops[one], pa.binary())})

    def sort_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = [b for b in batches if b.num_rows]
        if shard:
            table = pa.Table.from_batches(shard)
            settled = table.filter(pc.is_null(table.column("segment")))
            begin, end = unpacked(settled.column("starts"))[0].reshape(-1, 2).T
            yield pa.record_batch({"id": settled.column("id").combine_chunks(), "start": begin, "stop": end})
            table = table.filter(pc.is_valid(table.column("segment")))
            if not len(table):
                return
            data, offsets = utf8(table.column("segment").cast(pa.large_binary()).combine_chunks())
            ids = np.asarray(table.column("id"))
            starts, sizes = unpacked(table.column("starts"))
            del shard, table
            segment, inside = repeated_strings(data, offsets, ids, length)
            first = np.flatnonzero(np.append(True, (np.diff(segment) != 0) | (np.diff(inside) != 1))[:len(segment)])
            last = np.append(first[1:], len(segment))[:len(first)] - 1
            own = segment[first]  # each repeated run of a segment stands at all its places
            each = np.repeat(np.arange(len(first)), sizes[own])
            turn = np.arange(len(each)) - np.repeat(np.cumsum(sizes[own]) - sizes[own], sizes[own])
            at = starts[(np.cumsum(sizes) - sizes)[own[each]] + turn]
            yield pa.record_batch({"id": ids[own[each]], "start": at + inside[first[each]], "stop": at + inside[last[each]] + length})

    # Grouped and joined on one exchange: both sides read the same columns, so that Spark shuffles once for both.
    dealt = docs.mapInArrow(anchors, "anchor long, id long, place long, content long").repartition("anchor")
    shared = (dealt.groupBy("anchor").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.max("place").alias("place"), F.min("content").alias("one"), F.max("content").alias("other"))
              .where("low < high and place is not null").select("anchor", "low", (F.col("one") == F.col("other")).alias("settled")))
    # Where all segments around an anchor are equal, the smallest id keeps its own and all others lose theirs.
    rows = dealt.join(shared, "anchor").where("not settled or id > low or content is null")  # it never is
    places = staged(rows.groupBy("id").agg(F.collect_set(F.struct("anchor", "place", "settled")).alias("places")), "shared-anchors")
    found = docs.join(places, "id").mapInArrow(cut, "anchor long, id long, starts binary, segment binary")
    shards = SHARDS_EACH * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return staged(found.repartition(shards, "anchor").mapInArrow(sort_shard, "id long, start long, stop long"), "repeated-spans")


def kept_parts(spans: DataFrame) -> DataFrame:
    """``(id, parts, rest)``: the part of each text before each maximal removed run, as ``(start, stop)`` in order, and
    where what follows the last run starts."""
    earlier = Window.partitionBy("id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    reached = spans.withColumn("reach", F.max("stop").over(earlier))
    before = F.when(F.col("reach").isNull() | (F.col("start") > F.col("reach")), F.struct(F.coalesce("reach", F.lit(0)).alias("start"), F.col("start").alias("stop")))
    return reached.groupBy("id").agg(F.array_sort(F.collect_list(before)).alias("parts"), F.max("stop").alias("rest"))


def remove_repeats(df: DataFrame, id_col: str = "doc_id", text: str = "text", length: int = 50) -> DataFrame:
    """Add ``kept`` (the remaining bytes), ``kept_text`` (the same without halves of characters), ``n_bytes``,
    ``n_removed`` and ``n_spans`` (maximal removed runs). Columns of ``df`` with these names are replaced."""
    added = ["kept", "kept_text", "n_bytes", "n_removed", "n_spans"]
    rest = [c for c in df.columns if c not in added]
    rows = df.select(F.struct(*rest).alias("row"), F.col(id_col).alias("id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("data"))
    joined = rows.join(kept_parts(repeated_spans(df, id_col, text, length)), "id", "left")
    after = F.struct(F.col("rest").alias("start"), F.length("data").cast("long").alias("stop"))
    pieces = F.transform(F.array_append("parts", after), lambda p: F.substring(
        F.col("data"), (p["start"] + 1).cast("int"), (p["stop"] - p["start"]).cast("int")).cast("string"))
    halves = "^\ufffd{1,3}|\ufffd{1,3}$"  # what is left of a character at the end of a piece
    whole = F.transform("pieces", lambda p: F.when(F.is_valid_utf8(p), p).otherwise(F.regexp_replace(F.make_valid_utf8(p), halves, "")))
    cut = joined.select("row", "data", "parts", pieces.alias("pieces"))
    kept = F.coalesce(F.array_join("pieces", "").cast("binary"), "data")
    return cut.select(
        "row.*", kept.alias("kept"), F.coalesce(F.array_join(whole, ""), F.col("data").cast("string")).alias("kept_text"),
        F.length("data").cast("long").alias("n_bytes"), (F.length("data") - F.length(kept)).cast("long").alias("n_removed"),
        F.coalesce(F.array_size("parts"), F.lit(0)).cast("long").alias("n_spans"))


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that an earlier one holds."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
