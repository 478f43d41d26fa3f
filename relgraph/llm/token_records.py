"""Token sequences as length-delimited binary records with checksums, and a separate offset index.

A record file is a run of frames. A frame is: the payload's length (8 bytes), the masked CRC-32C of
those bytes (4), the payload, and its masked CRC-32C (4), all little-endian: the framing that record
readers of common training frameworks take. The payload is the sequence's token ids, 2 bytes each
where the vocabulary allows it, else 4. The index, a Parquet table beside the files, names the file,
byte offset and length of each sequence, so that a reader can fetch them in any shuffled order.

Documents are dealt out by ranges of their id and written in its order. A task writes a file under a
name of its own attempt; only the index tells which files count, so a repeated or lost attempt leaves
no trace in the result. Null texts give a sequence of the end id alone. Rows without an id come first.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relgraph.llm.arrays import slices
from relgraph.llm.tokens import word_encoder
from relgraph.llm.stages import staged
from relgraph.sources.storage import new_path
from relgraph.sources.tables import table_path

INDEX_SCHEMA = "id long, file string, offset long, n_tokens long"


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0x82F63B78), table >> 1)
    return table


_BYTE = _crc_table()


def _columns(shift: np.ndarray) -> np.ndarray:
    """Four lookup tables that apply a linear map of 32 bits, given by its 32 images, bytewise."""
    out = np.zeros((4, 256), np.uint32)
    for bit in range(8):
        set_ = (np.arange(256) >> bit) & 1 == 1
        for byte in range(4):
            out[byte, set_] ^= shift[8 * byte + bit]
    return out


def _apply(tables: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return (tables[0, crc & 255] ^ tables[1, (crc >> 8) & 255] ^ tables[2, (crc >> 16) & 255] ^ tables[3, crc >> 24])


def _shifts() -> list[np.ndarray]:
    """Tables that move a checksum past 1, 2, 4, ... zero bytes."""
    unit = np.uint32(1) << np.arange(32, dtype=np.uint32)
    tables = [_columns((unit >> 8) ^ _BYTE[unit & 255])]
    while len(tables) < 40:
        tables.append(_columns(_apply(tables[-1], _apply(tables[-1], unit))))
    return tables


_SHIFT = _shifts()


def masked_crc32c(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The masked CRC-32C of consecutive byte strings. Checksums of halves are joined pairwise, all
    strings at once, so no loop runs over bytes."""
    starts, out = np.cumsum(lengths) - lengths, np.zeros(len(lengths), np.uint32)
    width = np.ceil(np.log2(np.maximum(lengths, 1))).astype(int)
    for level in np.unique(width):
        rows = np.flatnonzero(width == level)
        padded = np.zeros((len(rows), 1 << level), np.uint8)  # zeros in front do not change the sum
        places = np.arange(1 << level) - ((1 << level) - lengths[rows])[:, None]
        inside = places >= 0
        padded[inside] = data[(places + starts[rows][:, None])[inside]]
        crc = _BYTE[padded]
        for step in range(level):
            crc = _apply(_SHIFT[step], crc[:, 0::2]) ^ crc[:, 1::2]
        out[rows] = crc[:, 0]
    start = np.full(len(lengths), 0xFFFFFFFF, np.uint32)
    for bit in range(int(lengths.max(initial=0)).bit_length()):
        long = (lengths >> bit) & 1 == 1
        start[long] = _apply(_SHIFT[bit], start[long])
    crc = ~(out ^ start)
    return ((crc >> 15) | (crc << 17)) + np.uint32(0xA282EAD8)


def frames(payloads: list[bytes]) -> tuple[bytes, np.ndarray]:
    """The frames of some payloads, and the size of each."""
    lengths = np.array([len(p) for p in payloads], np.int64)
    heads = lengths.astype("<u8").view(np.uint8)
    of_heads = masked_crc32c(heads, np.full(len(lengths), 8)).astype("<u4")
    of_data = masked_crc32c(np.frombuffer(b"".join(payloads), np.uint8), lengths).astype("<u4")
    parts = [x for h, a, p, b in zip(heads.reshape(-1, 8), of_heads, payloads, of_data)
             for x in (h.tobytes(), a.tobytes(), p, b.tobytes())]
    return b"".join(parts), lengths + 16


def _open(path: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(path if "://" in path else path.replace("file:", "file://") if path.startswith("file:") else "file://" + path)


def write_records(df: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
                  text: str = "text", id_bytes: int = 2) -> DataFrame:
    """Encode ``text`` with a tokenizer file, write record files under ``path`` in the order of
    ``id_col``, and return the offset index, written beside them."""
    dtype = f"<u{id_bytes}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, file, stream, at = word_encoder(tokenizer, dtype), np.array([end_id], dtype).tobytes(), None, None, 0
        try:
            for batch in batches:
                for part in slices(batch, "text"):
                    if stream is None:
                        store, folder = _open(path)
                        file = f"{uuid.uuid4().hex}.records"
                        stream = store.open_output_stream(f"{folder}/{file}")
                    payloads = [ids.tobytes() + end for ids in encode([t or "" for t in part.column("text").to_pylist()])]
                    data, sizes = frames(payloads)
                    stream.write(data)
                    ends = at + np.cumsum(sizes)
                    yield pa.record_batch({"id": part.column("id"), "file": pa.array([file] * len(sizes)), "offset": ends - sizes,
                                           "n_tokens": (sizes - 16) // id_bytes})
                    at = int(ends[-1])
        finally:
            if stream is not None:
                stream.close()

    spark = df.sparkSession
    made = spark._jvm.org.apache.hadoop.fs.Path(path)
    made.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(made)
    rows = df.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    index = rows.repartitionByRange(parts, "id").sortWithinPartitions("id").mapInArrow(write, INDEX_SCHEMA)
    index.write.parquet(f"{path}/index")
    return spark.read.parquet(f"{path}/index")


def read_records(index: DataFrame, path: str, id_bytes: int = 2) -> DataFrame:
    """Fetch the sequences of any rows of an index, in their order: its columns and ``ids``, the
    token ids as little-endian 4-byte integers. A frame that fails its checksums is an error."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _open(path)
        name, source = None, None
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part, found = batch.slice(start, 500), []
                for file, offset, n in zip(*(part.column(c).to_pylist() for c in ("file", "offset", "n_tokens"))):
                    if file != name:
                        name, source = file, store.open_input_file(f"{folder}/{file}")
                    found.append(source.read_at(n * id_bytes + 16, offset))
                payloads = [f[12:-4] for f in found]
                sizes = np.array([len(p) for p in payloads], np.int64)
                heads = np.frombuffer(b"".join(f[:8] for f in found), np.uint8)
                sums = np.frombuffer(b"".join(f[8:12] + f[-4:] for f in found), "<u4").reshape(-1, 2)
                if ((heads.view("<u8") != sizes).any() or (masked_crc32c(heads, np.full(len(found), 8)) != sums[:, 0]).any()
                        or (masked_crc32c(np.frombuffer(b"".join(payloads), np.uint8), sizes) != sums[:, 1]).any()):
                    raise ValueError(f"damaged record in {name}")
                ids = [np.frombuffer(p, f"<u{id_bytes}").astype("<u4").tobytes() for p in payloads]
                yield part.append_column("ids", pa.array(ids, pa.binary()))

    return index.mapInArrow(read, f"{INDEX_SCHEMA}, ids binary")


def token_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records and read them back: where each sequence starts in the
    stream of all ids, its length and the checksum of its ids."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    path = new_path(spark, "records")
    index = write_records(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)
    back = staged(read_records(index, path).select("id", "file", "offset", "n_tokens", F.crc32("ids").alias("ids_crc32")), "read-records")
    files = back.groupBy("file").agg(F.min("id").alias("first"), F.sum("n_tokens").alias("total"))  # one row a written file
    files = files.select("file", (F.sum("total").over(Window.orderBy(F.col("first").asc_nulls_first())) - F.col("total")).alias("before"))
    inside = Window.partitionBy("file").orderBy("offset")
    return back.join(files, "file").select(
        F.col("id").alias("doc_id"), (F.col("before") + F.sum("n_tokens").over(inside) - F.col("n_tokens")).alias("start"),
        "n_tokens", "ids_crc32")
