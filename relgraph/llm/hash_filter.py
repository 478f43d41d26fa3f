"""Bitmaps of fixed size that tell which 64-bit hashes were seen often enough.

A corpus has more distinct phrases than any task can hold, but only few of them repeat. Their hashes are
counted by a shuffle, and the frequent ones are marked in a bitmap that every task can hold, however large
the corpus is. A marked hash may still be a rare one that shares its bit; an unmarked one is surely rare.
So a filter saves rows and never decides a result.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relgraph.llm.stages import released_shuffles

FILTER_BITS = 1 << 27  # 16 MB
_BUCKET = 1 << 15  # bits of one value of bitmap_construct_agg


def hash_filter(hashes: DataFrame, column: str = "hash", bits: int = FILTER_BITS) -> Broadcast:
    """Mark the values of a long column. ``bits`` is a power of two and at least 32768."""
    place = F.expr(f"pmod({column}, {bits}) + 1")
    found = np.zeros((bits // _BUCKET, _BUCKET // 8), np.uint8)
    with released_shuffles(hashes.sparkSession):
        marks = hashes.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
        for bucket, value in marks.collect():  # at most bits / 8 bytes
            found[bucket - 1] = np.frombuffer(value, np.uint8)
    return hashes.sparkSession.sparkContext.broadcast(found.ravel())


def marked(found: Broadcast, hashes: np.ndarray) -> np.ndarray:
    """Which hashes are marked."""
    table = found.value
    place = hashes.view(np.uint64) & np.uint64(8 * len(table) - 1)
    return (table[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
