"""Seeded hashes that do not depend on partitioning.

``rand(seed)`` changes with the number and order of partitions, so every seeded
choice (splits, shuffles, dropout masks) hashes the seed with the row's key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_LONG = (1 << 63) - 1


def seeded_key(seed: int, *cols: Column, tag: str = "") -> Column:
    """Uniform non-negative 63-bit order key from md5 of ``seed:tag:value``.

    The first 13 hex digits of md5 give 52 bits; they are shifted left by 11 so
    that every order key spans the same 63-bit range. The same digits can be
    reproduced in SQL engines that offer md5 and hex conversion.
    """
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(tag), *[c.cast("string") for c in cols])
    digits = F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("long")
    return F.shiftleft(digits, 11)


def row_key(*cols: Column) -> Column:
    """Uniform non-negative 63-bit key from xxhash64 of the columns."""
    return F.xxhash64(*cols).bitwiseAND(F.lit(MAX_LONG))
