"""Byte-level token ids for history strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_OFFSET = 3  # byte value b becomes token id b + 3
END_ID = 1
PAD_ID = 0


def byte_token_ids(text: Column, max_length: int = 192, pad_id: int = PAD_ID) -> tuple[Column, Column]:
    """(input_ids, mask): UTF-8 bytes + 3, cut to max_length - 1, end id, padded."""
    hexed = F.hex(F.encode(F.coalesce(text, F.lit("")), "UTF-8"))
    n_bytes = F.least(F.length(hexed) / 2, F.lit(max_length - 1)).cast("int")
    ids = F.transform(
        F.sequence(F.lit(0), n_bytes - 1),
        lambda i: F.conv(F.substring(hexed, i * 2 + 1, 2), 16, 10).cast("int") + BYTE_OFFSET)
    ids = F.when(n_bytes > 0, ids).otherwise(F.array().cast("array<int>"))
    with_end = F.concat(ids, F.array(F.lit(END_ID)))
    pad = F.array_repeat(F.lit(pad_id), F.lit(max_length) - n_bytes - 1)
    input_ids = F.concat(with_end, pad)
    mask = F.concat(F.array_repeat(F.lit(1), n_bytes + 1), F.array_repeat(F.lit(0), F.lit(max_length) - n_bytes - 1))
    return input_ids, mask
