"""Grouped aggregates that keep event order or count codes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from relgraph.functions.text import ALPHABET


def ordered_concat(keys: Sequence[Column], value: Column, sep: str) -> Column:
    """Aggregate: join ``value`` over the group's rows ordered by ``keys`` (nulls last).

    Null values contribute nothing. The group's values are sorted in one task,
    so the result (one string per group) is as large as the group.
    """
    parts = []
    for i, key in enumerate(keys):
        parts += [key.isNull().alias(f"n{i}"), key.alias(f"k{i}")]
    item = F.struct(*parts, value.alias("v"))
    return F.array_join(F.transform(F.array_sort(F.collect_list(item)), lambda s: s["v"]), sep)


def letter_counts(letter: Column) -> list[Column]:
    """26 count aggregates, one per letter a..z (other values ignored)."""
    return [F.count_if(letter == F.lit(ch)).alias(f"_c{i}") for i, ch in enumerate(ALPHABET)]


def letter_count_array(prefix: str = "_c") -> Column:
    return F.array(*[F.col(f"{prefix}{i}") for i in range(len(ALPHABET))])


def zero_counts() -> Column:
    return F.array_repeat(F.lit(0).cast("long"), len(ALPHABET))
