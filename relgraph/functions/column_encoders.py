"""Column encoders: named rules that turn a column's value into numbers, joined to a feature vector.

An encoder says which types it takes, so that a wrong column is found from the schema, before any data is
read. Callers add their own by passing a dictionary of ``ColumnEncoder`` objects, which go before the named ones.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relgraph.functions.text import code_letter, letter_indicator


@dataclass(frozen=True)
class ColumnEncoder:
    """``encode`` gives a list of doubles for a column of one of the types ``takes``."""

    takes: tuple[type[T.DataType], ...]
    encode: Callable[[Column], Column]


ENCODERS: Mapping[str, ColumnEncoder] = {
    "letter": ColumnEncoder((T.StringType,), letter_indicator),
    "code": ColumnEncoder((T.StringType,), lambda c: letter_indicator(code_letter(c))),
    "number": ColumnEncoder((T.NumericType, T.BooleanType), lambda c: F.array(c.cast("double"))),
    "list": ColumnEncoder((T.ArrayType,), lambda c: c.cast("array<double>")),
}


def encode_columns(schema: T.StructType, columns: Sequence[tuple[str, str]],
                   encoders: Mapping[str, ColumnEncoder] | None = None) -> Column:
    """One vector from ``(column, encoder name)`` pairs, in their order. Fails on a column that ``schema`` lacks, an
    unknown encoder, and a column of a type that its encoder does not take."""
    known, parts = {**ENCODERS, **(encoders or {})}, []
    for column, name in columns:
        if column not in schema.names:
            raise ValueError(f"no column {column!r} among {schema.names}")
        if name not in known:
            raise ValueError(f"no encoder {name!r} among {sorted(known)}")
        kind = schema[column].dataType
        if not isinstance(kind, known[name].takes):
            raise ValueError(f"encoder {name!r} does not take column {column!r} of type {kind.simpleString()}")
        parts.append(known[name].encode(F.col(column)))
    if not parts:
        raise ValueError("no columns to encode")
    return F.concat(*parts)
