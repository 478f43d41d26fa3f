"""String embeddings: a caller-supplied text model applied to distinct values.

A text model is any function from a list of strings to an (n, d) array. It runs
in a vectorised pandas UDF over the *distinct* values of a column (a code has
a few hundred distinct values however many rows carry it), and the vectors are
joined back to the rows. ``hashed_text_model`` is the default: a deterministic
character n-gram hashing model, so equal strings always get equal vectors.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TextModel = Callable[[list[str]], np.ndarray]


def hashed_text_model(dim: int = 16, ngram: tuple[int, int] = (1, 3), seed: int = 0) -> TextModel:
    """Signed feature hashing of character n-grams, scaled to unit length."""
    def embed(texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), dim))
        for i, text in enumerate(texts):
            padded = f" {text} "
            for n in range(ngram[0], ngram[1] + 1):
                for k in range(max(len(padded) - n + 1, 0)):
                    h = xxhash.xxh64_intdigest(padded[k:k + n], seed=seed)
                    out[i, h % dim] += 1.0 if (h >> 32) & 1 else -1.0
            norm = np.linalg.norm(out[i])
            if norm > 0:
                out[i] /= norm
        return out
    return embed


def embed_column(values: Column, model: TextModel) -> Column:
    """The model's vector of each string (null for a null string)."""
    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def _embed(s: pd.Series) -> pd.Series:
        mask = s.notna().to_numpy()
        out: list = [None] * len(s)
        if mask.any():
            vecs = np.asarray(model(s[mask].astype(str).tolist()), dtype=float)
            for i, vec in zip(np.flatnonzero(mask), vecs):
                out[i] = vec
        return pd.Series(out, dtype=object)
    return _embed(values)


def embedding_table(rows: DataFrame, col: str, model: TextModel, key: str = "value") -> DataFrame:
    """(key, vector) for each distinct non-null value of ``col``."""
    distinct = rows.select(F.col(col).alias(key)).where(F.col(key).isNotNull()).distinct()
    return distinct.select(key, embed_column(F.col(key), model).alias("vector"))


def lookup_embeddings(rows: DataFrame, col: str, table: DataFrame, key: str = "value",
                      out: str = "vector") -> DataFrame:
    """Attach the vector of ``col`` from ``table``; fail if a non-null value has none.

    The check is part of the plan (``raise_error`` on a missing vector), so a job
    that meets an unknown value stops before any result is returned.
    """
    joined = rows.join(table.select(F.col(key).alias("_k"), F.col("vector").alias("_v")),
                       on=rows[col].eqNullSafe(F.col("_k")), how="left")
    checked = F.when(rows[col].isNotNull() & F.col("_v").isNull(),
                     F.raise_error(F.concat(F.lit("no embedding for value "), rows[col].cast("string"))))
    return joined.select(*rows.columns, F.coalesce(checked.cast("array<double>"), F.col("_v")).alias(out))
