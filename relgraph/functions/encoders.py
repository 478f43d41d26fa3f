"""Fitted feature encoders.

A fit returns a few driver-side numbers or a sorted category list (fitted
statistics, bounded by the number of categories); applying it is a plain
column expression, so the data itself never leaves the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_CATEGORIES = 100_000


def fit_vocabulary(df: DataFrame, col: str) -> list:
    """Distinct non-null values of ``col`` in code-point order."""
    rows = (df.select(F.col(col).alias("v")).where(F.col("v").isNotNull()).distinct()
            .limit(MAX_CATEGORIES + 1).collect())
    if len(rows) > MAX_CATEGORIES:
        raise ValueError(f"{col} has more than {MAX_CATEGORIES} categories; encode it by a join")
    values = [r["v"] for r in rows]
    if values and isinstance(values[0], str):
        return sorted(values, key=lambda s: s.encode("utf-8"))
    return sorted(values)


def fit_vocabularies(df: DataFrame, cols: list[str]) -> dict[str, list]:
    """``fit_vocabulary`` for several columns in one pass (each column's distinct values
    are gathered by a partial ``collect_set``; each must stay under ``MAX_CATEGORIES``)."""
    sizes = df.agg(*[F.count_distinct(c).alias(c) for c in cols]).first()
    for c in cols:
        if sizes[c] > MAX_CATEGORIES:
            raise ValueError(f"{c} has more than {MAX_CATEGORIES} categories; encode it by a join")
    row = df.agg(*[F.collect_set(c).alias(c) for c in cols]).first()
    out = {}
    for c in cols:
        values = list(row[c] or [])
        out[c] = sorted(values, key=lambda s: s.encode("utf-8")) if values and isinstance(values[0], str) \
            else sorted(values)
    return out


def fit_null_presence(df: DataFrame, cols: list[str]) -> dict[str, bool]:
    """Whether each column holds a null (a one-hot null category exists only then)."""
    row = df.agg(*[F.max(F.col(c).isNull()).alias(c) for c in cols]).first()
    return {c: bool(row[c]) for c in cols}


def fit_standards(df: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    """``fit_standard`` for several columns in one pass."""
    row = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    out = {}
    for c in cols:
        mean = row[f"m_{c}"] if row[f"m_{c}"] is not None else 0.0
        sd = row[f"s_{c}"] if row[f"s_{c}"] else 1.0
        out[c] = (float(mean), float(sd))
    return out


def rank_code(col: Column, vocabulary: list, null_rank: bool = True) -> Column:
    """0-based rank of the value in ``vocabulary``; null gets len(vocabulary) when
    ``null_rank`` (else null); values outside the vocabulary give null."""
    if vocabulary:
        pos = F.array_position(F.array(*[F.lit(v) for v in vocabulary]), col)
        code = F.when(pos > 0, pos - 1)
    else:
        code = F.lit(None)
    if null_rank:
        code = F.when(col.isNull(), F.lit(len(vocabulary))).otherwise(code)
    return code.cast("long")


def one_hot(col: Column, vocabulary: list, null_category: bool = True) -> Column:
    """Indicators for each category in order, then one for null when ``null_category``
    (pass whether the fitted data held nulls); unseen values give zeros."""
    parts = [F.when(col == F.lit(v), 1.0).otherwise(0.0) for v in vocabulary]
    if null_category:
        parts.append(F.when(col.isNull(), 1.0).otherwise(0.0))
    return F.array(*parts)


def fit_standard(df: DataFrame, col: str, where: Column | None = None) -> tuple[float, float]:
    """Mean and population standard deviation; a zero or undefined deviation becomes 1."""
    src = df if where is None else df.where(where)
    row = src.agg(F.avg(col).alias("m"), F.stddev_pop(col).alias("s")).first()
    mean = row["m"] if row["m"] is not None else 0.0
    sd = row["s"] if row["s"] else 1.0
    return float(mean), float(sd)


def standard(col: Column, mean: float, sd: float) -> Column:
    return (col.cast("double") - F.lit(mean)) / F.lit(sd)


def fit_max_abs(df: DataFrame, col: str, where: Column | None = None) -> float:
    """Largest absolute value (0.0 when there is none)."""
    src = df if where is None else df.where(where)
    value = src.agg(F.max(F.abs(F.col(col)))).first()[0]
    return float(value) if value is not None else 0.0


def max_abs(col: Column, m: float) -> Column:
    return col.cast("double") / F.lit(m) if m else col.cast("double")


def not_test(mode: Column) -> Column:
    """Rows whose split is not 'test'; a null split counts as not test."""
    return ~F.coalesce(mode == F.lit("test"), F.lit(False))
