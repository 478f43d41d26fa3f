"""Property-graph upserts as set operations on node and edge snapshots.

Parquet has no MERGE, so an upsert reads the current snapshot, computes what
is missing with an anti join, numbers new nodes after the current maximum id
and writes the union to a new folder. Every merge is idempotent: merging the
same rows again finds nothing missing.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relgraph.functions.hashing import row_key
from relgraph.operators.ids import number_rows


def missing_rows(incoming: DataFrame, existing: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Incoming rows with no existing row equal on ``cols``; nulls count as equal."""
    ex = existing.select(*[F.col(c).alias(f"_e_{c}") for c in cols]).distinct()
    cond = reduce(lambda a, b: a & b, [incoming[c].eqNullSafe(ex[f"_e_{c}"]) for c in cols])
    return incoming.join(ex, on=cond, how="left_anti")


def merge_nodes(existing: DataFrame, incoming: DataFrame, match_cols: Sequence[str],
                id_col: str = "id") -> DataFrame:
    """Create a node per incoming row that matches no existing node on ``match_cols``.

    Existing nodes keep their ids and properties; new nodes are numbered after the
    current maximum id. Incoming rows are first made unique on ``match_cols``.
    """
    props = [c for c in incoming.columns if c != id_col]
    inc = incoming.select(*props).dropDuplicates(list(match_cols))
    new = missing_rows(inc, existing, match_cols)
    top = existing.agg(F.max(id_col)).first()[0]
    start = -1 if top is None else int(top)
    order = [row_key(*[F.col(c) for c in match_cols]), *[F.col(c) for c in match_cols]]
    numbered = number_rows(new, "_n", order).select((F.col("_n") + start + 1).alias(id_col), *props)
    return existing.select(id_col, *props).unionByName(numbered)


def merge_distinct(existing: DataFrame, incoming: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Union of two row sets on ``cols``, each row once."""
    return existing.select(*cols).unionByName(incoming.select(*cols)).distinct()


def detach_delete(nodes: DataFrame, edges: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Remove nodes whose ``key`` is in ``keys`` and every edge that touches them."""
    k = keys.select(key).distinct()
    return (nodes.join(k, on=key, how="left_anti"), edges.join(k, on=key, how="left_anti"))


def duplicate_keys(nodes: DataFrame, key: str) -> DataFrame:
    """Keys held by more than one node: the uniqueness constraint as a report."""
    return nodes.groupBy(key).agg(F.count(F.lit(1)).alias("nodes")).where(F.col("nodes") > 1)
