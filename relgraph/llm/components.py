"""Connected components of a link table, by repeated star contraction.

Every round is two grouped minima and two joins, and is written to the shared checkpoint folder,
so no task and not the driver ever holds a component.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relgraph.llm.stages import staged


def joining_links(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """For nodes 0 to n-1 the smallest node that links reach from each."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        before = root.copy()
        np.minimum.at(root, i, low)
        np.minimum.at(root, j, low)
        root = root[root]
        if (root == before).all():
            return root


def _stars(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours, then its smaller ones, to the smallest it knows."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.least(F.min("low"), F.first("high")).alias("least"))
    large = (both.where("low > high").join(least, "high")
             .select(F.col("low").alias("high"), F.col("least").alias("low")).distinct())
    least = large.groupBy("high").agg(F.min("low").alias("least"))
    return (large.join(least, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
            .unionByName(least.select("high", F.col("least").alias("low"))).distinct())


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node with a link; the component is its smallest node."""
    links = staged(links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                        .distinct(), "links")
    summary = F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
    before, now = None, links.agg(*summary).first()
    while now[0] and now != before:
        links = staged(_stars(links), "links")
        before, now = now, links.agg(*summary).first()
    return (links.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .unionByName(links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()))
