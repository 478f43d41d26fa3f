"""Intermediate tables of long jobs, without the shuffle files that made them.

A written table cuts the lineage: what was shuffled to make it is never read again, and on large inputs it
is larger than the table. Spark then may delete it at once instead of at some later garbage collection.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from relgraph.sources.storage import materialize

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    before = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def released_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Actions in this context delete their shuffle files when they end."""
    return _settings(spark, {_CLEANUP: "true"})


def staged(df: DataFrame, name: str, batch_rows: int | None = None) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder, and read it back. ``batch_rows``: how many rows its Python
    steps get at a time; fewer of long texts take less memory on both sides."""
    spark = df.sparkSession
    with _settings(spark, {_CLEANUP: "true"} | ({_BATCH_ROWS: str(batch_rows)} if batch_rows else {})):
        return materialize(df, name)
