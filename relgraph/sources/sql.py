"""Copy a table into a SQL database over JDBC, and read a whole SQL table back.

``replace_sql_table`` replaces the target table with the rows of a DataFrame and
an added ``index`` column numbering them 0..n-1; ``read_sql_table`` reads a
table back, split into ranges of ``index`` so that many tasks read in parallel.
Timestamps are sent as zone-less values; the session time zone should be UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgraph.functions.hashing import row_key
from relgraph.operators.ids import number_rows


def with_row_position(df: DataFrame, col: str = "index") -> DataFrame:
    """``df`` with ``col`` numbering its rows 0..n-1 (repeats get separate numbers)."""
    numbered = number_rows(df, col, [row_key(*[F.col(c) for c in df.columns])])
    return numbered.select(col, *df.columns)


def replace_sql_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                      batch_size: int = 10_000) -> None:
    """Replace ``table`` with ``df`` plus a row position ``index``."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    with_row_position(df).write.mode("overwrite").jdbc(url, table, properties=props)


def read_sql_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
                   partitions: int = 8, index: str = "index") -> DataFrame:
    """The whole table, read in ``partitions`` ranges of ``index``."""
    props = dict(properties or {})
    bounds = (spark.read.jdbc(url, f"(SELECT MIN({index}) AS lo, MAX({index}) AS hi FROM {table}) b",
                              properties=props).first())
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=index, lowerBound=int(bounds["lo"]),
                           upperBound=int(bounds["hi"]) + 1, numPartitions=partitions, properties=props)
