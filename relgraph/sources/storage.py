"""Where jobs write their tables, and helpers to write and read them back.

Every job writes under the session's shared checkpoint folder
(``spark.checkpoint.dir``), each run into a fresh sub-folder, so a snapshot is
never overwritten in place and a failed run leaves earlier snapshots intact.
Writing a table and reading it back also cuts lineage, so a lost executor only
recomputes from the last written table.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOTS: dict[int, str] = {}


def output_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a local-mode session without that setting gets a private folder, made here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        key = id(spark)
        if key not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="relgraph-")
        root = _LOCAL_ROOTS[key]
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one table written by one run."""
    return f"{output_root(spark)}/relgraph/{name}/{uuid.uuid4().hex}"


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def resume_parquet(df: DataFrame, path: str) -> str:
    """Write to a folder in which an earlier write may have stopped before its end."""
    df.write.mode("append").parquet(path)
    return path


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder and return a DataFrame reading it back."""
    spark = df.sparkSession
    path = write_parquet(df, new_path(spark, name))
    return spark.read.parquet(path)


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists).

    Uses the Hadoop file system of the path, so it works for any shared store.
    """
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(marker))
