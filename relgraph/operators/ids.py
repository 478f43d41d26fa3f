"""Dense row numbers, exact seeded splits and fixed-size batches.

Parquet tables have no row order, yet node ids, splits and batches need exact
positions 0..n-1. ``number_rows`` computes them without a single-task window:

1. Rows equal in every column are interchangeable, so they are first collapsed
   into one row with a multiplicity (a grouped count, combined map-side, which
   also defuses a value repeated in a third of all rows).
2. Each distinct row gets a bucket that is monotone in the sort order (the high
   bits of a uniform hash, or range boundaries of a numeric key). Per-bucket
   totals give each bucket's first position; the table of totals has at most
   ``2**bits`` rows per group, a proven bound, so it is broadcast when ungrouped.
3. A window per (group, bucket) gives each distinct row its first position.
4. Rows with a multiplicity are expanded again; very large multiplicities are
   expanded in chunks spread over the cluster, so no task expands a hot row alone.

The result depends only on the multiset of rows, never on partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relgraph.functions.hashing import row_key, seeded_key
from relgraph.sources.storage import materialize

CHUNK = 1 << 20


def default_bits(spark, grouped: bool) -> int:
    if grouped:
        return 16
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(4, min(20, math.ceil(math.log2(max(parts, 1) * 4))))


def hash_bucket(key: Column, bits: int) -> Column:
    """High ``bits`` bits of a non-negative 63-bit key: monotone in the key."""
    return F.shiftright(key, 63 - bits)


def number_rows(df: DataFrame, id_col: str, order: Sequence[Column],
                group: Sequence[str] = (), bucket: Column | None = None,
                bits: int | None = None, total_col: str | None = None) -> DataFrame:
    """Add ``id_col`` numbering rows 0..n-1 within each ``group`` in ``order``.

    ``order[0]`` must be a non-negative 63-bit key spread over its range (see
    ``relgraph.functions.hashing``) unless ``bucket`` is given; the remaining
    columns break ties. ``total_col`` adds the row count of the group.
    """
    group = list(group)
    cols = df.columns
    bits = bits if bits is not None else default_bits(df.sparkSession, bool(group))
    order_names = [f"_o{i}" for i in range(len(order))]
    staged = df.select(*cols, *[o.alias(n) for o, n in zip(order, order_names)])
    staged = staged.withColumn("_b", bucket if bucket is not None
                               else hash_bucket(F.col(order_names[0]), bits))
    distinct = staged.groupBy(*cols, *order_names, "_b").agg(F.count(F.lit(1)).alias("_m"))

    totals = distinct.groupBy(*group, "_b").agg(F.sum("_m").alias("_n"))
    by_bucket = Window.partitionBy(*group).orderBy("_b") if group else Window.orderBy("_b")
    before = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*group, "_b",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
                           F.sum("_n").over(Window.partitionBy(*group) if group
                                            else Window.partitionBy()).alias("_tot"))
    if not group:
        totals = F.broadcast(totals)
    placed = distinct.join(totals, on=[*group, "_b"], how="inner")
    within = (Window.partitionBy(*group, "_b").orderBy(*order_names, *cols)
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = placed.withColumn("_start", F.col("_off") + F.coalesce(F.sum("_m").over(within), F.lit(0)))

    keep = [*cols, "_tot"]
    small = (placed.where(F.col("_m") <= CHUNK)
             .select(*keep, "_start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_m") - 1)).alias("_k"))
             .select(*keep, (F.col("_start") + F.col("_k")).alias(id_col)))
    big = (placed.where(F.col("_m") > CHUNK)
           .select(*keep, "_start", "_m",
                   F.explode(F.sequence(F.lit(0).cast("long"),
                                        F.floor((F.col("_m") - 1) / CHUNK).cast("long"))).alias("_c"))
           .repartition("_start", "_c")
           .select(*keep, "_start", F.explode(
               F.sequence(F.col("_c") * CHUNK,
                          F.least((F.col("_c") + 1) * CHUNK, F.col("_m")) - 1)).alias("_k"))
           .select(*keep, (F.col("_start") + F.col("_k")).alias(id_col)))
    out = small.unionByName(big)
    if total_col:
        return out.withColumnRenamed("_tot", total_col)
    return out.drop("_tot")


def number_keys(df: DataFrame, key: str, id_col: str, name: str) -> DataFrame:
    """One row for each value of ``key``, numbered 0..n-1 in the order of the key's hash, as ``number_rows`` does.
    Whole rows are shuffled once: those of a bucket are told apart and counted in the same task, and written as the
    table ``name``. What each bucket's numbers start with is then added from the buckets' sizes."""
    order = row_key(F.col(key))
    buckets = df.withColumn("_b", hash_bucket(order, default_bits(df.sparkSession, False))).repartition("_b")
    place = F.row_number().over(Window.partitionBy("_b").orderBy(order, key)) - 1
    rows = materialize(buckets.dropDuplicates(["_b", key]).withColumn("_k", place), name)
    sizes = rows.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("_b", F.coalesce(before, F.lit(0)).alias("_start"))  # at most 2**20 rows
    return rows.join(F.broadcast(starts), "_b").select(*df.columns, (F.col("_start") + F.col("_k")).alias(id_col))


def rank_values(df: DataFrame, col: str, rank_col: str = "code") -> DataFrame:
    """Each distinct value of ``col`` with its place, from 0, in sorted order; null comes last. Values are
    dealt out by range and numbered within each range, so their number is not limited."""
    values = df.select(col).distinct()
    ranges = materialize(values.where(F.col(col).isNotNull()).repartitionByRange(col)
                         .withColumn("_range", F.spark_partition_id()), "sorted_values")
    sizes = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("_range", F.coalesce(before, F.lit(0)).alias("_start"))  # one row a partition
    within = F.row_number().over(Window.partitionBy("_range").orderBy(col)) - 1
    ranked = ranges.join(F.broadcast(starts), "_range").select(col, (F.col("_start") + within).alias(rank_col))
    return ranked.unionByName(values.where(F.col(col).isNull()).select(col, F.lit(ranges.count()).cast("long").alias(rank_col)))


def exact_split(df: DataFrame, key: str, seed: int = 42, mode_col: str = "mode",
                rank_col: str | None = None, cuts: tuple[int, int] = (6, 8)) -> DataFrame:
    """Seeded shuffle with exact sizes: floor(0.6n) train, floor(0.8n) - floor(0.6n)
    validate, the rest test. ``cuts`` are tenths. The rank (0..n-1, the shuffled
    position) is kept as ``rank_col`` when given."""
    ranked = number_rows(df, "_rank", [seeded_key(seed, F.col(key), tag="split"), F.col(key)],
                         total_col="_n")
    first = F.floor(F.col("_n") * cuts[0] / 10)
    second = F.floor(F.col("_n") * cuts[1] / 10)
    ranked = ranked.withColumn(
        mode_col, F.when(F.col("_rank") < first, "train")
        .when(F.col("_rank") < second, "validate").otherwise("test"))
    if rank_col:
        ranked = ranked.withColumnRenamed("_rank", rank_col)
    else:
        ranked = ranked.drop("_rank")
    return ranked.drop("_n")


def range_bucket(df: DataFrame, col: str, bits: int) -> Column:
    """Bucket of a numeric column by approximate quantiles (monotone in the column).

    The boundaries only balance the work; the numbering stays exact whatever they are.
    """
    n = 1 << bits
    probs = [i / n for i in range(1, n)]
    bounds = df.agg(F.percentile_approx(col, probs, 10_000)).first()[0] or []
    bounds = sorted(set(b for b in bounds if b is not None))
    if not bounds:
        return F.lit(0)
    arr = F.array(*[F.lit(b) for b in bounds])
    return F.size(F.filter(arr, lambda b: b < F.col(col))).cast("long")


def fixed_batches(df: DataFrame, key: str, batch_size: int = 32, seed: int = 0, epoch: int = 0,
                  shuffle: bool = True, batch_col: str = "batch_id",
                  position_col: str = "position") -> DataFrame:
    """Cut rows into batches of ``batch_size`` (the last may be shorter).

    With ``shuffle`` the order is a hash of (seed, epoch, key); without, the key order.
    """
    if shuffle:
        order = [seeded_key(seed, F.lit(epoch), F.col(key), tag="batch"), F.col(key)]
        ranked = number_rows(df, "_r", order)
    else:
        bits = default_bits(df.sparkSession, False)
        ranked = number_rows(df, "_r", [F.col(key)], bucket=range_bucket(df, key, bits))
    return (ranked.withColumn(batch_col, F.floor(F.col("_r") / batch_size).cast("long"))
            .withColumn(position_col, (F.col("_r") % batch_size).cast("long")).drop("_r"))
