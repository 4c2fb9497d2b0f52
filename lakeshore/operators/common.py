"""Building blocks shared by several operators: per-group top-k and global ranks.

Both are written for skewed data: a single group may hold a large share of
all rows, so no step hands a whole group to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.session import shared_dir


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered from 1 in ``rank_col``.

    Spark cuts every group to its first ``k`` rows in each task before the
    shuffle, so a hot group costs at most ``k`` rows a task.
    """
    ranked = df.withColumn(rank_col, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order)))
    return ranked.filter(F.col(rank_col) <= k).withColumn(rank_col, F.col(rank_col).cast("int"))


def with_global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Number all rows 1..n in ``order`` without gathering them in one task.

    The rows are range-partitioned and sorted, each partition numbers its rows
    locally, and a per-partition count table (one row per partition) gives the
    offset of every partition. The sorted rows are checkpointed first so both
    uses see the same partitioning.
    """
    shared_dir(df.sparkSession)
    ordered = df.orderBy(*order).withColumn("_pid", F.spark_partition_id())
    ordered = ordered.withColumn("_local", F.monotonically_increasing_id()).checkpoint(eager=True)
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition, so this window is bounded by the partition count.
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    ranked = ordered.join(F.broadcast(offsets.select("_pid", "_first", "_offset")), "_pid")
    return (ranked.withColumn(rank_col, (F.col("_offset") + F.col("_local") - F.col("_first") + 1).cast("int"))
            .drop("_pid", "_local", "_first", "_offset"))

