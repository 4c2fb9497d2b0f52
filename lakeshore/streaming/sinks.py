"""Idempotent micro-batch writers and helpers to drive a stream to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

EPOCH_COLUMN = "ingest_epoch"


def with_trigger(writer: DataStreamWriter, processing_time: str | None, available_now: bool) -> DataStreamWriter:
    """Timed micro-batches, or everything available now and then stop."""
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=processing_time or "30 seconds")


def finish(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for an available-now query to end and surface its error, if any; raise if it takes longer than allowed."""
    if query.awaitTermination(timeout_s) is False:
        raise TimeoutError(f"stream {query.name or query.id} still runs after {timeout_s} s")
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {query.exception()}")
    return query


def write_epoch(batch: DataFrame, epoch_id: int, path: str, partition_cols: list[str]) -> int:
    """Write one micro-batch under its epoch number, replacing that epoch's partitions on a replay.

    The table is partitioned by ``partition_cols`` and then by the epoch, and
    dynamic partition overwrite replaces only the partitions this epoch
    writes, so a batch replayed after a failure is not written twice.
    Returns the number of rows written.
    """
    seen = Observation(f"epoch_rows_{epoch_id}")
    rows = batch.observe(seen, F.count(F.lit(1)).alias("rows"))
    (rows.withColumn(EPOCH_COLUMN, F.lit(epoch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols, EPOCH_COLUMN).parquet(path))
    return int(seen.get.get("rows", 0))


def read_epoch_table(spark: SparkSession, path: str) -> DataFrame:
    """The rows of an epoch-partitioned table, without the epoch column."""
    return spark.read.parquet(path).drop(EPOCH_COLUMN)


def progress_rows(spark: SparkSession, query: StreamingQuery) -> DataFrame:
    """The query's recent micro-batches as rows: batch id, input rows, rows per second and batch duration.

    Spark keeps a bounded number of recent progress reports on the driver, so
    this table is small; :func:`land_progress` keeps a history.
    """
    rows = [(int(p["batchId"]), int(p.get("numInputRows", 0)), float(p.get("processedRowsPerSecond", 0.0)),
             int(p.get("durationMs", {}).get("triggerExecution", 0)), p["timestamp"])
            for p in query.recentProgress]
    return (spark.createDataFrame(rows, "batch_id long, input_rows long, rows_per_second double, "
                                        "duration_ms long, at string")
            .withColumn("at", F.col("at").try_cast("timestamp")))


def land_progress(spark: SparkSession, query: StreamingQuery, log_path: str) -> None:
    """Append the query's micro-batches that ``log_path`` does not hold yet; those without input are left out.

    Call it after a run, or regularly while a stream runs: more often than
    Spark forgets reports (``spark.sql.streaming.numRecentProgressUpdates``).
    Batch ids go on after a restart, so every batch is landed once.
    """
    recent = progress_rows(spark, query).filter("input_rows > 0").dropDuplicates(["batch_id"])
    recent.limit(0).write.mode("append").parquet(log_path)  # makes sure that the table exists
    landed = spark.read.schema(recent.schema).parquet(log_path).select("batch_id")
    recent.join(landed, "batch_id", "left_anti").coalesce(1).write.mode("append").parquet(log_path)


def finish_and_land_progress(spark: SparkSession, query: StreamingQuery, log_path: str, every_s: float = 10.0) -> StreamingQuery:
    """Wait for a query to end and land its progress meanwhile, before Spark forgets the earlier micro-batches."""
    try:
        while not query.awaitTermination(every_s):
            land_progress(spark, query, log_path)
    finally:
        land_progress(spark, query, log_path)
    return query
