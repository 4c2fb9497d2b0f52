"""Streaming jobs: ingest, running metrics, dedup, rollups, late data and market refresh.

Each job builds its transformation from the batch operators, so a stream
and a batch over the same input give the same rows.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from lakeshore.operators import events as ev
from lakeshore.operators import market, metrics
from lakeshore.operators.transactions import DAILY_KEYS
from lakeshore.sources.broker import record_text
from lakeshore.sources.landed import relative_path, with_line_numbers
from lakeshore.streaming import file_table
from lakeshore.streaming.sinks import EPOCH_COLUMN, finish, with_trigger, write_epoch


def record_stream_to_table(records: DataFrame, out: str, checkpoint: str, *, processing_time: str | None = None,
                           available_now: bool = False) -> StreamingQuery:
    """Every broker record with its value as text, appended exactly once to a Parquet table."""
    writer = (record_text(records).writeStream.format("parquet")
              .option("path", out).option("checkpointLocation", checkpoint).outputMode("append"))
    return with_trigger(writer, processing_time, available_now).start()


def ingest_stream(records: DataFrame, table: str, checkpoint: str, *, limit: float = 3000.0,
                  processing_time: str | None = "30 seconds", available_now: bool = False,
                  job: str = "stream_ingest") -> StreamingQuery:
    """Broker JSON to typed, dated, flagged rows appended to a table partitioned by event_date.

    The table keeps a list of its files (:mod:`lakeshore.streaming.file_table`):
    an epoch is added once however often it is sent, and files can be merged while
    the stream runs. Empty micro-batches are skipped; rows written per epoch go to
    ``<table>/_epoch_log``.
    """
    rows = ev.stream_rows(records, limit)

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        # One pass over the batch: an empty batch writes no files and leaves no log record.
        stream = file_table.stream_id(batch)
        written = file_table.append(batch, table, ["event_date"], stream=stream, epoch=epoch_id)
        if written.rows:
            log_epoch(batch.sparkSession, f"{table}/_epoch_log", stream, epoch_id, written.rows, job)

    writer = rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return with_trigger(writer, processing_time, available_now).start()


def log_epoch(spark: SparkSession, log: str, stream: str, epoch_id: int, rows: int, job: str, seconds: float | None = None) -> None:
    """Record one epoch, once: rows written, when, and how long it took if ``seconds`` are given."""
    now = datetime.now(timezone.utc)
    record = spark.createDataFrame([(job, int(epoch_id), int(rows), now, seconds, now.date())],
                                   "job string, epoch_id long, rows_written long, written_at timestamp, seconds double, log_date date")
    file_table.append(record.coalesce(1), log, ["log_date"], stream=stream, epoch=epoch_id)


def read_stream_table(spark: SparkSession, table: str) -> DataFrame:
    """The stream table's rows in its declared column order."""
    return file_table.read(spark, table).select(*ev.STREAM_COLUMNS)


def epoch_log(spark: SparkSession, table: str) -> DataFrame:
    return file_table.read(spark, f"{table}/_epoch_log")


def running_counts(records: DataFrame, kind: str, out: str, checkpoint: str, *, limit: float = 3000.0,
                   processing_time: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Running counters (``events_processed`` or ``anomalies_by_region``) kept in streaming state.

    The aggregation state lives in the checkpoint, so a restart continues the
    counts without counting a message twice; each epoch replaces the whole
    (small) result table.
    """
    rows = ev.stream_rows(records, limit)
    counts = metrics.events_processed(rows) if kind == "events_processed" else metrics.anomalies_by_region(rows)

    def replace(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(replace)
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, processing_time, available_now).start()


def active_users_stream(records: DataFrame, out: str, checkpoint: str, *, span: str = "5 minutes",
                        watermark: str = "10 minutes", processing_time: str | None = None,
                        available_now: bool = False) -> StreamingQuery:
    """Distinct users per event-time window, emitted once when the watermark passes the window.

    Streams cannot keep exact distinct counts, so two chained windowed
    aggregations do it: rows are first aggregated per (window, user), which
    Spark combines inside each task before the shuffle (a very active user
    costs one row per task, not one per event), and the closed pairs are then
    counted per window. State is bounded by the watermark; a window is
    appended once, after the watermark passes its end.
    """
    rows = ev.stream_rows(records).filter(F.col("timestamp").isNotNull() & F.col("user_id").isNotNull())
    pairs = (rows.withWatermark("timestamp", watermark)
             .groupBy(F.window("timestamp", span).alias("_w"), "user_id").agg(F.count(F.lit(1)).alias("_n")))
    counts = (pairs.groupBy(F.window(F.window_time("_w"), span).alias("_w"))
              .agg(F.count(F.lit(1)).alias("active_users"))
              .select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                      "active_users"))
    writer = (counts.writeStream.format("parquet").outputMode("append")
              .option("path", out).option("checkpointLocation", checkpoint))
    return with_trigger(writer, processing_time, available_now).start()


def dedupe_stream(records: DataFrame, out: str, checkpoint: str, *, repeat_within_days: int = 1,
                  processing_time: str | None = None, available_now: bool = False) -> StreamingQuery:
    """One row per event id; repeated sends are dropped, late rows are not.

    Only ids stored for the days within ``repeat_within_days`` of the batch's broker
    times are compared, so a partition that lags behind the others loses nothing.
    A batch that is sent again after a stop adds nothing.
    """
    def write_new(batch: DataFrame, epoch_id: int) -> None:
        add_new_ids(batch, out, epoch_id, repeat_within_days)

    writer = events_with_broker_time(records).writeStream.foreachBatch(write_new).option("checkpointLocation", checkpoint)
    return with_trigger(writer, processing_time, available_now).start()


def add_new_ids(batch: DataFrame, table: str, epoch_id: int, repeat_within_days: int = 1,
                stream: str | None = None) -> file_table.Written:
    """Store the earliest copy of each id of a micro-batch, unless the table has the id already.

    The copies are combined inside each task before they are compared.
    """
    spark = batch.sparkSession
    place = F.struct("broker_ts", "partition", "offset")
    kept = F.struct("broker_ts", *ev.STREAM_COLUMNS)
    first = (batch.filter(F.col("id").isNotNull()).groupBy("id").agg(F.min_by(kept, place).alias("row")).select("row.*")
             .withColumn("broker_date", F.to_date("broker_ts"))).persist()
    low, high = first.agg(F.min("broker_date"), F.max("broker_date")).first()
    new = first
    if low is not None and file_table.listing(spark, table).files:
        near = timedelta(days=repeat_within_days)
        stored = file_table.read(spark, table).filter(F.col("broker_date").between(low - near, high + near))
        new = first.join(stored.select("id"), "id", "left_anti").select(first.columns)
    written = file_table.append(file_table.clustered(new, "broker_date"), table, ["broker_date"], stream=file_table.stream_id(batch) if stream is None else stream, epoch=epoch_id)
    first.unpersist()
    return written


def events_with_broker_time(records: DataFrame) -> DataFrame:
    """Decoded, typed and flagged events with the broker time, partition and offset of their message."""
    renamed = records.withColumnRenamed("timestamp", "broker_ts")
    decoded = ev.decode_messages(renamed, keep=["broker_ts", "partition", "offset"])
    return ev.enrich_events(decoded)


def daily_rollup_stream(records: DataFrame, partials: str, rollup: str, checkpoint: str, *,
                        limit: float = 3000.0, processing_time: str | None = None,
                        available_now: bool = False) -> StreamingQuery:
    """Keep a daily (event_date, region, category) rollup current as rows arrive, late ones included.

    Each micro-batch is reduced once to partial aggregates per (event_date,
    region, category, user_id), which are added to those stored for the same
    dates; only these dates are read and written again. Distinct users are
    counted from the partials' user ids, never summed across batches, and no raw
    row is read twice.
    """
    rows = ev.stream_rows(records, limit).filter(F.col("event_date").isNotNull())

    def refresh(batch: DataFrame, epoch_id: int) -> None:
        touched = fold_partials(batch, partials, epoch_id)
        if touched:
            file_table.replace(rollup_of_days(batch.sparkSession, partials, touched), rollup, "event_date", touched)

    writer = rows.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint)
    return with_trigger(writer, processing_time, available_now).start()


def fold_partials(batch: DataFrame, partials: str, epoch_id: int, stream: str | None = None) -> list[date]:
    """Add a micro-batch's partial aggregates to the stored ones, once for each epoch; returns the dates it touches."""
    spark = batch.sparkSession
    by_user = [*DAILY_KEYS, "user_id"]
    new = (batch.groupBy(*by_user)
           .agg(F.count(F.lit(1)).alias("events"), F.sum("amount").alias("amount_sum"),
                F.count("amount").alias("amount_count"), F.count_if(F.col("is_anomaly")).alias("anomalies"))).persist()
    # The calendar bounds these.
    touched = [r[0] for r in new.select("event_date").distinct().collect()]
    if touched:
        both = new
        if file_table.listing(spark, partials).files:
            both = file_table.read(spark, partials).filter(F.col("event_date").isin(touched)).unionByName(new)
        sums = both.groupBy(*by_user).agg(*[F.sum(c).alias(c) for c in ("events", "amount_sum", "amount_count", "anomalies")])
        file_table.replace(sums, partials, "event_date", touched, stream=file_table.stream_id(batch) if stream is None else stream,
                           epoch=epoch_id)
    new.unpersist()
    return touched


def rollup_of_days(spark: SparkSession, partials: str, days: list[date]) -> DataFrame:
    return rollup_from_partials(file_table.read(spark, partials).filter(F.col("event_date").isin(days)))


def rollup_from_partials(partials: DataFrame) -> DataFrame:
    """Daily rollup rows from per-user partial aggregates of any number of batches."""
    return (partials.groupBy(*DAILY_KEYS)
            .agg(F.sum("events").alias("total_events"), F.sum("amount_sum").alias("total_revenue"),
                 F.sum("amount_count").alias("_amounts"), F.countDistinct("user_id").alias("unique_users"),
                 F.sum("anomalies").alias("anomaly_count"))
            .withColumn("avg_order", F.try_divide(F.col("total_revenue"), F.col("_amounts")))
            .select(*DAILY_KEYS, "total_events", "total_revenue", "avg_order", "unique_users", "anomaly_count"))


def read_rollup(spark: SparkSession, rollup: str) -> DataFrame:
    return file_table.read(spark, rollup).select(*DAILY_KEYS, "total_events", "total_revenue", "avg_order",
                                             "unique_users", "anomaly_count")


def market_refresh_stream(snapshots: DataFrame, out: str, checkpoint: str, *, processing_time: str | None = None,
                          available_now: bool = False) -> StreamingQuery:
    """Score each market snapshot as it lands and append its silver rows once.

    Statistics are computed per snapshot inside the batch (all rows of a
    snapshot arrive together). Rows land under the fetch date, each epoch once,
    so a restart never repeats a snapshot.
    """
    def score(batch: DataFrame, epoch_id: int) -> None:
        stream = file_table.stream_id(batch)
        # The statistics and the scored rows both need the batch; it is read from its source once.
        kept = batch.persist()
        try:
            scored = market.market_silver(kept).withColumn("snapshot_date", F.to_date("timestamp"))
            file_table.append(scored, out, ["snapshot_date"], stream=stream, epoch=epoch_id)
        finally:
            kept.unpersist()

    writer = snapshots.writeStream.foreachBatch(score).option("checkpointLocation", checkpoint)
    return with_trigger(writer, processing_time, available_now).start()


def landed_file_stream(files: DataFrame, bronze: str, checkpoint: str, *, source_root: str | None = None,
                       processing_time: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Land only files not seen before into bronze, across runs, stops and restarts.

    The file source records every processed file in the checkpoint, so a later
    run reads only new files. Each batch numbers its lines and appends to
    bronze, replacing its own epoch on a replay.
    """
    def land(batch: DataFrame, epoch_id: int) -> None:
        located = batch.select(*[c for c in batch.columns if c != "_file_path"],
                               relative_path(F.col("_file_path"), source_root).alias("source_file"),
                               F.monotonically_increasing_id().alias("_row"))
        write_epoch(with_line_numbers(located), epoch_id, bronze, [])

    writer = files.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    return with_trigger(writer, processing_time, available_now).start()


__all__ = [
    "EPOCH_COLUMN",
    "active_users_stream",
    "daily_rollup_stream",
    "dedupe_stream",
    "epoch_log",
    "finish",
    "ingest_stream",
    "landed_file_stream",
    "market_refresh_stream",
    "read_rollup",
    "read_stream_table",
    "record_stream_to_table",
    "running_counts",
]
