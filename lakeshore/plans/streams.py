"""Streaming jobs run over the stored broker records until all available input is processed.

Each function starts the stream with an available-now trigger, a fresh
checkpoint and output under the shared folder, waits for it, and returns the
job's output table. Production runs call the same :mod:`lakeshore.streaming.jobs`
functions with a timed trigger and a Kafka source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators import events as ev
from lakeshore.operators import market
from lakeshore.operators.serving import DAILY_SERVING_SCHEMA
from lakeshore.plans.tables import mirror_table, publish_messages
from lakeshore.plans.transactions import silver
from lakeshore.session import run_dir, use_utc
from lakeshore.sources.broker import broker_records, broker_stream
from lakeshore.sources.tables import read_table_stream
from lakeshore.streaming import file_table, jobs
from lakeshore.streaming.dashboard import ServingTables, serve_stream
from lakeshore.streaming.outliers import OUTLIER_COLUMNS, outlier_stream
from lakeshore.streaming.sinks import finish, finish_and_land_progress


def _records(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return broker_stream(spark, root=root)


def run_read_event_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream every broker record with its value as text into a table; returns the table."""
    out = run_dir(spark, "read_event_stream")
    finish(jobs.record_stream_to_table(_records(spark, root), f"{out}/records", f"{out}/checkpoint",
                                       available_now=True))
    return spark.read.parquet(f"{out}/records")


def run_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream broker JSON into the date-partitioned stream table; returns its rows."""
    out = run_dir(spark, "stream_ingest")
    finish(jobs.ingest_stream(_records(spark, root), f"{out}/table", f"{out}/checkpoint", available_now=True))
    return jobs.read_stream_table(spark, f"{out}/table")


def run_stream_epoch_log(spark: SparkSession, root: str) -> DataFrame:
    """Rows written per micro-batch of the ingest stream, as logged by its sink."""
    out = run_dir(spark, "stream_epoch_log")
    finish(jobs.ingest_stream(_records(spark, root), f"{out}/table", f"{out}/checkpoint", available_now=True))
    return jobs.epoch_log(spark, f"{out}/table").select("job", "epoch_id", "rows_written", "written_at")


def run_stream_latency(spark: SparkSession, root: str) -> DataFrame:
    """Rows and processing time of each micro-batch of the ingest stream, landed from the stream's own progress."""
    out = run_dir(spark, "stream_latency")
    query = jobs.ingest_stream(_records(spark, root), f"{out}/table", f"{out}/checkpoint", available_now=True)
    finish_and_land_progress(spark, query, f"{out}/progress")
    return spark.read.parquet(f"{out}/progress")


def run_events_processed(spark: SparkSession, root: str) -> DataFrame:
    """Running count of stream events by region and category kept in streaming state."""
    out = run_dir(spark, "events_processed")
    finish(jobs.running_counts(_records(spark, root), "events_processed", f"{out}/counts", f"{out}/checkpoint",
                               available_now=True))
    return spark.read.parquet(f"{out}/counts")


def run_anomalies_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Running count of over-limit stream events per region kept in streaming state."""
    out = run_dir(spark, "anomalies_by_region")
    finish(jobs.running_counts(_records(spark, root), "anomalies_by_region", f"{out}/counts",
                               f"{out}/checkpoint", available_now=True))
    return spark.read.parquet(f"{out}/counts")


def run_active_users_stream(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users per window from the stream, emitted once the watermark passes each window."""
    out = run_dir(spark, "active_users_stream")
    finish(jobs.active_users_stream(_records(spark, root), f"{out}/windows", f"{out}/checkpoint",
                                    available_now=True))
    return spark.read.parquet(f"{out}/windows")


def run_stream_dedupe_by_id(spark: SparkSession, root: str) -> DataFrame:
    """The stream with repeated sends dropped: one row per event id."""
    out = run_dir(spark, "stream_dedupe_by_id")
    finish(jobs.dedupe_stream(_records(spark, root), f"{out}/unique", f"{out}/checkpoint", available_now=True))
    return jobs.read_stream_table(spark, f"{out}/unique")


def run_stream_daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The daily per-region, per-category rollup kept current by the stream."""
    out = run_dir(spark, "stream_daily_rollup")
    finish(jobs.daily_rollup_stream(_records(spark, root), f"{out}/partials", f"{out}/rollup", f"{out}/checkpoint",
                                    available_now=True))
    return jobs.read_rollup(spark, f"{out}/rollup")


def run_stream_to_serving(spark: SparkSession, root: str) -> DataFrame:
    """From the topic to the keyed daily serving table in one stream; returns the serving table."""
    out = run_dir(spark, "stream_to_serving")
    tables = ServingTables(out)
    finish(serve_stream(_records(spark, root), tables, f"{out}/checkpoint", available_now=True))
    return file_table.read(spark, tables.serving).select(*DAILY_SERVING_SCHEMA.names)


def run_stream_amount_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Stream amounts more than three deviations from the mean of all earlier arrival dates."""
    out = run_dir(spark, "stream_amount_outliers")
    finish(outlier_stream(_records(spark, root), out, f"{out}/checkpoint", available_now=True))
    return file_table.read(spark, f"{out}/outliers").select(*OUTLIER_COLUMNS)


def compact_stream_table(records: DataFrame, out: str, target: int = file_table.TARGET_BYTES) -> DataFrame:
    """Ingest all waiting records in micro-batches under ``out``, then merge the small files that they leave.

    One row for each event_date: its rows, and its files before and after.
    """
    spark, table = records.sparkSession, f"{out}/table"
    finish(jobs.ingest_stream(records, table, f"{out}/checkpoint", available_now=True))
    files = file_table.merge_small_files(spark, table, target)
    day = F.split_part("partition", F.lit("="), F.lit(2)).try_cast("date")  # the folder of null dates gives null
    counted = jobs.read_stream_table(spark, table).groupBy("event_date").agg(F.count(F.lit(1)).alias("rows_count"))
    files = files.select(day.alias("_day"), "files_before", "files_after")
    return (counted.join(files, counted["event_date"].eqNullSafe(files["_day"]))
            .select("event_date", "rows_count", "files_before", "files_after"))


def run_market_refresh_stream(spark: SparkSession, root: str) -> DataFrame:
    """Market silver built snapshot by snapshot from a stream of fetches."""
    use_utc(spark)
    out = run_dir(spark, "market_refresh_stream")
    snapshots = read_table_stream(spark, root, "market_feed")
    finish(jobs.market_refresh_stream(snapshots, f"{out}/silver", f"{out}/checkpoint", available_now=True))
    return file_table.read(spark, f"{out}/silver").select(*market.SILVER_COLUMNS)


def run_mirror_table(spark: SparkSession, root: str) -> DataFrame:
    """Build the stream table, then mirror it to a second location and return the copy."""
    out = run_dir(spark, "mirror_table")
    finish(jobs.ingest_stream(_records(spark, root), f"{out}/table", f"{out}/checkpoint", available_now=True))
    mirror_table(jobs.read_stream_table(spark, f"{out}/table"), f"{out}/copy", ["event_date"])
    return spark.read.parquet(f"{out}/copy").select(*ev.STREAM_COLUMNS)


def run_parse_event_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every broker message decoded into the seven transaction fields (malformed ones as nulls)."""
    use_utc(spark)
    return ev.decode_messages(broker_records(spark, root), keep=["partition", "offset"])


def stream_rows_batch(spark: SparkSession, root: str) -> DataFrame:
    """The stream table's rows computed as a batch over the stored records."""
    use_utc(spark)
    return ev.stream_rows(broker_records(spark, root))


def run_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Messages that arrived after their event date had ended, by event and arrival date."""
    use_utc(spark)
    records = broker_records(spark, root).withColumnRenamed("timestamp", "broker_ts")
    rows = ev.enrich_events(ev.decode_messages(records, keep=["broker_ts"]))
    return ev.late_arrivals(rows)


def run_publish_events(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned transactions as topic messages, published to a message folder and read back."""
    out = run_dir(spark, "publish_events")
    messages = ev.to_event_messages(silver(spark, root))
    publish_messages(messages, folder=f"{out}/messages")
    return spark.read.parquet(f"{out}/messages").select("topic", "id", "value")

