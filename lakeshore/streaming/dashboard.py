"""One stream from the topic to the daily table that dashboards read.

Each micro-batch passes through the same steps: all messages go to the stream
table, ids that are new go to the table of unique events, their clean rows are
added to per-user sums of each day, and the days that changed are written anew in
the gold and the serving table. Every step either replaces whole days or knows the
epochs it has seen, so a batch that is sent again after a stop changes nothing
twice, wherever the stop was. Readers see each table before or after a batch, never in between.
"""

from __future__ import annotations

import time
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeshore.operators import events as ev
from lakeshore.operators import serving
from lakeshore.operators.transactions import DAILY_KEYS
from lakeshore.streaming import file_table, jobs
from lakeshore.streaming.sinks import with_trigger

MEASURES = ["total_events", "total_revenue", "avg_order", "unique_users", "anomaly_count"]


@dataclass(frozen=True)
class ServingTables:
    """The tables that the stream keeps under one folder."""

    root: str

    @property
    def messages(self) -> str:
        return f"{self.root}/stream"

    @property
    def events(self) -> str:
        return f"{self.root}/events"

    @property
    def partials(self) -> str:
        return f"{self.root}/user_days"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold_daily"

    @property
    def serving(self) -> str:
        return f"{self.root}/serving_daily"

    @property
    def rejected(self) -> str:
        return f"{self.root}/rejected_daily"

    @property
    def log(self) -> str:
        return f"{self.root}/batch_log"


def clean_events(events: DataFrame) -> DataFrame:
    """Events that count in the daily table: with a user, a time and a positive amount."""
    return events.filter(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull() & (F.col("amount") > 0))


def serve_stream(records: DataFrame, tables: ServingTables, checkpoint: str, *, processing_time: str | None = None,
                 available_now: bool = False) -> StreamingQuery:
    """Keep all tables current as messages arrive, late ones included."""
    def serve(batch: DataFrame, epoch_id: int) -> None:
        began = time.monotonic()
        spark, stream = batch.sparkSession, file_table.stream_id(batch)
        batch.persist()
        received = file_table.append(batch.select(*ev.STREAM_COLUMNS), tables.messages, ["event_date"], stream=stream, epoch=epoch_id)
        added = jobs.add_new_ids(batch, tables.events, epoch_id, stream=stream)
        batch.unpersist()
        # Read back rather than worked out again: after a stop these are the rows that were new the first time.
        new = clean_events(file_table.read(spark, tables.events, added.files))
        days = jobs.fold_partials(new, tables.partials, epoch_id, stream)
        if days:
            refresh_days(spark, tables, days)
        if received.rows:
            jobs.log_epoch(spark, tables.log, stream, epoch_id, received.rows, "stream_to_serving", time.monotonic() - began)

    writer = jobs.events_with_broker_time(records).writeStream.foreachBatch(serve).option("checkpointLocation", checkpoint)
    return with_trigger(writer, processing_time, available_now).start()


def refresh_days(spark: SparkSession, tables: ServingTables, days: list[date]) -> None:
    """Write some days of the gold table anew, and load what changed into the serving table.

    Groups that the serving table can't hold go to the table of rejected groups
    with the reason. A row whose figures stay the same keeps its load time.
    """
    file_table.replace(jobs.rollup_of_days(spark, tables.partials, days), tables.gold, "event_date", days)
    gold = file_table.read(spark, tables.gold).filter(F.col("event_date").isin(days))
    loadable, rejected = serving.conform_daily(gold, datetime.now(timezone.utc))
    if file_table.listing(spark, tables.serving).files:
        loadable = keep_load_times(file_table.read(spark, tables.serving).filter(F.col("event_date").isin(days)), loadable)
    file_table.replace(loadable, tables.serving, "event_date", days)
    file_table.replace(rejected, tables.rejected, "event_date", days)


def keep_load_times(stored: DataFrame, loaded: DataFrame) -> DataFrame:
    """``loaded`` rows with the earlier load time where key and figures are the same as in ``stored``."""
    before = stored.select(*DAILY_KEYS, *MEASURES, F.col("loaded_at").alias("_before"))
    same = [loaded[c].eqNullSafe(before[c]) for c in [*DAILY_KEYS, *MEASURES]]
    return loaded.join(before, same, "left").select(
        *[loaded[c] for c in [*DAILY_KEYS, *MEASURES]], F.coalesce("_before", loaded["loaded_at"]).alias("loaded_at"))
