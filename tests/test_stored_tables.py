"""Streaming jobs over tables that are stored as folders of several files."""

import os

import pytest
from pyspark.sql import functions as F

from lakeshore.plans import streams
from lakeshore.schemas import BROKER_RECORD_SCHEMA, MARKET_FEED_SCHEMA
from lakeshore.sources.tables import read_table_stream
from lakeshore.streaming.sinks import finish
from tests.test_streaming import T0, message

# Made-up messages: six events on one day, the first of them sent twice, and a large amount on the next day.
MESSAGES = [*[message(i, user=f"user_{i % 3}", amount=10.0 + i) for i in range(6)], message(0, user="user_0"), message(1440, amount=5000.0)]
# Made-up market rows: two snapshots of three assets.
ASSETS = [(s, T0, f"coin-{i}", f"c{i}", f"Coin {i}", 1.0 + i, 1e9, 1e7, float(i), 0.0, 2.0, 0.5) for s in (1, 2) for i in range(3)]


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("stored"))
    spark.createDataFrame(MESSAGES, BROKER_RECORD_SCHEMA).repartition(3).write.parquet(f"{root}/txn_messages.parquet")
    spark.createDataFrame(ASSETS, MARKET_FEED_SCHEMA).repartition(2).write.parquet(f"{root}/market_feed.parquet")
    return root


@pytest.mark.parametrize(("run", "figure", "expected"), [
    (streams.run_active_users_stream, "sum(active_users)", 4),
    (streams.run_events_processed, "sum(events)", 8),
    (streams.run_anomalies_by_region, "sum(anomalies)", 1),
    (streams.run_market_refresh_stream, "count(*)", 6),
    (streams.run_mirror_table, "count(*)", 8),
    (streams.run_read_event_stream, "count(*)", 8),
    (streams.run_stream_amount_outliers, "count(*)", 1),
    (streams.run_stream_daily_rollup, "sum(total_events)", 8),
    (streams.run_stream_dedupe_by_id, "count(*)", 7),
    (streams.run_stream_epoch_log, "sum(rows_written)", 8),
    (streams.run_stream_ingest, "count(*)", 8),
    (streams.run_stream_to_serving, "sum(total_events)", 7),
])
def test_job_takes_every_file(spark, stored, run, figure, expected):
    assert run(spark, stored).agg(F.expr(figure)).first()[0] == expected


def test_a_table_in_one_file_is_streamed_too(spark, stored, scratch):
    spark.read.parquet(f"{stored}/txn_messages.parquet").coalesce(1).write.parquet(f"{scratch}/staging")
    part = next(f for f in os.listdir(f"{scratch}/staging") if f.endswith(".parquet"))
    os.makedirs(f"{scratch}/root")
    os.rename(f"{scratch}/staging/{part}", f"{scratch}/root/txn_messages.parquet")
    rows = read_table_stream(spark, f"{scratch}/root", "txn_messages")
    finish(rows.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/checkpoint")
           .trigger(availableNow=True).start(f"{scratch}/out"))
    assert spark.read.parquet(f"{scratch}/out").count() == len(MESSAGES)
