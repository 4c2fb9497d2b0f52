"""Streams equal batches, restarts add nothing twice, and replayed epochs are idempotent."""

import datetime as dt
import json
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from lakeshore.operators import events as ev
from lakeshore.operators import metrics
from lakeshore.schemas import BROKER_RECORD_SCHEMA
from lakeshore.sources.broker import broker_stream
from lakeshore.streaming import jobs
from lakeshore.streaming.sinks import EPOCH_COLUMN, finish, land_progress, progress_rows, read_epoch_table, write_epoch

T0 = dt.datetime(2026, 1, 10, 12, 0)


def message(i, *, user="user_0001", region="us-east", amount=10.0, ts=None, raw=None):
    # Made-up broker records for the test, including malformed payloads.
    body = raw if raw is not None else json.dumps({
        "id": f"e{i}", "user_id": user, "category": "food", "region": region, "amount": amount,
        "event_type": "purchase", "timestamp": (ts or T0 + dt.timedelta(minutes=i)).isoformat()})
    return ("transactions", i % 3, 1000 + i, T0 + dt.timedelta(minutes=i, seconds=5), bytearray(body.encode()))


def land_records(spark, folder, name, records):
    """Write one Parquet file of records and move it into ``folder``, as a new file arriving."""
    staging = os.path.join(os.path.dirname(folder), f"staging-{name}")
    spark.createDataFrame(records, BROKER_RECORD_SCHEMA).coalesce(1).write.parquet(staging)
    part = next(f for f in os.listdir(staging) if f.endswith(".parquet"))
    os.makedirs(folder, exist_ok=True)
    os.rename(os.path.join(staging, part), os.path.join(folder, f"{name}.parquet"))


def records_in(spark, inbox):
    return broker_stream(spark, root=None, folder=inbox)


def batch_rows(spark, records):
    return ev.stream_rows(spark.createDataFrame(records, BROKER_RECORD_SCHEMA))


def test_ingest_equals_batch_and_restart_adds_nothing_twice(spark, scratch):
    first = [message(i) for i in range(10)] + [message(10, raw="ping"), message(11, raw='{"id": "x", "amount": "5"')]
    second = [message(i, amount=5000.0, ts=T0 - dt.timedelta(days=2)) for i in range(20, 25)] + [message(3)]
    inbox = os.path.join(scratch, "inbox")
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    land_records(spark, inbox, "part1", first)
    query = finish(jobs.ingest_stream(records_in(spark, inbox), table, ckpt, available_now=True))
    assert sum(r.input_rows for r in progress_rows(spark, query).collect()) == len(first)
    finish(jobs.ingest_stream(records_in(spark, inbox), table, ckpt, available_now=True))  # nothing new
    land_records(spark, inbox, "part2", second)
    finish(jobs.ingest_stream(records_in(spark, inbox), table, ckpt, available_now=True))
    got = jobs.read_stream_table(spark, table)
    want = batch_rows(spark, first + second)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    log = jobs.epoch_log(spark, table).collect()
    assert sum(r.rows_written for r in log) == len(first) + len(second)
    dates = {r.event_date for r in got.collect()}
    assert dt.date(2026, 1, 8) in dates  # late rows land in their own date


def test_landed_progress_counts_every_batch_once_across_restarts(spark, scratch):
    inbox, table, ckpt, log = (os.path.join(scratch, x) for x in ("inbox", "table", "ckpt", "log"))

    def run():
        query = finish(jobs.ingest_stream(broker_stream(spark, folder=inbox, max_files_per_trigger=1), table, ckpt, available_now=True))
        land_progress(spark, query, log)
        land_progress(spark, query, log)
        return sorted((r.batch_id, r.input_rows) for r in spark.read.parquet(log).collect())

    for i, name in enumerate(("p1", "p2")):
        land_records(spark, inbox, name, [message(j) for j in range(10 * i, 10 * i + 5 + i)])
    first = run()
    assert sorted(n for _, n in first) == [5, 6]
    assert run() == first
    land_records(spark, inbox, "p3", [message(j) for j in range(30, 37)])
    assert [n for _, n in run()][-1] == 7
    assert len({b for b, _ in run()}) == 3


def test_replayed_epoch_is_not_written_twice(spark, scratch):
    rows = batch_rows(spark, [message(i) for i in range(6)])
    table = os.path.join(scratch, "t")
    write_epoch(rows, 7, table, ["event_date"])
    write_epoch(rows, 7, table, ["event_date"])
    write_epoch(rows.limit(2), 8, table, ["event_date"])
    assert read_epoch_table(spark, table).count() == 8
    assert spark.read.parquet(table).select(EPOCH_COLUMN).distinct().count() == 2


def test_running_counts_and_rollup_match_batch(spark, scratch):
    records = [message(i, region=["us-east", "eu-central", None][i % 3], amount=[10.0, 4000.0][i % 2],
                       user=f"user_{i % 4:04d}") for i in range(30)]
    inbox = os.path.join(scratch, "inbox")
    land_records(spark, inbox, "p1", records[:15])
    land_records(spark, inbox, "p2", records[15:])
    base = batch_rows(spark, records)

    counts, ckpt = os.path.join(scratch, "counts"), os.path.join(scratch, "c1")
    finish(jobs.running_counts(broker_stream(spark, folder=inbox, max_files_per_trigger=1), "events_processed",
                               counts, ckpt, available_now=True))
    got = {(r.region, r.category): r.events for r in spark.read.parquet(counts).collect()}
    assert got == {(r.region, r.category): r.events for r in metrics.events_processed(base).collect()}

    rollup = os.path.join(scratch, "rollup")
    finish(jobs.daily_rollup_stream(broker_stream(spark, folder=inbox, max_files_per_trigger=1),
                                    os.path.join(scratch, "partials"), rollup, os.path.join(scratch, "c2"),
                                    available_now=True))
    from lakeshore.operators.transactions import daily_events

    want = daily_events(base.filter(F.col("event_date").isNotNull())).collect()
    got_rows = jobs.read_rollup(spark, rollup).collect()
    assert sorted(map(tuple, got_rows), key=str) == sorted(map(tuple, want), key=str)


def test_dedupe_stream_keeps_one_row_per_id(spark, scratch):
    records = [message(i) for i in range(8)]
    repeats = [("transactions", r[1], r[2] + 100, r[3] + dt.timedelta(seconds=2), r[4]) for r in records[:4]]
    inbox = os.path.join(scratch, "inbox")
    land_records(spark, inbox, "p1", records + repeats + [message(99, raw="junk")])
    out = os.path.join(scratch, "unique")
    finish(jobs.dedupe_stream(broker_stream(spark, folder=inbox), out, os.path.join(scratch, "c"),
                              available_now=True))
    ids = [r.id for r in jobs.read_stream_table(spark, out).collect()]
    assert sorted(ids) == sorted(f"e{i}" for i in range(8))


def test_dedupe_stream_keeps_rows_of_a_lagging_partition(spark, scratch):
    inbox, out, ckpt = (os.path.join(scratch, x) for x in ("inbox", "unique", "c"))

    def run():
        finish(jobs.dedupe_stream(broker_stream(spark, folder=inbox, max_files_per_trigger=1), out, ckpt, available_now=True))
        return sorted(r.id for r in jobs.read_stream_table(spark, out).collect())

    records = [message(i) for i in range(30)]
    late = [("transactions", r[1], r[2], r[3] - dt.timedelta(hours=1), r[4]) for r in records[10:]]
    land_records(spark, inbox, "p1", records[:10])
    land_records(spark, inbox, "p2", late[:10])
    land_records(spark, inbox, "p3", late[10:])
    assert run() == sorted(f"e{i}" for i in range(30))
    land_records(spark, inbox, "p4", records[:5])
    assert run() == sorted(f"e{i}" for i in range(30))


def test_active_users_stream_emits_closed_windows(spark, scratch):
    records = [message(i, user=f"user_{i % 3:04d}") for i in range(60)]
    inbox = os.path.join(scratch, "inbox")
    land_records(spark, inbox, "p1", records)
    out = os.path.join(scratch, "w")
    finish(jobs.active_users_stream(broker_stream(spark, folder=inbox), out, os.path.join(scratch, "c"),
                                    available_now=True))
    got = {r.window_start: r.active_users for r in spark.read.parquet(out).collect()}
    exact = {r.window_start: r.active_users for r in metrics.active_users(batch_rows(spark, records)).collect()}
    assert got and all(exact[k] == v for k, v in got.items())
    assert max(got) < max(exact)  # windows the watermark has not passed are held back


def test_restart_after_a_crash_mid_epoch_writes_no_duplicates(spark, scratch, monkeypatch):
    records = [message(i) for i in range(12)]
    inbox = os.path.join(scratch, "inbox")
    land_records(spark, inbox, "p1", records)
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")

    def crash(*args, **kwargs):
        raise RuntimeError("made-up failure after the epoch's rows were written")

    monkeypatch.setattr(jobs, "log_epoch", crash)
    query = jobs.ingest_stream(records_in(spark, inbox), table, ckpt, available_now=True)
    with pytest.raises(StreamingQueryException):
        query.awaitTermination()
    assert jobs.read_stream_table(spark, table).count() == len(records)  # written, epoch not committed

    monkeypatch.undo()
    finish(jobs.ingest_stream(records_in(spark, inbox), table, ckpt, available_now=True))
    got = jobs.read_stream_table(spark, table)
    assert got.count() == len(records)
    assert got.select("id").distinct().count() == len(records)


def test_running_counts_continue_across_a_restart(spark, scratch):
    records = [message(i, region=["us-east", None][i % 2], amount=[10.0, 5000.0][i % 3 == 0]) for i in range(20)]
    inbox = os.path.join(scratch, "inbox")
    counts, ckpt = os.path.join(scratch, "counts"), os.path.join(scratch, "ckpt")
    land_records(spark, inbox, "p1", records[:12])
    finish(jobs.running_counts(records_in(spark, inbox), "anomalies_by_region", counts, ckpt, available_now=True))
    land_records(spark, inbox, "p2", records[12:])
    finish(jobs.running_counts(records_in(spark, inbox), "anomalies_by_region", counts, ckpt, available_now=True))
    finish(jobs.running_counts(records_in(spark, inbox), "anomalies_by_region", counts, ckpt, available_now=True))
    got = {r.region: r.anomalies for r in spark.read.parquet(counts).collect()}
    want = {r.region: r.anomalies for r in metrics.anomalies_by_region(batch_rows(spark, records)).collect()}
    assert got == want and sum(got.values()) == 7


def test_record_stream_resumes_without_loss_or_repeats(spark, scratch):
    records = [message(i) for i in range(10)] + [message(50, raw="not json at all")]
    inbox = os.path.join(scratch, "inbox")
    out, ckpt = os.path.join(scratch, "records"), os.path.join(scratch, "ckpt")
    land_records(spark, inbox, "p1", records[:6])
    finish(jobs.record_stream_to_table(records_in(spark, inbox), out, ckpt, available_now=True))
    land_records(spark, inbox, "p2", records[6:])
    finish(jobs.record_stream_to_table(records_in(spark, inbox), out, ckpt, available_now=True))
    finish(jobs.record_stream_to_table(records_in(spark, inbox), out, ckpt, available_now=True))
    got = sorted((r.partition, r.offset, r.value_text) for r in spark.read.parquet(out).collect())
    assert got == sorted((p, o, bytes(v).decode()) for _, p, o, _, v in records)
