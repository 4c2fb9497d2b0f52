"""Serving loads and health metrics on hand-built rows, checked against brute force."""

import datetime as dt
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from lakeshore.operators import metrics, serving

LOG = ("run_id long, job string, epoch_id long, ts timestamp, latency_s double, rows_in long, rows_written long, "
       "failed_tasks long, status string")
T0 = dt.datetime(2026, 1, 5, 10, 0)


def test_daily_load_rounds_half_away_from_zero_and_rejects(spark):
    daily = spark.createDataFrame(
        [(dt.date(2026, 1, 1), "us-east", "food", 2, 0.125, 0.00005, 1, 0),
         (dt.date(2026, 1, 1), "us-east", "x" * 65, 1, 1.0, 1.0, 1, 0),
         (None, "us-east", "food", 1, 1.0, 1.0, 1, 0),
         (dt.date(2026, 1, 2), "us-west", "food", 1, -0.125, -2.00005, 1, 1)],
        "event_date date, region string, category string, total_events long, total_revenue double, "
        "avg_order double, unique_users long, anomaly_count long")
    at = dt.datetime(2026, 2, 1, 6, 0)
    loadable, rejected = serving.conform_daily(daily, at)
    got = {r.region: (r.total_revenue, r.avg_order, r.loaded_at) for r in loadable.collect()}
    assert got == {"us-east": (Decimal("0.13"), Decimal("0.0001"), at),
                   "us-west": (Decimal("-0.13"), Decimal("-2.0001"), at)}
    assert sorted(r.reason for r in rejected.collect()) == ["null_key", "over_length"]


def test_upsert_is_idempotent_and_updates_win_whole(spark):
    schema = "user_id string, total_orders long, lifetime_value decimal(18,2)"
    target = spark.createDataFrame([("a", 1, Decimal("1.00")), ("b", 2, Decimal("2.00"))], schema)
    updates = spark.createDataFrame([("b", 5, Decimal("9.00")), ("c", 1, Decimal("3.00"))], schema)
    once = serving.upsert_by_key(target, updates, ["user_id"])
    twice = serving.upsert_by_key(once, updates, ["user_id"])
    rows = sorted(map(tuple, once.collect()))
    assert rows == [("a", 1, Decimal("1.00")), ("b", 5, Decimal("9.00")), ("c", 1, Decimal("3.00"))]
    assert sorted(map(tuple, twice.collect())) == rows


def test_profile_history_keeps_replaced_versions(spark):
    days = [dt.datetime(2026, 1, d) for d in range(1, 6)]
    values = "total_orders long, lifetime_value decimal(18,2), avg_order decimal(18,4), last_seen timestamp, is_churned boolean"

    def profiles(*rows):
        return spark.createDataFrame([(u, n, Decimal(n), Decimal(1), seen, False, days[0]) for u, n, seen in rows],
                                     f"user_id string, {values}, updated_at timestamp")

    history = serving.first_versions(profiles(("same", 1, None), ("grows", 1, days[0]), ("absent", 1, None)))
    load = profiles(("same", 1, None), ("grows", 2, days[1]), ("new", 1, None))
    once = serving.add_versions(history, load, days[2])
    twice = serving.add_versions(once, load, days[3])
    last = serving.add_versions(twice, profiles(("grows", 3, days[3])), days[4])

    def spans(df):
        return sorted((r.user_id, r.version, r.total_orders, r.valid_from, r.valid_to, r.is_current) for r in df.collect())

    kept = [("absent", 1, 1, days[0], None, True), ("new", 1, 1, days[2], None, True), ("same", 1, 1, days[0], None, True)]
    assert spans(once) == spans(twice) == sorted(
        kept + [("grows", 1, 1, days[0], days[2], False), ("grows", 2, 2, days[2], None, True)], key=lambda r: r[:2])
    assert spans(last) == sorted(
        kept + [("grows", 1, 1, days[0], days[2], False), ("grows", 2, 2, days[2], days[4], False),
                ("grows", 3, 3, days[4], None, True)], key=lambda r: r[:2])


def test_constraint_violations(spark):
    df = spark.createDataFrame([("u1", 1.0), ("u1", 2.0), (None, 3.0), ("x" * 70, 4.0), ("u2", 1e17)],
                               "user_id string, lifetime_value double")
    r = serving.constraint_violations(df, "user_profiles", ["user_id"], ["user_id"], ["lifetime_value"]).first()
    assert (r.rows_count, r.null_key_rows, r.duplicate_key_rows, r.over_length_rows, r.overflow_rows) == (5, 1, 2, 1, 1)


def made_up_log():
    rows = []
    run = 0
    for job in ("txn-stream-00", "market-refresh-00"):
        for epoch in range(6):
            for attempt in range(1 + (epoch == 2)):
                run += 1
                latency = None if (epoch == 4 and job == "txn-stream-00") else 0.05 * (epoch + 1) * (attempt + 1) * 7
                rows.append((run, job, epoch, T0 + dt.timedelta(minutes=3 * epoch, seconds=attempt), latency,
                             100 + epoch, 0 if epoch == 5 else 90 + attempt, int(epoch == 1) + attempt, "SUCCEEDED"))
    rows.append(rows[0])  # a record shipped twice
    return rows


def test_run_log_metrics_match_brute_force(spark):
    rows = made_up_log()
    log = spark.createDataFrame(rows, LOG)
    pdf = pd.DataFrame(rows, columns=[c.split()[0] for c in LOG.split(", ")]).drop_duplicates("run_id")

    per_epoch = {(r.job, r.epoch_id): (r.runs, r.rows_in, r.rows_written) for r in metrics.rows_per_epoch(log).collect()}
    want = pdf.groupby(["job", "epoch_id"]).agg(runs=("run_id", "count"), rows_in=("rows_in", "max"),
                                                rows_written=("rows_written", "sum"))
    assert per_epoch == {k: tuple(int(x) for x in v) for k, v in want.iterrows()}

    dups = {(r.job, r.epoch_id): (r.writes, r.duplicate_rows) for r in metrics.duplicate_epochs(log).collect()}
    assert dups == {("txn-stream-00", 2): (2, 90), ("market-refresh-00", 2): (2, 90)}

    hist = {(r.job, r.le): r.cumulative_count for r in metrics.latency_histogram(log).collect()}
    timed = pdf[pdf.latency_s.notna()]
    for (job, le), count in hist.items():
        bound = float("inf") if le == "+Inf" else float(le)
        assert count == int((timed[timed.job == job].latency_s <= bound).sum())
    assert len(hist) == 14

    alarms = {(r.job, r.period_start): r.failed_tasks for r in metrics.failure_alarm(log).collect()}
    pdf["period"] = pdf.ts.dt.floor("300s")
    want_alarms = pdf.groupby(["job", "period"]).failed_tasks.sum()
    assert alarms == {k: int(v) for k, v in want_alarms.items() if v >= 1}


def test_consumer_lag_uses_latest_committed_sample(spark):
    rows = [("t", 0, "g", T0, 100, 90), ("t", 0, "g", T0 + dt.timedelta(minutes=1), 120, 100),
            ("t", 0, "g", T0 + dt.timedelta(minutes=2), 130, None),
            ("t", 1, "g", T0, 50, 60), ("t", 1, "g", T0, 50, 60), ("t", 2, "g", T0, 10, None)]
    df = spark.createDataFrame(rows, "topic string, partition int, group_id string, ts timestamp, end_offset long, "
                                     "committed_offset long")
    r = metrics.consumer_lag(df).first()
    assert (r.lag, r.partitions, r.as_of) == (20, 2, T0 + dt.timedelta(minutes=1))


def test_sliding_active_users_match_brute_force(spark):
    rows = [(f"user_{i % 7}", T0 + dt.timedelta(seconds=97 * i)) for i in range(60)] + [(None, T0), ("u", None)]
    df = spark.createDataFrame(rows, "user_id string, timestamp timestamp")
    got = {r.window_start: r.active_users for r in metrics.active_users(df, "10 minutes", "5 minutes").collect()}
    want = {}
    for user, ts in rows:
        if user is None or ts is None:
            continue
        start = ts.replace(minute=ts.minute - ts.minute % 5, second=0, microsecond=0)
        for s in (start, start - dt.timedelta(minutes=5)):
            want.setdefault(s, set()).add(user)
    assert got == {k: len(v) for k, v in want.items()}


def test_latest_active_users_counts_only_the_last_window(spark):
    rows = [("u1", T0), ("u2", T0 + dt.timedelta(minutes=7)), ("u3", T0 + dt.timedelta(minutes=9, seconds=59)),
            ("u2", T0 + dt.timedelta(minutes=8)), (None, T0 + dt.timedelta(hours=1)), ("u9", None)]
    df = spark.createDataFrame(rows, "user_id string, timestamp timestamp")
    r = metrics.latest_active_users(df).collect()
    assert [(x.window_start, x.active_users) for x in r] == [(T0 + dt.timedelta(minutes=5), 2)]
    exact = metrics.active_users(df).orderBy(F.desc("window_start")).first()
    assert (exact.window_start, exact.active_users) == (r[0].window_start, r[0].active_users)
    empty = spark.createDataFrame([], "user_id string, timestamp timestamp")
    assert metrics.latest_active_users(empty).count() == 0


def test_late_arrivals_by_event_and_arrival_date(spark):
    from lakeshore.operators.events import late_arrivals

    rows = [(dt.date(2026, 1, 3), dt.datetime(2026, 1, 3, 23, 0), dt.datetime(2026, 1, 4, 1, 0)),
            (dt.date(2026, 1, 3), dt.datetime(2026, 1, 3, 22, 0), dt.datetime(2026, 1, 4, 0, 30)),
            (dt.date(2026, 1, 3), dt.datetime(2026, 1, 3, 10, 0), dt.datetime(2026, 1, 3, 23, 59)),
            (None, None, dt.datetime(2026, 1, 9))]
    df = spark.createDataFrame(rows, "event_date date, timestamp timestamp, broker_ts timestamp")
    got = [tuple(r) for r in late_arrivals(df).collect()]
    assert got == [(dt.date(2026, 1, 3), dt.date(2026, 1, 4), 2, 9000.0)]


def test_event_messages_keep_nulls_as_json_null(spark):
    import json

    from lakeshore.operators.events import to_event_messages

    silver = spark.createDataFrame([("e1", None, "food", "us-east", 12.5, "purchase", dt.datetime(2026, 1, 1, 0, 0, 1)),
                                    ("e2", "u", None, None, 3.0, None, None)],
                                   "id string, user_id string, category string, region string, amount double, "
                                   "event_type string, timestamp timestamp")
    values = {r.id: json.loads(r.value) for r in to_event_messages(silver).collect()}
    assert values["e1"] == {"id": "e1", "user_id": None, "category": "food", "region": "us-east", "amount": 12.5,
                            "event_type": "purchase", "timestamp": "2026-01-01T00:00:01.000000"}
    assert values["e2"]["timestamp"] is None and set(values["e2"]) == set(values["e1"])


def test_conform_serving_fills_absent_columns(spark):
    at = dt.datetime(2026, 2, 1, 6, 0)
    partial = spark.createDataFrame([("u1", 2.675)], "user_id string, lifetime_value double")
    row = serving.conform_serving(partial, serving.PROFILE_SERVING_SCHEMA, serving.PROFILE_SERVING_DEFAULTS,
                                  at).first()
    assert tuple(row) == ("u1", 0, Decimal("2.68"), Decimal("0.0000"), None, False, at)


def test_money_that_does_not_fit_is_rejected(spark):
    at = dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc)
    rows = [(dt.date(2026, 1, 1), "us-east", c, 1, v, v, 1, 0) for c, v in (("food", 5.0), ("travel", 1e17))]
    daily = spark.createDataFrame(rows, "event_date date, region string, category string, total_events long, total_revenue double, "
                                        "avg_order double, unique_users long, anomaly_count long")
    loadable, rejected = serving.conform_daily(daily, at)
    assert [r.category for r in loadable.collect()] == ["food"]
    assert [(r.category, r.reason) for r in rejected.collect()] == [("travel", "money_overflow")]


def test_jdbc_targets_get_their_table_and_properties():
    from lakeshore.plans.serving import ServingTarget, write_serving_table

    class Writer:  # stands in for a DataFrameWriter, so that no database is needed
        calls = []

        def mode(self, _):
            return self

        def option(self, *_):
            return self

        def jdbc(self, url, table, properties):
            self.calls.append((url, table, properties))

    frame = type("Frame", (), {"write": Writer()})()
    write_serving_table(frame, ServingTarget("jdbc:postgresql://db/gold", "daily_events", {"user": "etl"}), ["event_date"])
    assert Writer.calls == [("jdbc:postgresql://db/gold", "daily_events", {"user": "etl"})]
