"""Bronze to silver rules, each quirk and threshold boundary with hand-built rows."""

import datetime as dt

import pandas as pd

from lakeshore.operators import cleaning, transactions

LANDED = "id string, user_id string, category string, region string, amount string, event_type string, " \
         "timestamp string, source_file string, line_no long"


def landed(spark, rows):
    return spark.createDataFrame(rows, LANDED)


def row(id_, amount="10.00", user="user_0001", ts="2026-01-05T10:00:00", f="f1.csv", line=2, etype="purchase",
        region="us-east", category="food"):
    return (id_, user, category, region, amount, etype, ts, f, line)


def test_first_landed_copy_wins_even_when_invalid(spark):
    df = landed(spark, [row("a", "-1", f="dt=2026-01-01/a.csv"), row("a", "20", f="dt=2026-01-02/b.csv"),
                        row("b", "5")])
    silver = cleaning.clean_transactions(df).collect()
    assert [r.id for r in silver] == ["b"]


def test_null_ids_form_one_group(spark):
    df = landed(spark, [row(None, line=5), row(None, line=3), row("x", line=4)])
    kept = {(r.id, r.line_no) for r in cleaning.dedupe_first_landed(df).collect()}
    assert kept == {(None, 3), ("x", 4)}


def test_ids_compare_as_exact_text(spark):
    df = landed(spark, [row("a", line=2), row("A", line=3), row("a ", line=4)])
    assert cleaning.dedupe_first_landed(df).count() == 3


def test_missing_fields_and_bad_amounts_are_dropped(spark):
    df = landed(spark, [row("a", user=None), row("b", ts=None), row("c", "abc"), row("d", "NaN"), row("e", "0"),
                        row("f", None), row("g", "12.5"), row("h", "", user="")])
    assert [r.id for r in cleaning.clean_transactions(df).collect()] == ["g"]


def test_bad_timestamp_keeps_the_row(spark):
    df = landed(spark, [row("a", ts="not-a-time"), row("b", ts="11/01/2026 00:05")])
    rows = cleaning.clean_transactions(df).orderBy("id").collect()
    assert [(r.id, r.timestamp, r.event_date) for r in rows] == [("a", None, None), ("b", None, None)]


def test_sigma_flags_both_sides(spark):
    amounts = ["100"] * 30 + ["100000", "-"]
    df = landed(spark, [row(str(i), a, line=i + 2) for i, a in enumerate(amounts)])
    flags = {r.amount: r.is_anomaly for r in cleaning.clean_transactions(df).collect()}
    assert flags[100000.0] is True and flags[100.0] is False

    rows = cleaning.validated_transactions(landed(spark, [row(str(i), "100", line=i) for i in range(20)]
                                                  + [row("low", "0.01", line=99)]))
    low = spark.createDataFrame([("x", 0.0001)], "id string, amount double")
    many = rows.select("id", "amount").unionByName(low)
    pdf = many.toPandas()
    m, s = pdf.amount.mean(), pdf.amount.std()
    got = {r.id: r.is_anomaly for r in cleaning.flag_sigma(many, "amount", 3.0).collect()}
    assert got == {i: bool(abs(a - m) > 3 * s) for i, a in zip(pdf.id, pdf.amount)}


def test_sigma_degenerate_inputs(spark):
    schema = "id string, amount double"
    one = spark.createDataFrame([("a", 5.0)], schema)
    same = spark.createDataFrame([(str(i), 0.1) for i in range(5)], schema)
    empty = spark.createDataFrame([], schema)
    for df in (one, same, empty):
        assert all(not r.is_anomaly for r in cleaning.flag_sigma(df).collect())


def test_large_amount_boundary(spark):
    df = spark.createDataFrame([("a", 3000.0), ("b", 3000.01)], "id string, amount double")
    from pyspark.sql import functions as F
    got = {r.id: r.big for r in df.select("id", (F.col("amount") > 3000).alias("big")).collect()}
    assert got == {"a": False, "b": True}


def test_churn_floors_elapsed_days(spark):
    profiles = spark.createDataFrame(
        [("u1", dt.datetime(2026, 1, 11, 0, 5)), ("u2", dt.datetime(2026, 1, 11, 0, 0)),
         ("u3", None), ("u4", dt.datetime(2026, 2, 3, 12, 0))], "user_id string, last_seen timestamp")
    got = {r.user_id: (r.days_since_last, r.is_churned) for r in transactions.flag_churn(profiles).collect()}
    assert got == {"u1": (20, False), "u2": (21, True), "u3": (None, False), "u4": (-3, False)}


def test_reject_reasons_account_for_every_landed_row(spark):
    rows = [row("a", "-1", line=2), row("a", "20", line=3), row(None, line=4), row(None, line=5),
            row("b", "n/a", line=6), row("c", "0", line=7), row("d", "3", line=8), row("e", user=None, line=9)]
    df = landed(spark, rows)
    reasons = {(r.line_no): r.reason for r in cleaning.reject_reasons(df).collect()}
    assert reasons == {3: "duplicate_id", 5: "duplicate_id", 4: "missing_field", 6: "bad_amount",
                       2: "non_positive_amount", 7: "non_positive_amount", 9: "missing_field"}
    assert cleaning.clean_transactions(df).count() + len(reasons) == len(rows)


def test_daily_groups_keep_null_keys_and_exact_text(spark):
    silver = spark.createDataFrame(
        [("1", "u1", "food", None, 10.0, "purchase", None, dt.date(2026, 1, 1), False),
         ("2", "u1", "Food", "us-east", 20.0, "PURCHASE", None, dt.date(2026, 1, 1), True),
         ("3", "u2", "food", "us-east", 30.0, "purchase", None, dt.date(2026, 1, 1), False),
         ("4", "u2", "food", "us-east", 40.0, "refund", None, dt.date(2026, 1, 1), False)],
        "id string, user_id string, category string, region string, amount double, event_type string, "
        "timestamp timestamp, event_date date, is_anomaly boolean")
    daily = {(r.region, r.category): (r.total_events, r.total_revenue, r.unique_users, r.anomaly_count)
             for r in transactions.daily_events(silver).collect()}
    assert daily == {(None, "food"): (1, 10.0, 1, 0), ("us-east", "Food"): (1, 20.0, 1, 1),
                     ("us-east", "food"): (2, 70.0, 1, 0)}
    purchases = transactions.daily_purchases(silver).collect()
    assert [(r.region, r.category, r.total_events) for r in purchases] == [("us-east", "food", 1)]


def test_top_spenders_ties_by_user(spark):
    profiles = spark.createDataFrame([("b", 1, 50.0), ("a", 2, 50.0), ("c", 3, 10.0), ("d", 4, 60.0)],
                                     "user_id string, total_orders long, lifetime_value double")
    got = [(r.rank, r.user_id) for r in transactions.top_spenders(profiles, 3).orderBy("rank").collect()]
    assert got == [(1, "d"), (2, "a"), (3, "b")]


def test_layer_counts_reconcile(spark):
    df = landed(spark, [row(str(i), str(10 + i), line=i + 2) for i in range(10)] + [row("0", "5", line=99)])
    silver = cleaning.clean_transactions(df)
    counts = {r.layer: (r.rows_count, r.anomalies) for r in transactions.layer_counts(
        df, silver, transactions.daily_purchases(silver), transactions.user_profiles(silver)).collect()}
    assert counts["bronze"] == (11, None)
    assert counts["silver"] == (10, 0)
    assert counts["gold_users"] == (1, None)


def test_cleaning_is_idempotent(spark):
    df = landed(spark, [row(str(i), str(10 + i), line=i + 2) for i in range(20)])
    once = cleaning.clean_transactions(df).toPandas()
    again_input = once.assign(amount=once.amount.astype(str), timestamp=once.timestamp.astype(str),
                              source_file="f.csv", line_no=range(len(once)))
    again_input = again_input[["id", "user_id", "category", "region", "amount", "event_type", "timestamp",
                               "source_file", "line_no"]]
    twice = cleaning.clean_transactions(spark.createDataFrame(again_input, LANDED)).toPandas()
    pd.testing.assert_frame_equal(once.sort_values("id").reset_index(drop=True)[["id", "amount", "is_anomaly"]],
                                  twice.sort_values("id").reset_index(drop=True)[["id", "amount", "is_anomaly"]])


def test_routing_sends_every_landed_row_to_exactly_one_outcome(spark):
    rows = [row("a", "-1", line=2), row("a", "20", line=3), row(None, line=4), row(None, line=5),
            row("b", "n/a", line=6), row("c", "0", line=7), row("d", "3", line=8), row("e", user=None, line=9),
            row("f", "12.5", ts="not-a-time", line=10)]
    df = landed(spark, rows)
    routed = cleaning.route_landed_rows(df)
    silver = routed.filter("outcome = 'silver'").select(*cleaning.SILVER_COLUMNS)
    rejects = routed.filter("outcome = 'quarantine'").select("source_file", "line_no", "id", "amount_text", "reason")
    assert sorted(map(tuple, silver.collect()), key=str) == sorted(map(tuple, cleaning.clean_transactions(df).collect()),
                                                                   key=str)
    assert sorted(map(tuple, rejects.collect()), key=str) == sorted(map(tuple, cleaning.reject_reasons(df).collect()),
                                                                    key=str)
    assert routed.count() == len(rows)
