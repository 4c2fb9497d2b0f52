"""Every job with a reference SQL statement returns exactly the rows the SQL states, on the shared tables."""

import os

import pytest
from pyspark.sql import functions as F

from lakeshore.plans import market as mk
from lakeshore.plans import market_sql as msql
from lakeshore.plans import medallion as md
from lakeshore.plans import operations as ops
from lakeshore.plans import operations_sql as osql
from lakeshore.plans import serving as sv
from lakeshore.plans import streams as st
from lakeshore.plans import transactions as tx
from lakeshore.plans import transactions_sql as tsql
from tests.helpers import assert_same_rows, duck

CASES = [
    (tx.run_clean_transactions, tsql.SILVER_TRANSACTIONS_SQL),
    (tx.run_quarantine, tsql.REJECTED_LANDED_ROWS_SQL),
    (tx.run_flag_large_amounts, tsql.LARGE_AMOUNT_FLAGS_SQL),
    (tx.run_flag_amount_outliers, tsql.AMOUNT_OUTLIER_FLAGS_SQL),
    (tx.run_flag_churned_users, tsql.CHURNED_USERS_SQL),
    (tx.run_dedupe, tsql.FIRST_LANDED_COPY_SQL),
    (tx.run_drop_incomplete, tsql.COMPLETE_LANDED_ROWS_SQL),
    (tx.run_coerce_amounts, tsql.LANDED_AMOUNTS_SQL),
    (tx.run_keep_positive, tsql.POSITIVE_AMOUNT_ROWS_SQL),
    (tx.run_derive_event_dates, tsql.LANDED_EVENT_DATES_SQL),
    (tx.run_filter_purchases, tsql.PURCHASE_ROWS_SQL),
    (tx.run_daily_events, tsql.DAILY_EVENTS_SQL),
    (tx.run_daily_purchases, tsql.DAILY_PURCHASES_SQL),
    (tx.run_user_profiles, tsql.USER_PROFILES_SQL),
    (tx.run_revenue_by_region, tsql.REVENUE_BY_REGION_SQL),
    (tx.run_revenue_summary, tsql.REVENUE_SUMMARY_SQL),
    (tx.run_revenue_summary_weighted, tsql.REVENUE_SUMMARY_WEIGHTED_SQL),
    (tx.run_churn_summary, tsql.CHURN_SUMMARY_SQL),
    (tx.run_layer_counts, tsql.LAYER_COUNTS_SQL),
    (tx.run_top_spenders, tsql.TOP_SPENDERS_SQL),
    (tx.run_cohort_retention, tsql.COHORT_RETENTION_SQL),
    (tx.run_amount_corrections, tsql.AMOUNT_CORRECTIONS_SQL),
    (md.run_medallion, tsql.DAILY_PURCHASES_SQL),
    (md.run_refresh_touched_days, tsql.TOUCHED_DAYS_SQL),
    (sv.run_serving_constraint_violations, tsql.CONSTRAINT_VIOLATIONS_SQL),
    (mk.run_assign_cap_tiers, msql.CAP_TIERS_SQL),
    (mk.run_label_price_direction, msql.PRICE_DIRECTION_SQL),
    (mk.run_score_price_moves, msql.PRICE_MOVE_SCORES_SQL),
    (mk.run_flag_volume_spikes, msql.VOLUME_SPIKES_SQL),
    (mk.run_market_silver, msql.MARKET_SILVER_SQL),
    (mk.run_market_snapshot_top100, msql.SNAPSHOT_TOP100_SQL),
    (mk.run_normalize_market_feed, msql.NORMALIZED_FEED_SQL),
    (mk.run_silver_quality, msql.SILVER_QUALITY_SQL),
    (mk.run_tier_summary, msql.TIER_SUMMARY_SQL),
    (mk.run_market_totals, msql.MARKET_TOTALS_SQL),
    (mk.run_volatility_warning, msql.VOLATILITY_WARNING_SQL),
    (mk.run_top_gainers, msql.TOP_GAINERS_SQL),
    (mk.run_top_losers, msql.TOP_LOSERS_SQL),
    (mk.run_momentum_picks, msql.MOMENTUM_PICKS_SQL),
    (mk.run_pick_returns, msql.PICK_RETURNS_SQL),
    (mk.run_price_history, msql.PRICE_HISTORY_SQL),
    (mk.run_trade_alerts, msql.TRADE_ALERTS_SQL),
    (mk.run_caution_list, msql.CAUTION_LIST_SQL),
    (mk.run_snapshot_preview, msql.SNAPSHOT_PREVIEW_SQL),
    (st.run_market_refresh_stream, msql.MARKET_SILVER_SQL),
    (st.run_parse_event_messages, osql.PARSED_MESSAGES_SQL),
    (st.run_stream_ingest, osql.STREAM_TABLE_SQL),
    (st.run_events_processed, osql.EVENTS_PROCESSED_SQL),
    (st.run_anomalies_by_region, osql.ANOMALIES_BY_REGION_SQL),
    (st.run_stream_daily_rollup, osql.DAILY_STREAM_ROLLUP_SQL),
    (st.run_stream_dedupe_by_id, osql.STREAM_UNIQUE_IDS_SQL),
    (st.run_late_arrivals, osql.LATE_ARRIVALS_SQL),
    (st.run_mirror_table, osql.STREAM_TABLE_SQL),
    (ops.run_rows_per_epoch, osql.ROWS_PER_EPOCH_SQL),
    (ops.run_duplicate_epochs, osql.DUPLICATE_EPOCHS_SQL),
    (ops.run_latency_histogram, osql.LATENCY_HISTOGRAM_SQL),
    (ops.run_consumer_lag, osql.CONSUMER_LAG_SQL),
    (ops.run_failure_alarm, osql.FAILURE_ALARM_SQL),
    (ops.run_failure_incidents, osql.FAILURE_INCIDENTS_SQL),
    (ops.run_active_users, osql.ACTIVE_USERS_SQL),
]


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("job, sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_reference_sql(spark, folder, con, job, sql):
    assert_same_rows(job(spark, folder).toPandas(), con.sql(sql).df())


def test_serving_loads_match_reference_rows(spark, folder, con):
    # Rounding a mean to 4 places can differ by one unit when the sum of doubles is taken in another order.
    daily = sv.run_serving_load_daily(spark, folder)
    assert daily.select("loaded_at").distinct().count() == 1
    assert_same_rows(daily.drop("loaded_at").toPandas(), con.sql(tsql.SERVING_DAILY_ROWS_SQL).df(), 1.01e-4)
    profiles = sv.run_serving_load_profiles(spark, folder)
    assert profiles.select("updated_at").distinct().count() == 1
    assert_same_rows(profiles.drop("updated_at").toPandas(), con.sql(tsql.SERVING_PROFILE_ROWS_SQL).df(), 1.01e-4)
    merged = sv.run_upsert_user_profiles(spark, folder)
    assert merged.count() == merged.select("user_id").distinct().count()
    assert_same_rows(merged.drop("updated_at").toPandas(), con.sql(tsql.UPSERTED_PROFILES_SQL).df(), 1.01e-4)


def test_market_mood_bands_match_reference(spark, folder, con):
    got = mk.run_market_mood(spark, folder)
    assert got.filter(F.col("mood_detail").isNull()).count() == 0
    assert_same_rows(got.drop("mood_detail").toPandas(), con.sql(msql.MARKET_MOOD_BANDS_SQL).df())


def test_bronze_profile_counts_match_reference(spark, folder, con):
    got = mk.run_bronze_profile(spark, folder)
    assert got.filter(F.col("size_kb") <= 0).count() == 0
    assert_same_rows(got.drop("size_kb").toPandas(), con.sql(msql.BRONZE_COUNTS_SQL).df())


def within(estimate, exact):
    return abs(estimate - exact) <= max(1, 0.05 * exact)


def test_approximate_distinct_counts_stay_within_bounds(spark, folder, con):
    exact = {(r.event_date, r.region, r.category): (r.total_events, r.unique_users)
             for r in tx.run_daily_events(spark, folder).collect()}
    approx = tx.run_approx_daily_unique_users(spark, folder).collect()
    assert len(approx) == len(exact)
    for r in approx:
        events, users = exact[(r.event_date, r.region, r.category)]
        assert r.total_events == events and within(r.unique_users_approx, users)
    exact_users = {r.window_start: r.active_users for r in ops.run_active_users(spark, folder).collect()}
    approx_users = ops.run_approx_active_users(spark, folder).collect()
    assert len(approx_users) == len(exact_users)
    assert all(within(r.active_users_approx, exact_users[r.window_start]) for r in approx_users)


def test_active_users_stream_agrees_with_exact_windows(spark, folder):
    exact = {r.window_start: r.active_users for r in ops.run_active_users(spark, folder).collect()}
    streamed = st.run_active_users_stream(spark, folder).collect()
    assert len(streamed) > 0.9 * len(exact)
    # Late rows behind the watermark are dropped, so a window can only lose users.
    assert all(r.active_users <= exact[r.window_start] for r in streamed)


def test_published_messages_round_trip(spark, folder):
    messages = st.run_publish_events(spark, folder)
    silver = tx.run_clean_transactions(spark, folder)
    from lakeshore.schemas import MESSAGE_SCHEMA

    parsed = messages.select(F.from_json("value", MESSAGE_SCHEMA).alias("m")).select("m.*")
    parsed = parsed.withColumn("timestamp", F.to_timestamp("timestamp"))
    cols = ["id", "user_id", "category", "region", "amount", "event_type", "timestamp"]
    assert parsed.exceptAll(silver.select(*cols)).count() == 0
    assert silver.select(*cols).exceptAll(parsed).count() == 0
    assert messages.filter(F.col("topic") != "transactions").count() == 0


def test_read_event_stream_keeps_every_record(spark, folder, con):
    got = st.run_read_event_stream(spark, folder)
    assert got.count() == con.sql("SELECT count(*) FROM txn_messages").fetchall()[0][0]
    assert got.select("partition", "offset").distinct().count() == got.count()


def test_health_snapshot_covers_every_metric(spark, folder, con):
    snapshot = ops.run_health_snapshot(spark, folder)
    events = {(r.labels["region"] or None, r.labels["category"] or None): int(r.value) for r in
              snapshot.filter(F.col("metric") == "pipeline_events_processed_total").collect()}
    want = {(r[0], r[1]): r[2] for r in con.sql(osql.EVENTS_PROCESSED_SQL).fetchall()}
    assert events == want
    anomalies = {r.labels["region"] or None: int(r.value) for r in
                 snapshot.filter(F.col("metric") == "pipeline_anomalies_total").collect()}
    assert anomalies == {r[0]: r[1] for r in con.sql(osql.ANOMALIES_BY_REGION_SQL).fetchall()}
    metrics = {r.metric for r in snapshot.select("metric").distinct().collect()}
    assert metrics == {"pipeline_events_processed_total", "pipeline_anomalies_total",
                       "pipeline_processing_latency_seconds_bucket", "pipeline_processing_latency_seconds_sum",
                       "pipeline_processing_latency_seconds_count", "pipeline_consumer_lag_messages",
                       "pipeline_active_users_total"}


def test_market_report_has_every_snapshot(spark, folder, con):
    report = mk.run_market_report(spark, folder)
    snapshots = con.sql("SELECT count(DISTINCT snapshot_id) FROM market_feed").fetchall()[0][0]
    assert report.count() == snapshots


ODD_CASES = [(job, sql) for job, sql in CASES if job in (
    tx.run_clean_transactions, tx.run_quarantine, tx.run_dedupe, tx.run_coerce_amounts, tx.run_derive_event_dates,
    tx.run_daily_events, tx.run_user_profiles, tx.run_cohort_retention, tx.run_amount_corrections, mk.run_market_silver,
    mk.run_pick_returns, mk.run_price_history, mk.run_market_snapshot_top100,
    mk.run_silver_quality, st.run_parse_event_messages, st.run_stream_ingest, ops.run_rows_per_epoch,
    ops.run_consumer_lag, ops.run_latency_histogram)]


@pytest.mark.parametrize("job, sql", ODD_CASES, ids=[job.__name__ for job, _ in ODD_CASES])
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, job, sql):
    # The odd copy of the tables carries extra nulls, repeated rows and repeated keys.
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables beside the scale folders")
    assert_same_rows(job(spark, odd).toPandas(), duck(odd).sql(sql).df())


def test_stream_epoch_log_accounts_for_every_message(spark, folder, con):
    log = st.run_stream_epoch_log(spark, folder).collect()
    assert sum(r.rows_written for r in log) == con.sql("SELECT count(*) FROM txn_messages").fetchall()[0][0]
    assert len({r.epoch_id for r in log}) == len(log)


def test_market_report_agrees_with_the_standalone_queries(spark, folder):
    report = {r.snapshot_id: r for r in mk.run_market_report(spark, folder).collect()}
    gainers, quality, picks = {}, {}, {}
    for r in mk.run_top_gainers(spark, folder).orderBy("snapshot_id", "rank").collect():
        gainers.setdefault(r.snapshot_id, []).append((r.symbol, r.price_change_24h))
    for r in mk.run_silver_quality(spark, folder).collect():
        quality[r.snapshot_id] = (r.rows_in, r.rows_out, r.price_anomalies, r.anomaly_rate_pct)
    for r in mk.run_momentum_picks(spark, folder).orderBy("snapshot_id", "rank").collect():
        picks.setdefault(r.snapshot_id, []).append(r.symbol)
    for snap, r in report.items():
        assert [(g.symbol, g.price_change_24h) for g in r.gold.top_gainers] == gainers.get(snap, [])
        assert (r.silver.rows_in, r.silver.rows_out, r.silver.price_anomalies, r.silver.anomaly_rate_pct) == quality[snap]
        assert [p.symbol for p in r.analyst.invest_picks] == picks.get(snap, [])


def test_record_text_is_the_utf8_decoding_of_each_value(spark, folder):
    import pyarrow.parquet as pq

    table = pq.read_table(os.path.join(folder, "txn_messages.parquet"), columns=["partition", "offset", "value"])
    want = {(p, o): v.decode("utf-8", errors="replace") for p, o, v in
            zip(*(table.column(c).to_pylist() for c in ("partition", "offset", "value")))}
    got = {(r.partition, r.offset): r.value_text for r in st.run_read_event_stream(spark, folder).collect()}
    assert got == want


def test_results_do_not_depend_on_partitioning(spark, folder):
    from lakeshore.operators import cleaning, market, transactions
    from lakeshore.sources.tables import read_table

    landed = read_table(spark, folder, "txn_landed")
    feed = read_table(spark, folder, "market_feed")
    one = transactions.daily_events(cleaning.clean_transactions(landed.repartition(1)))
    many = transactions.daily_events(cleaning.clean_transactions(landed.repartition(13, "line_no")))
    assert_same_rows(one.toPandas(), many.toPandas())
    silver_one = market.market_silver(feed.repartition(1))
    silver_many = market.market_silver(feed.repartition(9, "id"))
    assert_same_rows(market.top_gainers(silver_one).toPandas(), market.top_gainers(silver_many).toPandas())
