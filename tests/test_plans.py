"""Physical plans: no Python evaluation, no pair-producing joins, pruned scans and bounded broadcasts."""

import os

import pytest

from lakeshore.plans import market as mk
from lakeshore.plans import operations as ops
from lakeshore.plans import streams as st
from lakeshore.plans import transactions as tx
from tests.helpers import plan_text, python_operators

LAZY_QUERIES = [tx.silver, tx.run_dedupe, tx.run_coerce_amounts, tx.run_daily_events, tx.run_user_profiles,
                tx.run_flag_churned_users, tx.run_top_spenders, tx.run_approx_daily_unique_users, mk.silver,
                mk.run_tier_summary, mk.run_top_gainers, mk.run_market_report, mk.run_snapshot_preview,
                st.run_parse_event_messages, st.run_late_arrivals, ops.run_rows_per_epoch, ops.run_latency_histogram,
                ops.run_consumer_lag, ops.run_failure_alarm, ops.run_active_users, ops.run_health_snapshot]


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=[q.__name__ for q in LAZY_QUERIES])
def test_no_python_and_no_pair_joins(spark, folder, query):
    df = query(spark, folder)
    assert python_operators(df) == []
    text = plan_text(df)
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text


def test_sigma_statistics_are_a_scalar_subquery(spark, folder):
    text = plan_text(tx.silver(spark, folder))
    assert "Subquery" in text and "stddev_samp" in text


def test_scans_read_only_needed_columns(spark, folder):
    text = plan_text(tx.run_coerce_amounts(spark, folder))
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "amount" in read_schema and "category" not in read_schema and "user_id" not in read_schema


def test_topic_filter_reaches_the_scan(spark, folder):
    text = plan_text(st.run_parse_event_messages(spark, folder))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,transactions)]" in text


def test_snapshot_statistics_broadcast_under_the_bound(spark, folder):
    assert "BroadcastHashJoin" in plan_text(mk.silver(spark, folder))


def test_narrow_queries_keep_unused_text_out_of_the_dedupe_shuffle(spark, folder):
    def read_schema(df):
        return [line for line in plan_text(df).splitlines() if "ReadSchema" in line][0]

    flags = read_schema(tx.run_flag_large_amounts(spark, folder))
    assert "category" not in flags and "region" not in flags and "event_type" not in flags
    daily = read_schema(tx.run_daily_events(spark, folder))
    assert "region" in daily and "event_type" not in daily
