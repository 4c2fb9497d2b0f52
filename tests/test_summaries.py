"""Estimates from stored summaries against exact figures; stream outliers against the three-sigma rule on plain lists."""

import datetime as dt
import os
import statistics
from collections import defaultdict

from lakeshore.operators import summaries
from lakeshore.operators.metrics import distinct_runs
from lakeshore.plans import transactions
from lakeshore.plans import summaries as jobs
from lakeshore.sources.tables import read_table
from lakeshore.streaming import outliers
from lakeshore.streaming.sinks import finish

WEEK = dt.timedelta(days=7)


def test_weekly_users_are_within_three_percent(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    users = defaultdict(set)
    for r in transactions.silver(spark, root).select("event_date", "region", "user_id").distinct().collect():
        if r.event_date:
            users[r.event_date, r.region].add(r.user_id)
    got = jobs.run_weekly_active_users(spark, root).collect()
    assert {(r.event_date, r.region) for r in got} == set(users)

    def within(end, region):
        return set().union(*(users.get((end - dt.timedelta(days=i), region), set()) for i in range(7)))

    for r in got:
        now, before = within(r.event_date, r.region), within(r.event_date - WEEK, r.region)
        assert abs(r.active_users - len(now)) <= max(1, 0.03 * len(now))
        assert abs(r.returning_users - len(now & before)) <= max(1, 0.03 * len(now | before)) and (before or not r.returning_users)


def test_latency_percentiles_have_the_right_ranks(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    exact = defaultdict(list)
    for r in distinct_runs(read_table(spark, root, "batch_log")).collect():
        if r.latency_s is not None:
            exact[r.job, r.ts.date()].append(r.latency_s)
            exact[r.job, None].append(r.latency_s)
    got = {(r.job, r.run_date): r for r in jobs.run_latency_percentiles(spark, root).collect()}
    assert set(got) == set(exact)
    for key, runs in exact.items():
        r = got[key]
        assert r.runs == len(runs) and min(runs) <= r.p50_s <= r.p95_s <= r.p99_s <= max(runs)
        for q, value in ((0.5, r.p50_s), (0.95, r.p95_s), (0.99, r.p99_s)):
            assert sum(x < value for x in runs) <= (q + 0.01) * len(runs) and sum(x <= value for x in runs) >= (q - 0.01) * len(runs)
