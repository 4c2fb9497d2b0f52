"""Market rules: tiers, direction, per-snapshot scores, bands and per-snapshot rankings."""

import datetime as dt

from pyspark.sql import functions as F

from lakeshore.functions.market import cap_tier, direction_label
from lakeshore.operators import market

FEED = ("snapshot_id long, fetched_at timestamp, id string, symbol string, name string, current_price double, "
        "market_cap double, total_volume double, price_change_percentage_24h double, "
        "price_change_percentage_7d_in_currency double, high_24h double, low_24h double")
AT = dt.datetime(2026, 1, 2, 12, 0)


def feed_row(snap, id_, price=1.0, cap=1e9, vol=1e7, chg=0.0, symbol=None):
    return (snap, AT, id_, symbol or id_[:3], id_.title(), price, cap, vol, chg, 1.0, price, price)


def test_tier_bounds_are_inclusive(spark):
    df = spark.createDataFrame([(1e10,), (9.99e9,), (1e9,), (1e8,), (9.9e7,), (None,)], "c double")
    assert [r.t for r in df.select(cap_tier("c").alias("t")).collect()] == [
        "Large Cap", "Mid Cap", "Mid Cap", "Small Cap", "Micro Cap", "Micro Cap"]


def test_zero_change_is_bullish_here_and_bearish_in_totals(spark):
    df = spark.createDataFrame([(0.0,), (-0.01,)], "c double")
    assert [r.d for r in df.select(direction_label("c").alias("d")).collect()] == ["bullish", "bearish"]
    feed = spark.createDataFrame([feed_row(1, "aaa", chg=0.0), feed_row(1, "bbb", chg=None),
                                  feed_row(1, "ccc", chg=1.0)], FEED)
    totals = market.market_totals(market.market_silver(feed)).first()
    assert (totals.bullish_coins, totals.bearish_coins, totals.total_coins) == (1, 2, 3)


def test_copies_merge_and_invalid_rows_drop(spark):
    rows = [feed_row(1, "aaa", cap=None), (1, AT, "aaa", "aaa", "Aaa", 2.0, 5e9, None, 1.5, None, None, None),
            feed_row(1, "zero", price=0.0), (1, AT, None, "nul", "Null", 1.0, 1e9, 1.0, 1.0, 1.0, 1.0, 1.0),
            feed_row(1, "bbb")]
    silver = market.market_silver(spark.createDataFrame(rows, FEED))
    got = {r.id: (r.price_usd, r.market_cap, r.category) for r in silver.collect()}
    assert got == {"aaa": (2.0, 5e9, "Mid Cap"), "bbb": (1.0, 1e9, "Mid Cap")}
    quality = market.silver_quality(spark.createDataFrame(rows, FEED), silver).first()
    assert (quality.rows_in, quality.rows_out, quality.dropped) == (5, 2, 3)


def test_scores_are_per_snapshot(spark):
    changes = [0.0] * 9 + [50.0]
    rows = [feed_row(1, f"a{i}", chg=c) for i, c in enumerate(changes)]
    rows += [feed_row(2, f"a{i}", chg=c * 100) for i, c in enumerate(changes)]
    rows += [feed_row(3, "solo", chg=5.0)]
    silver = market.market_silver(spark.createDataFrame(rows, FEED))
    flagged = {(r.snapshot_id, r.id) for r in silver.filter("is_anomaly").collect()}
    assert flagged == {(1, "a9"), (2, "a9")}
    solo = silver.filter("snapshot_id = 3").first()
    assert solo.z_score is None and solo.is_anomaly is False and solo.volume_spike is False
    z = {r.id: r.z_score for r in silver.filter("snapshot_id = 1").collect()}
    assert z["a9"] == 2.846 and z["a0"] == -0.316


def test_volume_spike_is_one_sided(spark):
    vols = [1e6] * 19 + [1e9]
    rows = [feed_row(1, f"v{i}", vol=v) for i, v in enumerate(vols)] + [feed_row(1, "tiny", vol=0.0)]
    silver = market.market_silver(spark.createDataFrame(rows, FEED))
    assert {r.id for r in silver.filter("volume_spike").collect()} == {"v19"}


def test_mood_bands_use_the_rounded_mean(spark):
    means = [3.0, 2.996, 0.5, -0.5, -3.0, -3.01, 0.49]
    quality = spark.createDataFrame([(i, m) for i, m in enumerate(means)], "snapshot_id long, avg_change_24h double")
    quality = quality.withColumn("avg_change_24h", F.bround("avg_change_24h", 2))
    totals = spark.createDataFrame([(i, 1, 1, 2) for i in range(len(means))],
                                   "snapshot_id long, bullish_coins long, bearish_coins long, total_coins long")
    moods = {r.snapshot_id: r.mood for r in market.market_mood(quality, totals).collect()}
    assert [moods[i] for i in range(len(means))] == [
        "strongly bullish 🚀", "strongly bullish 🚀", "mildly bullish 📈", "neutral / sideways ↔",
        "mildly bearish 📉", "strongly bearish 🔴", "neutral / sideways ↔"]


def test_volatility_and_caution_boundaries(spark):
    q = spark.createDataFrame([(1, 15.0, 2), (2, 15.0, 3), (3, 15.01, 0), (4, None, 0)],
                              "snapshot_id long, anomaly_rate_pct double, volume_spikes long")
    got = {r.snapshot_id: r.high_volatility for r in market.volatility_warning(q).collect()}
    assert got == {1: False, 2: True, 3: True, 4: False}
    losers = spark.createDataFrame([(1, 1, "A", "a", -8.0), (1, 2, "B", "b", -8.01), (1, 3, "C", "c", 2.0),
                                    (1, 4, "D", "d", -20.0)],
                                   "snapshot_id long, rank int, symbol string, name string, price_change_24h double")
    notes = {r.symbol: r.note for r in market.caution_list(losers).collect()}
    assert notes == {"A": market.MODERATE_DROP_NOTE, "B": market.SIGNIFICANT_DROP_NOTE, "C": market.MODERATE_DROP_NOTE}


def test_rankings_break_ties_by_id(spark):
    rows = [feed_row(1, "bbb", chg=5.0, cap=2e10), feed_row(1, "aaa", chg=5.0, cap=2e10),
            feed_row(1, "ccc", chg=-1.0, cap=5e9), feed_row(1, "ddd", chg=0.0, cap=5e10)]
    silver = market.market_silver(spark.createDataFrame(rows, FEED))
    gainers = [r.id for r in market.top_gainers(silver).orderBy("rank").collect()]
    assert gainers == ["aaa", "bbb", "ddd", "ccc"]
    picks = [r.id for r in market.momentum_picks(silver).orderBy("rank").collect()]
    assert picks == ["aaa", "bbb"]


def test_report_has_one_row_per_snapshot(spark):
    rows = [feed_row(s, f"c{i}", chg=float(i - 5), cap=float(10 ** (7 + i % 5))) for s in (1, 2) for i in range(12)]
    from lakeshore.plans.market import market_report

    feed = spark.createDataFrame(rows, FEED)
    report = market_report(feed, market.market_silver(feed)).orderBy("snapshot_id").collect()
    assert [r.snapshot_id for r in report] == [1, 2]
    first = report[0]
    assert first.silver.rows_out == 12 and len(first.gold.top_gainers) == 5
    assert [t.category for t in first.gold.by_tier] == ["Large Cap", "Mid Cap", "Small Cap", "Micro Cap"]
    assert len(first.analyst.caution) == 3


def test_snapshot_top_ranks_null_caps_last_and_ignores_null_ids(spark):
    rows = [feed_row(1, "bbb", cap=None), feed_row(1, "aaa", cap=5e9), feed_row(1, "ccc", cap=5e9),
            (1, AT, None, "nul", "Null", 1.0, 9e12, 1.0, 1.0, 1.0, 1.0, 1.0), feed_row(1, "ddd", cap=7e9),
            feed_row(2, "zzz", cap=1.0)]
    got = [(r.snapshot_id, r.rank, r.id, r.symbol) for r in market.snapshot_top(spark.createDataFrame(rows, FEED), 3)
           .orderBy("snapshot_id", "rank").collect()]
    assert got == [(1, 1, "ddd", "ddd"), (1, 2, "aaa", "aaa"), (1, 3, "ccc", "ccc"), (2, 1, "zzz", "zzz")]
