"""Market jobs: per-snapshot silver, summaries, movers and the nested analyst report."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators import market
from lakeshore.session import run_dir, use_utc
from lakeshore.sources.tables import read_table


def feed(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "market_feed")


def silver(spark: SparkSession, root: str) -> DataFrame:
    return market.market_silver(feed(spark, root))


def run_assign_cap_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Every feed row with its capitalisation tier from fixed bounds (a null cap is the smallest tier)."""
    return feed(spark, root).select("snapshot_id", "id", "market_cap",
                                    market.cap_tier("market_cap").alias("category"))


def run_label_price_direction(spark: SparkSession, root: str) -> DataFrame:
    """Every feed row labelled bullish (24 h change >= 0, missing as 0) or bearish."""
    change = F.coalesce(F.col("price_change_percentage_24h"), F.lit(0.0))
    return feed(spark, root).select("snapshot_id", "id", change.alias("price_change_24h"),
                                    market.direction_label(change).alias("event_type"))


def run_normalize_market_feed(spark: SparkSession, root: str) -> DataFrame:
    """Every feed row renamed, symbol upper-cased, missing numbers as 0, with tier, direction and time."""
    return market.normalize_feed(feed(spark, root))


def run_market_snapshot_top100(spark: SparkSession, root: str, top: int = 100) -> DataFrame:
    """Per fetch, the largest assets by market cap (nulls last, ties by id) as the feed sent them."""
    return market.snapshot_top(feed(spark, root), top)


def run_score_price_moves(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot, each asset's 24 h change z-score and whether it lies beyond two deviations."""
    return silver(spark, root).select("snapshot_id", "id", "price_change_24h", "z_score", "is_anomaly")


def run_flag_volume_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot, assets whose 24 h volume is more than three deviations above the mean."""
    return silver(spark, root).select("snapshot_id", "id", "volume_24h", "volume_spike")


def run_market_silver(spark: SparkSession, root: str) -> DataFrame:
    """Market silver, written partitioned by snapshot and read back."""
    out = f"{run_dir(spark, 'market_silver')}/silver"
    write_market_silver(silver(spark, root), out)
    return spark.read.parquet(out).select(*market.SILVER_COLUMNS)


def write_market_silver(rows: DataFrame, out: str) -> None:
    """Write market silver partitioned by the UTC date of the fetch.

    A folder per snapshot would mean millions of tiny folders over time; a
    folder per day keeps files large while still pruning by date. Rows are
    clustered by date, and a day too large for one task is written by several.
    """
    (rows.withColumn("snapshot_date", F.to_date("timestamp"))
     .hint("rebalance", "snapshot_date").sortWithinPartitions("snapshot_id", "id")
     .write.mode("overwrite").partitionBy("snapshot_date").parquet(out))


def run_bronze_profile(spark: SparkSession, root: str) -> DataFrame:
    """Write the bronze snapshot rows with one ingestion time, and profile each snapshot."""
    out = f"{run_dir(spark, 'market_bronze')}/bronze"
    normalized = market.normalize_feed(feed(spark, root))
    market.stamp_ingested(normalized, datetime.now(timezone.utc)).write.mode("overwrite").parquet(out)
    return market.bronze_profile(spark.read.parquet(out).drop("_ingested_at"))


def run_silver_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot, what cleaning kept and flagged, with the mean change and sentiment."""
    return market.silver_quality(feed(spark, root), silver(spark, root))


def run_tier_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot and tier: cap and volume in billions, coin count, mean change, anomalies."""
    return market.tier_summary(silver(spark, root))


def run_market_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot: cap and volume in billions, rising, falling and total coins."""
    return market.market_totals(silver(spark, root))


def run_market_mood(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot with assets: mood band of the rounded mean change and a sentence with coin counts."""
    rows = silver(spark, root)
    return market.market_mood(market.silver_quality(feed(spark, root), rows), market.market_totals(rows))


def run_volatility_warning(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot: high volatility when many price anomalies or several volume spikes occur."""
    return market.volatility_warning(market.silver_quality(feed(spark, root), silver(spark, root)))


def run_top_gainers(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot, the five assets with the largest 24 h change."""
    return market.top_gainers(silver(spark, root))


def run_top_losers(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot, the five assets with the smallest 24 h change."""
    return market.top_losers(silver(spark, root))


def run_momentum_picks(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot, up to three large or mid cap assets with the strongest positive change."""
    return market.momentum_picks(silver(spark, root))


def run_pick_returns(spark: SparkSession, root: str) -> DataFrame:
    """Whether the momentum picks paid off by the asset's next snapshot, beside the market's mean return."""
    return market.pick_returns(silver(spark, root))


def run_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Daily open, high, low, close and return per asset, written as a table and read back."""
    out = f"{run_dir(spark, 'market_price_history')}/history"
    market.price_history(silver(spark, root)).write.parquet(out)
    return spark.read.parquet(out)


def run_trade_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot, up to three flagged assets with the highest signed change and a note."""
    return market.trade_alerts(silver(spark, root))


def run_caution_list(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot, the three worst movers with a note on how serious the drop is."""
    return market.caution_list(market.top_losers(silver(spark, root)))


def run_snapshot_preview(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot, the first five merged assets in feed order."""
    return market.snapshot_preview(feed(spark, root))


def _nested(rows: DataFrame, order_col: str, fields: list[str], name: str) -> DataFrame:
    """Bounded per-snapshot lists (top-k rows, four tiers) as one sorted array per snapshot."""
    item = F.struct(F.col(order_col).alias("_order"), *[F.col(c) for c in fields])
    return (rows.groupBy("snapshot_id").agg(F.sort_array(F.collect_list(item)).alias("_items"))
            .select("snapshot_id", F.transform("_items", lambda x: x.dropFields("_order")).alias(name)))


def market_report(raw: DataFrame, silver_rows: DataFrame) -> DataFrame:
    """One nested analyst report per snapshot, from the feed and its (stored) silver rows.

    Every part is a per-snapshot result with a bounded number of rows
    (profile, quality, four tiers, five movers each way, three picks, alerts
    and cautions), joined on snapshot_id.
    """
    normalized = market.normalize_feed(raw)
    profile = market.bronze_profile(normalized)
    quality = market.silver_quality(raw, silver_rows)
    totals = market.market_totals(silver_rows)
    mood = market.market_mood(quality, totals)
    warning = market.volatility_warning(quality)
    gainers = market.top_gainers(silver_rows)
    losers = market.top_losers(silver_rows)
    mover_fields = ["symbol", "name", "price_usd", "price_change_24h"]
    parts = [
        _nested(market.snapshot_preview(raw), "rank", ["symbol", "name", "price_usd", "price_change_24h",
                                                        "category"], "sample"),
        _nested(market.tier_summary(silver_rows), "tier_order",
                ["category", "total_market_cap_b", "total_volume_b", "coin_count", "avg_change_24h",
                 "anomaly_count"], "by_tier"),
        _nested(gainers, "rank", mover_fields, "top_gainers"),
        _nested(losers, "rank", mover_fields, "top_losers"),
        _nested(market.momentum_picks(silver_rows), "rank", ["symbol", "name", "price_change_24h", "category"],
                "invest_picks"),
        _nested(market.trade_alerts(silver_rows), "rank",
                ["symbol", "name", "price_change_24h", "volume_24h", "is_anomaly", "volume_spike", "note"],
                "trade_alerts"),
        _nested(market.caution_list(losers), "rank", ["symbol", "name", "price_change_24h", "note"], "caution"),
    ]
    report = profile.join(quality, "snapshot_id", "left").join(totals, "snapshot_id", "left")
    report = report.join(mood.drop("avg_change_24h"), "snapshot_id", "left")
    report = report.join(warning.select("snapshot_id", "high_volatility"), "snapshot_id", "left")
    for part in parts:
        report = report.join(part, "snapshot_id", "left")
    empty = F.array()
    vol_text = F.when(F.col("high_volatility"), F.format_string(
        "Expect wide swings: %.1f%% of the assets moved unusually far and %d traded unusually much.",
        F.coalesce(F.col("anomaly_rate_pct"), F.lit(0.0)), F.col("volume_spikes"))).otherwise(F.format_string(
            "Calm prices: %.1f%% of the assets moved unusually far and %d traded unusually much.",
            F.coalesce(F.col("anomaly_rate_pct"), F.lit(0.0)), F.col("volume_spikes")))
    return report.select(
        "snapshot_id",
        F.struct(F.col("rows_count").alias("rows"), "size_kb", "bullish", "bearish",
                 F.coalesce("sample", empty).alias("sample")).alias("bronze"),
        F.struct("rows_in", "rows_out", "dropped", "price_anomalies", "volume_spikes", "anomaly_rate_pct",
                 "avg_change_24h", "market_sentiment").alias("silver"),
        F.struct(F.coalesce("by_tier", empty).alias("by_tier"), F.coalesce("top_gainers", empty).alias("top_gainers"),
                 F.coalesce("top_losers", empty).alias("top_losers"), "total_market_cap_b", "total_volume_b",
                 "bullish_coins", "bearish_coins", "total_coins").alias("gold"),
        F.struct("mood", "mood_detail", F.coalesce("invest_picks", empty).alias("invest_picks"),
                 F.coalesce("trade_alerts", empty).alias("trade_alerts"),
                 F.coalesce("caution", empty).alias("caution"),
                 F.coalesce("high_volatility", F.lit(False)).alias("high_volatility"),
                 vol_text.alias("vol_warning")).alias("analyst"),
    )


def run_market_report(spark: SparkSession, root: str) -> DataFrame:
    """One nested analyst report per snapshot; market silver is written once and read by every part."""
    out = f"{run_dir(spark, 'market_report')}/silver"
    write_market_silver(silver(spark, root), out)
    return market_report(feed(spark, root), spark.read.parquet(out).select(*market.SILVER_COLUMNS))
