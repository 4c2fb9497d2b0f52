"""Market snapshots: normalize, merge copies, score, flag, summarize and rank per snapshot.

Every statistic is computed within its own snapshot: a per-snapshot
aggregate (partially aggregated in each task) joined back on snapshot_id.
The aggregate has one row per snapshot, so adaptive execution broadcasts it
whenever its measured size is small and falls back to a shuffle join when it
is not. Rankings cut every snapshot to its best rows in each task, before the
shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.functions.market import cap_tier, direction_label, tier_order
from lakeshore.operators.common import top_k_per_group

FEED_FIELDS = ["symbol", "name", "current_price", "market_cap", "total_volume",
               "price_change_percentage_24h", "price_change_percentage_7d_in_currency", "high_24h", "low_24h"]
# Feed field -> normalized column, for the numeric fields that default to 0.
NUMERIC_RENAMES = [
    ("current_price", "price_usd"),
    ("market_cap", "market_cap"),
    ("total_volume", "volume_24h"),
    ("price_change_percentage_24h", "price_change_24h"),
    ("price_change_percentage_7d_in_currency", "price_change_7d"),
    ("high_24h", "high_24h"),
    ("low_24h", "low_24h"),
]
NORMALIZED_COLUMNS = ["snapshot_id", "id", "symbol", "name", "category", "price_usd", "market_cap", "volume_24h",
                      "price_change_24h", "price_change_7d", "high_24h", "low_24h", "event_type", "timestamp"]
SILVER_COLUMNS = NORMALIZED_COLUMNS + ["z_score", "is_anomaly", "volume_spike"]
EPSILON = 1e-9

# Texts shown in market reports, kept verbatim so downstream dashboards match:
# sentiment of the mean 24 h change (above zero, otherwise),
SENTIMENT_UP = "Bullish 🟢"
SENTIMENT_DOWN = "Bearish 🔴"
# mood bands on the rounded mean 24 h change, highest first: (lower bound, label), then the lowest band,
MOOD_BANDS = [(3.0, "strongly bullish 🚀"), (0.5, "mildly bullish 📈"), (-0.5, "neutral / sideways ↔"),
              (-3.0, "mildly bearish 📉")]
LOWEST_MOOD = "strongly bearish 🔴"
# trade alert notes (volume spike, price anomaly) and caution notes (significant, moderate drop).
SPIKE_NOTE = "🔊 Volume spike — watch for breakout"
ANOMALY_NOTE = "📊 Price anomaly — momentum move"
SIGNIFICANT_DROP_NOTE = "Significant drop — consider stop-loss or partial exit."
MODERATE_DROP_NOTE = "Moderate decline — monitor closely before adding more."


def normalize_feed(feed: DataFrame) -> DataFrame:
    """Rename feed fields, upper-case symbols, default missing numbers to 0, add tier, direction and time."""
    numbers = [F.coalesce(F.col(src), F.lit(0.0)).alias(dst) for src, dst in NUMERIC_RENAMES]
    out = feed.select("snapshot_id", "id", F.upper("symbol").alias("symbol"), "name", *numbers,
                      F.col("fetched_at").alias("timestamp"))
    return (out.withColumn("category", cap_tier("market_cap"))
            .withColumn("event_type", direction_label("price_change_24h"))
            .select(*NORMALIZED_COLUMNS))


def merge_copies(feed: DataFrame) -> DataFrame:
    """One row per (snapshot_id, id) with a non-null id; each field takes a non-null value from any copy."""
    fields = [F.max(c).alias(c) for c in FEED_FIELDS] + [F.max("fetched_at").alias("fetched_at")]
    return (feed.filter(F.col("id").isNotNull())
            .groupBy("snapshot_id", "id").agg(*fields)
            .select("snapshot_id", "fetched_at", "id", *FEED_FIELDS))


def valid_assets(feed: DataFrame) -> DataFrame:
    """Normalized, merged assets with a positive price: the silver rows before scoring."""
    return normalize_feed(merge_copies(feed)).filter(F.col("price_usd") > 0)


def _snapshot_stats(rows: DataFrame, cols: list[str]) -> DataFrame:
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"_{c}_m"), F.stddev_samp(c).alias(f"_{c}_s")]
    return rows.groupBy("snapshot_id").agg(*aggs)


def _z(col: str) -> Column:
    return (F.col(col) - F.col(f"_{col}_m")) / (F.col(f"_{col}_s") + F.lit(EPSILON))


def score_assets(rows: DataFrame, z_limit: float = 2.0, spike_limit: float = 3.0) -> DataFrame:
    """Per snapshot: z-score of the 24 h change (3 places, ties to even), price anomaly and volume spike.

    The statistics have one row per snapshot. Adaptive execution sees their real
    size before it joins: small ones go to every task, otherwise both sides meet
    by snapshot_id and a skewed snapshot is split. A snapshot with a single row
    has no deviation: null z-score and no flags.
    """
    stats = _snapshot_stats(rows, ["price_change_24h", "volume_24h"])
    joined = rows.join(stats, "snapshot_id")
    z = _z("price_change_24h")
    return (joined.withColumn("z_score", F.bround(z, 3))
            .withColumn("is_anomaly", F.coalesce(F.abs(z) > z_limit, F.lit(False)))
            .withColumn("volume_spike", F.coalesce(_z("volume_24h") > spike_limit, F.lit(False)))
            .select(*rows.columns, "z_score", "is_anomaly", "volume_spike"))


def market_silver(feed: DataFrame) -> DataFrame:
    """The market silver table: valid assets of each snapshot with z-scores and flags."""
    return score_assets(valid_assets(feed)).select(*SILVER_COLUMNS)


def snapshot_top(feed: DataFrame, top: int = 100) -> DataFrame:
    """Per snapshot, the ``top`` largest assets by market cap (nulls last, ties by id), fields as sent."""
    merged = merge_copies(feed)
    ranked = top_k_per_group(merged, ["snapshot_id"], [F.desc_nulls_last("market_cap"), F.asc("id")], top)
    return ranked.select("snapshot_id", "rank", "fetched_at", "id", *FEED_FIELDS)


def bronze_profile(normalized: DataFrame) -> DataFrame:
    """Per raw snapshot: rows, bullish and bearish rows, and approximate size in kilobytes.

    The size is the UTF-8 length of each row serialized as JSON, summed: a
    stand-in for in-memory size that grows with the data.
    """
    row_bytes = F.octet_length(F.to_json(F.struct(*[F.col(c) for c in normalized.columns])))
    return (normalized.groupBy("snapshot_id")
            .agg(F.count(F.lit(1)).alias("rows_count"),
                 F.count_if(F.col("event_type") == "bullish").alias("bullish"),
                 F.count_if(F.col("event_type") != "bullish").alias("bearish"),
                 F.round(F.sum(row_bytes) / 1024.0, 1).alias("size_kb")))


def silver_quality(feed: DataFrame, silver: DataFrame) -> DataFrame:
    """Per snapshot: rows in and out, drops, anomalies, spikes, anomaly rate, mean change and sentiment."""
    raw = feed.groupBy("snapshot_id").agg(F.count(F.lit(1)).alias("rows_in"))
    kept = (silver.groupBy("snapshot_id")
            .agg(F.count(F.lit(1)).alias("rows_out"),
                 F.count_if(F.col("is_anomaly")).alias("price_anomalies"),
                 F.count_if(F.col("volume_spike")).alias("volume_spikes"),
                 F.avg("price_change_24h").alias("_mean")))
    out = raw.join(kept, "snapshot_id", "left")
    rows_out = F.coalesce(F.col("rows_out"), F.lit(0))
    return out.select(
        "snapshot_id", "rows_in", rows_out.alias("rows_out"), (F.col("rows_in") - rows_out).alias("dropped"),
        F.coalesce(F.col("price_anomalies"), F.lit(0)).alias("price_anomalies"),
        F.coalesce(F.col("volume_spikes"), F.lit(0)).alias("volume_spikes"),
        F.bround(F.try_divide(F.col("price_anomalies").cast("double"), rows_out) * 100.0, 2).alias("anomaly_rate_pct"),
        F.bround(F.col("_mean"), 2).alias("avg_change_24h"),
        F.when(F.col("_mean") > 0, SENTIMENT_UP).otherwise(SENTIMENT_DOWN).alias("market_sentiment"),
    )


def tier_summary(silver: DataFrame) -> DataFrame:
    """Per snapshot and tier: cap and volume in billions, coins, mean change, anomalies."""
    return (silver.groupBy("snapshot_id", "category")
            .agg(F.bround(F.sum("market_cap") / 1e9, 2).alias("total_market_cap_b"),
                 F.bround(F.sum("volume_24h") / 1e9, 2).alias("total_volume_b"),
                 F.count(F.lit(1)).alias("coin_count"),
                 F.bround(F.avg("price_change_24h"), 2).alias("avg_change_24h"),
                 F.count_if(F.col("is_anomaly")).alias("anomaly_count"))
            .withColumn("tier_order", tier_order("category"))
            .select("snapshot_id", "category", "tier_order", "total_market_cap_b", "total_volume_b",
                    "coin_count", "avg_change_24h", "anomaly_count"))


def market_totals(silver: DataFrame) -> DataFrame:
    """Per snapshot: cap and volume in billions, rising (> 0), falling (<= 0) and all coins."""
    return (silver.groupBy("snapshot_id")
            .agg(F.bround(F.sum("market_cap") / 1e9, 2).alias("total_market_cap_b"),
                 F.bround(F.sum("volume_24h") / 1e9, 2).alias("total_volume_b"),
                 F.count_if(F.col("price_change_24h") > 0).alias("bullish_coins"),
                 F.count_if(F.col("price_change_24h") <= 0).alias("bearish_coins"),
                 F.count(F.lit(1)).alias("total_coins")))


def mood_label(avg_change: Column) -> Column:
    expr = None
    for bound, label in MOOD_BANDS:
        expr = F.when(avg_change >= bound, label) if expr is None else expr.when(avg_change >= bound, label)
    return expr.otherwise(LOWEST_MOOD)


def market_mood(quality: DataFrame, totals: DataFrame) -> DataFrame:
    """Per snapshot with silver rows: mood band of the rounded mean change and a sentence with coin counts."""
    rows = quality.filter(F.col("avg_change_24h").isNotNull()).join(totals, "snapshot_id", "left")
    detail = F.format_string("%d of %d coins are up and %d down, with an average 24h change of %+.2f%%.",
                             F.col("bullish_coins"), F.col("total_coins"), F.col("bearish_coins"),
                             F.col("avg_change_24h"))
    return rows.select("snapshot_id", "avg_change_24h", mood_label(F.col("avg_change_24h")).alias("mood"),
                       detail.alias("mood_detail"))


def volatility_warning(quality: DataFrame, rate: float = 15.0, spikes: int = 3) -> DataFrame:
    """High volatility when the anomaly rate is above ``rate`` or spikes reach ``spikes``."""
    high = F.coalesce(F.col("anomaly_rate_pct") > rate, F.lit(False)) | (F.col("volume_spikes") >= spikes)
    return quality.select("snapshot_id", "anomaly_rate_pct", "volume_spikes", high.alias("high_volatility"))


def top_gainers(silver: DataFrame, k: int = 5) -> DataFrame:
    ranked = top_k_per_group(silver, ["snapshot_id"], [F.desc("price_change_24h"), F.asc("id")], k)
    return ranked.select("snapshot_id", "rank", "id", "symbol", "name", "price_usd", "price_change_24h")


def top_losers(silver: DataFrame, k: int = 5) -> DataFrame:
    ranked = top_k_per_group(silver, ["snapshot_id"], [F.asc("price_change_24h"), F.asc("id")], k)
    return ranked.select("snapshot_id", "rank", "id", "symbol", "name", "price_usd", "price_change_24h")


def _strongest(silver: DataFrame, k: int, tiers: tuple[str, ...]) -> DataFrame:
    rows = silver.filter(F.col("category").isin(*tiers) & (F.col("price_change_24h") > 0))
    return top_k_per_group(rows, ["snapshot_id"], [F.desc("price_change_24h"), F.asc("id")], k)


def momentum_picks(silver: DataFrame, k: int = 3, tiers: tuple[str, ...] = ("Large Cap", "Mid Cap")) -> DataFrame:
    """Large or mid cap assets with a positive change, strongest first."""
    return _strongest(silver, k, tiers).select("snapshot_id", "rank", "id", "symbol", "name", "price_change_24h", "category")


def pick_returns(silver: DataFrame, k: int = 3, tiers: tuple[str, ...] = ("Large Cap", "Mid Cap")) -> DataFrame:
    """Each momentum pick's return until the asset's next snapshot, beside the mean return of its snapshot's assets.

    An asset that is never listed again has no exit and no return; the pick stays.
    """
    later = Window.partitionBy("id").orderBy("timestamp", "snapshot_id")
    held = (silver.withColumn("exit_snapshot_id", F.lead("snapshot_id").over(later))
            .withColumn("exit_usd", F.lead("price_usd").over(later))
            .withColumn("return_pct", (F.col("exit_usd") / F.col("price_usd") - 1) * 100))
    market = held.groupBy("snapshot_id").agg(F.avg("return_pct").alias("market_return_pct"))
    return (_strongest(held, k, tiers).join(market, "snapshot_id")
            .select("snapshot_id", "rank", "id", F.col("price_usd").alias("entry_usd"), "exit_snapshot_id", "exit_usd",
                    "return_pct", "market_return_pct"))


def price_history(silver: DataFrame) -> DataFrame:
    """Per asset and UTC day: open, high, low and close of its snapshots, and the return since its last listed day."""
    place = F.struct("timestamp", "snapshot_id")
    days = (silver.groupBy("id", F.to_date("timestamp").alias("price_date"))
            .agg(F.min_by("price_usd", place).alias("open_usd"), F.max("price_usd").alias("high_usd"),
                 F.min("price_usd").alias("low_usd"), F.max_by("price_usd", place).alias("close_usd"),
                 F.max_by("market_cap", place).alias("market_cap"), F.max_by("volume_24h", place).alias("volume_24h"),
                 F.count(F.lit(1)).alias("snapshots")))
    before = F.lag("close_usd").over(Window.partitionBy("id").orderBy("price_date"))
    return days.withColumn("return_pct", (F.col("close_usd") / before - 1) * 100)


def trade_alerts(silver: DataFrame, k: int = 3) -> DataFrame:
    """Flagged assets (price anomaly or volume spike) with the highest signed change."""
    rows = silver.filter(F.col("is_anomaly") | F.col("volume_spike"))
    ranked = top_k_per_group(rows, ["snapshot_id"], [F.desc("price_change_24h"), F.asc("id")], k)
    note = F.when(F.col("volume_spike"), SPIKE_NOTE).otherwise(ANOMALY_NOTE)
    return ranked.select("snapshot_id", "rank", "id", "symbol", "name", "price_change_24h", "volume_24h",
                         "is_anomaly", "volume_spike", note.alias("note"))


def caution_list(losers: DataFrame, k: int = 3, drop: float = -8.0) -> DataFrame:
    """The ``k`` worst movers with a note on how serious the drop is."""
    note = F.when(F.col("price_change_24h") < drop, SIGNIFICANT_DROP_NOTE).otherwise(MODERATE_DROP_NOTE)
    return (losers.filter(F.col("rank") <= k)
            .select("snapshot_id", "rank", "symbol", "name", "price_change_24h", note.alias("note")))


def snapshot_preview(feed: DataFrame, n: int = 5) -> DataFrame:
    """Per snapshot, the first ``n`` merged assets in feed order (cap descending, ties by id)."""
    rows = normalize_feed(merge_copies(feed))
    ranked = top_k_per_group(rows, ["snapshot_id"], [F.desc("market_cap"), F.asc("id")], n)
    return ranked.select("snapshot_id", "rank", "symbol", "name", "price_usd", "price_change_24h", "category")


def stamp_ingested(df: DataFrame, at: datetime) -> DataFrame:
    return df.withColumn("_ingested_at", F.lit(at).cast("timestamp"))
