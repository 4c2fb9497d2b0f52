"""Reference SQL (DuckDB dialect) for the market queries, used to test the Spark jobs."""

_TIER = """CASE WHEN {c} >= 1e10 THEN 'Large Cap' WHEN {c} >= 1e9 THEN 'Mid Cap'
                WHEN {c} >= 1e8 THEN 'Small Cap' ELSE 'Micro Cap' END"""

NORMALIZED_CTE = f"""
normalized AS (
    SELECT snapshot_id, id, upper(symbol) AS symbol, name,
           {_TIER.format(c="coalesce(market_cap, 0)")} AS category,
           coalesce(current_price, 0) AS price_usd, coalesce(market_cap, 0) AS market_cap,
           coalesce(total_volume, 0) AS volume_24h, coalesce(price_change_percentage_24h, 0) AS price_change_24h,
           coalesce(price_change_percentage_7d_in_currency, 0) AS price_change_7d,
           coalesce(high_24h, 0) AS high_24h, coalesce(low_24h, 0) AS low_24h,
           CASE WHEN coalesce(price_change_percentage_24h, 0) >= 0 THEN 'bullish' ELSE 'bearish' END AS event_type,
           timezone('UTC', fetched_at) AS timestamp
    FROM {{source}}
)
"""

MERGED_CTE = """
merged AS (
    SELECT snapshot_id, id, max(fetched_at) AS fetched_at, max(symbol) AS symbol, max(name) AS name,
           max(current_price) AS current_price, max(market_cap) AS market_cap, max(total_volume) AS total_volume,
           max(price_change_percentage_24h) AS price_change_percentage_24h,
           max(price_change_percentage_7d_in_currency) AS price_change_percentage_7d_in_currency,
           max(high_24h) AS high_24h, max(low_24h) AS low_24h
    FROM market_feed WHERE id IS NOT NULL GROUP BY snapshot_id, id
)
"""

SILVER_CTE = f"""
{MERGED_CTE},
{NORMALIZED_CTE.format(source="merged")},
valid AS (SELECT * FROM normalized WHERE price_usd > 0),
stats AS (
    SELECT snapshot_id, avg(price_change_24h) AS pm, stddev_samp(price_change_24h) AS ps,
           avg(volume_24h) AS vm, stddev_samp(volume_24h) AS vs
    FROM valid GROUP BY snapshot_id
),
silver AS (
    SELECT v.*, round_even((price_change_24h - pm) / (ps + 1e-9), 3) AS z_score,
           coalesce(abs((price_change_24h - pm) / (ps + 1e-9)) > 2, false) AS is_anomaly,
           coalesce((volume_24h - vm) / (vs + 1e-9) > 3, false) AS volume_spike
    FROM valid v JOIN stats USING (snapshot_id)
)
"""

CAP_TIERS_SQL = f"""
SELECT snapshot_id, id, market_cap, {_TIER.format(c="market_cap")} AS category FROM market_feed
"""

PRICE_DIRECTION_SQL = """
SELECT snapshot_id, id, coalesce(price_change_percentage_24h, 0) AS price_change_24h,
       CASE WHEN coalesce(price_change_percentage_24h, 0) >= 0 THEN 'bullish' ELSE 'bearish' END AS event_type
FROM market_feed
"""

NORMALIZED_FEED_SQL = f"""
WITH {NORMALIZED_CTE.format(source="market_feed")}
SELECT * FROM normalized
"""

MARKET_SILVER_SQL = f"""
WITH {SILVER_CTE}
SELECT snapshot_id, id, symbol, name, category, price_usd, market_cap, volume_24h, price_change_24h,
       price_change_7d, high_24h, low_24h, event_type, timestamp, z_score, is_anomaly, volume_spike
FROM silver
"""

PRICE_MOVE_SCORES_SQL = f"""
WITH {SILVER_CTE}
SELECT snapshot_id, id, price_change_24h, z_score, is_anomaly FROM silver
"""

VOLUME_SPIKES_SQL = f"""
WITH {SILVER_CTE}
SELECT snapshot_id, id, volume_24h, volume_spike FROM silver
"""

SNAPSHOT_TOP100_SQL = f"""
WITH {MERGED_CTE}
SELECT snapshot_id, rank, timezone('UTC', fetched_at) AS fetched_at, id, symbol, name, current_price, market_cap,
       total_volume, price_change_percentage_24h, price_change_percentage_7d_in_currency, high_24h, low_24h
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY snapshot_id ORDER BY market_cap DESC NULLS LAST, id) AS INTEGER)
                AS rank FROM merged)
WHERE rank <= 100
"""

BRONZE_COUNTS_SQL = f"""
WITH {NORMALIZED_CTE.format(source="market_feed")}
SELECT snapshot_id, count(*) AS rows_count, count(*) FILTER (WHERE event_type = 'bullish') AS bullish,
       count(*) FILTER (WHERE event_type <> 'bullish') AS bearish
FROM normalized GROUP BY snapshot_id
"""

SILVER_QUALITY_CTE = f"""
{SILVER_CTE},
raw AS (SELECT snapshot_id, count(*) AS rows_in FROM market_feed GROUP BY snapshot_id),
kept AS (
    SELECT snapshot_id, count(*) AS rows_out, count(*) FILTER (WHERE is_anomaly) AS price_anomalies,
           count(*) FILTER (WHERE volume_spike) AS volume_spikes, avg(price_change_24h) AS mean_change
    FROM silver GROUP BY snapshot_id
),
quality AS (
    SELECT r.snapshot_id, rows_in, coalesce(rows_out, 0) AS rows_out, rows_in - coalesce(rows_out, 0) AS dropped,
           coalesce(price_anomalies, 0) AS price_anomalies, coalesce(volume_spikes, 0) AS volume_spikes,
           CASE WHEN coalesce(rows_out, 0) > 0 THEN round_even(price_anomalies / rows_out * 100, 2) END
               AS anomaly_rate_pct,
           round_even(mean_change, 2) AS avg_change_24h,
           CASE WHEN mean_change > 0 THEN 'Bullish 🟢' ELSE 'Bearish 🔴' END AS market_sentiment
    FROM raw r LEFT JOIN kept k USING (snapshot_id)
)
"""

SILVER_QUALITY_SQL = f"""
WITH {SILVER_QUALITY_CTE}
SELECT * FROM quality
"""

TIER_SUMMARY_SQL = f"""
WITH {SILVER_CTE}
SELECT snapshot_id, category,
       CAST(CASE category WHEN 'Large Cap' THEN 1 WHEN 'Mid Cap' THEN 2 WHEN 'Small Cap' THEN 3 ELSE 4 END AS INTEGER)
           AS tier_order,
       round_even(sum(market_cap) / 1e9, 2) AS total_market_cap_b, round_even(sum(volume_24h) / 1e9, 2) AS total_volume_b,
       count(*) AS coin_count, round_even(avg(price_change_24h), 2) AS avg_change_24h,
       count(*) FILTER (WHERE is_anomaly) AS anomaly_count
FROM silver GROUP BY snapshot_id, category
"""

MARKET_TOTALS_CTE = """
totals AS (
    SELECT snapshot_id, round_even(sum(market_cap) / 1e9, 2) AS total_market_cap_b,
           round_even(sum(volume_24h) / 1e9, 2) AS total_volume_b,
           count(*) FILTER (WHERE price_change_24h > 0) AS bullish_coins,
           count(*) FILTER (WHERE price_change_24h <= 0) AS bearish_coins, count(*) AS total_coins
    FROM silver GROUP BY snapshot_id
)
"""

MARKET_TOTALS_SQL = f"""
WITH {SILVER_CTE}, {MARKET_TOTALS_CTE}
SELECT * FROM totals
"""

MARKET_MOOD_BANDS_SQL = f"""
WITH {SILVER_QUALITY_CTE}
SELECT snapshot_id, avg_change_24h,
       CASE WHEN avg_change_24h >= 3 THEN 'strongly bullish 🚀' WHEN avg_change_24h >= 0.5 THEN 'mildly bullish 📈'
            WHEN avg_change_24h >= -0.5 THEN 'neutral / sideways ↔' WHEN avg_change_24h >= -3 THEN 'mildly bearish 📉'
            ELSE 'strongly bearish 🔴' END AS mood
FROM quality WHERE avg_change_24h IS NOT NULL
"""

VOLATILITY_WARNING_SQL = f"""
WITH {SILVER_QUALITY_CTE}
SELECT snapshot_id, anomaly_rate_pct, volume_spikes,
       coalesce(anomaly_rate_pct > 15, false) OR volume_spikes >= 3 AS high_volatility
FROM quality
"""


def _ranked(where: str, order: str, k: int, cols: str) -> str:
    return f"""
WITH {SILVER_CTE}
SELECT snapshot_id, rank, {cols} FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY snapshot_id ORDER BY {order}) AS INTEGER) AS rank
    FROM silver WHERE {where}
) WHERE rank <= {k}
"""


TOP_GAINERS_SQL = _ranked("true", "price_change_24h DESC, id", 5, "id, symbol, name, price_usd, price_change_24h")
TOP_LOSERS_SQL = _ranked("true", "price_change_24h ASC, id", 5, "id, symbol, name, price_usd, price_change_24h")
MOMENTUM_PICKS_SQL = _ranked("category IN ('Large Cap', 'Mid Cap') AND price_change_24h > 0",
                             "price_change_24h DESC, id", 3, "id, symbol, name, price_change_24h, category")
TRADE_ALERTS_SQL = _ranked(
    "is_anomaly OR volume_spike", "price_change_24h DESC, id", 3,
    "id, symbol, name, price_change_24h, volume_24h, is_anomaly, volume_spike, "
    "CASE WHEN volume_spike THEN '🔊 Volume spike — watch for breakout' "
    "ELSE '📊 Price anomaly — momentum move' END AS note")
CAUTION_LIST_SQL = _ranked(
    "true", "price_change_24h ASC, id", 3,
    "symbol, name, price_change_24h, "
    "CASE WHEN price_change_24h < -8 THEN 'Significant drop — consider stop-loss or partial exit.' "
    "ELSE 'Moderate decline — monitor closely before adding more.' END AS note")

SNAPSHOT_PREVIEW_SQL = f"""
WITH {MERGED_CTE}, {NORMALIZED_CTE.format(source="merged")}
SELECT snapshot_id, rank, symbol, name, price_usd, price_change_24h, category FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY snapshot_id ORDER BY market_cap DESC, id) AS INTEGER) AS rank
    FROM normalized
) WHERE rank <= 5
"""

FEED_ROWS_SQL = """
SELECT snapshot_id, timezone('UTC', fetched_at) AS fetched_at, id, symbol, name, current_price, market_cap,
       total_volume, price_change_percentage_24h, price_change_percentage_7d_in_currency, high_24h, low_24h
FROM market_feed
"""

PICK_RETURNS_SQL = f"""
WITH {SILVER_CTE},
held AS (
    SELECT *, lead(snapshot_id) OVER later AS exit_snapshot_id, lead(price_usd) OVER later AS exit_usd
    FROM silver WINDOW later AS (PARTITION BY id ORDER BY timestamp, snapshot_id)
),
market AS (SELECT snapshot_id, avg((exit_usd / price_usd - 1) * 100) AS market_return_pct FROM held GROUP BY snapshot_id),
picks AS (
    SELECT *, row_number() OVER (PARTITION BY snapshot_id ORDER BY price_change_24h DESC, id) AS rank
    FROM held WHERE category IN ('Large Cap', 'Mid Cap') AND price_change_24h > 0
)
SELECT snapshot_id, rank, id, price_usd AS entry_usd, exit_snapshot_id, exit_usd,
       (exit_usd / price_usd - 1) * 100 AS return_pct, market_return_pct
FROM picks JOIN market USING (snapshot_id) WHERE rank <= 3
"""

PRICE_HISTORY_SQL = f"""
WITH {SILVER_CTE},
days AS (
    SELECT id, CAST(timestamp AS DATE) AS price_date, first(price_usd ORDER BY timestamp, snapshot_id) AS open_usd,
           max(price_usd) AS high_usd, min(price_usd) AS low_usd, last(price_usd ORDER BY timestamp, snapshot_id) AS close_usd,
           last(market_cap ORDER BY timestamp, snapshot_id) AS market_cap,
           last(volume_24h ORDER BY timestamp, snapshot_id) AS volume_24h, count(*) AS snapshots
    FROM silver GROUP BY id, price_date
)
SELECT *, (close_usd / lag(close_usd) OVER (PARTITION BY id ORDER BY price_date) - 1) * 100 AS return_pct FROM days
"""
