"""Reference SQL (DuckDB dialect) for the transaction queries, used to test the Spark jobs.

Each constant states a query's result over the input tables registered as
views under their own names. They are independent restatements of the
rules, not the code path the jobs run.
"""

# Landed rows deduplicated (first landed copy per id, null ids as one group),
# validated, typed and flagged by the three-sigma rule.
SILVER_CTE = r"""
kept AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY source_file, line_no) AS rn FROM txn_landed
    ) WHERE rn = 1
),
typed AS (
    SELECT id, user_id, category, region, event_type, timestamp AS ts_text, source_file, line_no,
           CASE WHEN regexp_full_match(regexp_replace(amount, '^\s+|\s+$', '', 'g'),
                                       '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS amount
    FROM kept
    WHERE id IS NOT NULL AND user_id IS NOT NULL AND timestamp IS NOT NULL
),
valid AS (
    SELECT *,
           CASE WHEN regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                THEN TRY_CAST(replace(ts_text, 'T', ' ') AS TIMESTAMP) END AS ts
    FROM typed WHERE amount > 0 AND NOT isinf(amount)
),
stats AS (SELECT avg(amount) AS m, stddev_samp(amount) AS s FROM valid),
silver AS (
    SELECT id, user_id, category, region, amount, event_type, ts AS timestamp, CAST(ts AS DATE) AS event_date,
           COALESCE(CASE WHEN s > 0 THEN abs(amount - m) > 3 * s END, false) AS is_anomaly,
           source_file, line_no
    FROM valid, stats
)
"""

SILVER_TRANSACTIONS_SQL = f"""
WITH {SILVER_CTE}
SELECT id, user_id, category, region, amount, event_type, timestamp, event_date, is_anomaly FROM silver
"""

FIRST_LANDED_COPY_SQL = """
SELECT id, user_id, category, region, amount, event_type, timestamp, source_file, line_no FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY source_file, line_no) AS rn FROM txn_landed
) WHERE rn = 1
"""

REJECTED_LANDED_ROWS_SQL = r"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY source_file, line_no) AS rn,
           CASE WHEN regexp_full_match(regexp_replace(amount, '^\s+|\s+$', '', 'g'),
                                       '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS parsed
    FROM txn_landed
),
reasons AS (
    SELECT source_file, line_no, id, amount AS amount_text,
           CASE WHEN rn > 1 THEN 'duplicate_id'
                WHEN id IS NULL OR user_id IS NULL OR timestamp IS NULL THEN 'missing_field'
                WHEN parsed IS NULL OR isinf(parsed) THEN 'bad_amount'
                WHEN parsed <= 0 THEN 'non_positive_amount' END AS reason
    FROM ranked
)
SELECT * FROM reasons WHERE reason IS NOT NULL
"""

COMPLETE_LANDED_ROWS_SQL = """
SELECT * FROM txn_landed WHERE id IS NOT NULL AND user_id IS NOT NULL AND timestamp IS NOT NULL
"""

_AMOUNT = r"""CASE WHEN regexp_full_match(regexp_replace(amount, '^\s+|\s+$', '', 'g'),
                                   '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            AND NOT isinf(TRY_CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DOUBLE))
            THEN TRY_CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DOUBLE) END"""

LANDED_AMOUNTS_SQL = f"""
SELECT source_file, line_no, amount AS amount_text, {_AMOUNT} AS amount FROM txn_landed
"""

POSITIVE_AMOUNT_ROWS_SQL = f"""
SELECT id, user_id, category, region, parsed AS amount, event_type, timestamp, source_file, line_no
FROM (SELECT *, {_AMOUNT} AS parsed FROM txn_landed) WHERE parsed > 0
"""

LANDED_EVENT_DATES_SQL = r"""
SELECT source_file, line_no, ts AS event_time, CAST(ts AS DATE) AS event_date FROM (
    SELECT source_file, line_no,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                THEN TRY_CAST(replace(timestamp, 'T', ' ') AS TIMESTAMP) END AS ts
    FROM txn_landed
)
"""

LARGE_AMOUNT_FLAGS_SQL = f"""
WITH {SILVER_CTE}
SELECT id, amount, amount > 3000 AS is_large FROM silver
"""

AMOUNT_OUTLIER_FLAGS_SQL = f"""
WITH {SILVER_CTE}
SELECT id, amount, is_anomaly FROM silver
"""

PURCHASE_ROWS_SQL = f"""
WITH {SILVER_CTE}
SELECT id, user_id, category, region, amount, event_type, timestamp, event_date, is_anomaly
FROM silver WHERE event_type = 'purchase'
"""

_DAILY_SELECT = """
SELECT event_date, region, category, count(*) AS total_events, sum(amount) AS total_revenue,
       sum(amount) / count(*) AS avg_order, count(DISTINCT user_id) AS unique_users,
       count(*) FILTER (WHERE is_anomaly) AS anomaly_count
"""

DAILY_EVENTS_SQL = f"""
WITH {SILVER_CTE}
{_DAILY_SELECT} FROM silver GROUP BY ALL
"""

DAILY_PURCHASES_SQL = f"""
WITH {SILVER_CTE}
{_DAILY_SELECT} FROM silver
WHERE event_type = 'purchase' AND event_date IS NOT NULL AND region IS NOT NULL AND category IS NOT NULL
GROUP BY ALL
"""

USER_PROFILES_CTE = """
profiles AS (
    SELECT user_id, count(*) AS total_orders, sum(amount) AS lifetime_value, sum(amount) / count(*) AS avg_order,
           max(timestamp) AS last_seen
    FROM silver GROUP BY user_id
)
"""

USER_PROFILES_SQL = f"""
WITH {SILVER_CTE}, {USER_PROFILES_CTE}
SELECT * FROM profiles
"""

CHURN_CTE = """
churn AS (
    SELECT *, CAST(floor((epoch_us(TIMESTAMP '2026-02-01 00:00:00') - epoch_us(last_seen)) / 86400000000.0) AS BIGINT)
              AS days_since_last
    FROM profiles
)
"""

CHURNED_USERS_SQL = f"""
WITH {SILVER_CTE}, {USER_PROFILES_CTE}, {CHURN_CTE}
SELECT user_id, last_seen, days_since_last, COALESCE(days_since_last > 20, false) AS is_churned FROM churn
"""

CHURN_SUMMARY_SQL = f"""
WITH {SILVER_CTE}, {USER_PROFILES_CTE}, {CHURN_CTE}
SELECT count(*) FILTER (WHERE days_since_last > 20) AS churned_users, count(*) AS total_users FROM churn
"""

REVENUE_BY_REGION_SQL = f"""
WITH {SILVER_CTE}, daily AS ({_DAILY_SELECT} FROM silver
    WHERE event_type = 'purchase' AND event_date IS NOT NULL AND region IS NOT NULL AND category IS NOT NULL
    GROUP BY ALL)
SELECT region, sum(total_revenue) AS total_revenue,
       CAST(row_number() OVER (ORDER BY sum(total_revenue) DESC, region ASC NULLS FIRST) AS INTEGER) AS rank
FROM daily GROUP BY region
"""

_KEYED_DAILY = f"""
WITH {SILVER_CTE}, daily AS ({_DAILY_SELECT} FROM silver GROUP BY ALL),
keyed AS (SELECT * FROM daily WHERE event_date IS NOT NULL AND region IS NOT NULL AND category IS NOT NULL)
"""

REVENUE_SUMMARY_SQL = f"""
{_KEYED_DAILY}
SELECT region, sum(total_revenue) AS total_revenue, CAST(sum(total_events) AS BIGINT) AS total_events,
       avg(avg_order) AS avg_order, CAST(sum(anomaly_count) AS BIGINT) AS total_anomalies,
       CAST(row_number() OVER (ORDER BY sum(total_revenue) DESC, region ASC NULLS FIRST) AS INTEGER) AS rank
FROM keyed GROUP BY region
"""

REVENUE_SUMMARY_WEIGHTED_SQL = f"""
{_KEYED_DAILY}
SELECT region, sum(total_revenue) AS total_revenue, CAST(sum(total_events) AS BIGINT) AS total_events,
       sum(total_revenue) / sum(total_events) AS weighted_avg_order,
       CAST(sum(anomaly_count) AS BIGINT) AS total_anomalies
FROM keyed GROUP BY region
"""

TOP_SPENDERS_SQL = f"""
WITH {SILVER_CTE}, {USER_PROFILES_CTE}
SELECT CAST(row_number() OVER (ORDER BY lifetime_value DESC, user_id) AS INTEGER) AS rank, user_id, lifetime_value,
       total_orders
FROM profiles ORDER BY lifetime_value DESC, user_id LIMIT 3
"""

LAYER_COUNTS_SQL = f"""
WITH {SILVER_CTE}, {USER_PROFILES_CTE},
daily AS ({_DAILY_SELECT} FROM silver
    WHERE event_type = 'purchase' AND event_date IS NOT NULL AND region IS NOT NULL AND category IS NOT NULL
    GROUP BY ALL)
SELECT 'bronze' AS layer, (SELECT count(*) FROM txn_landed) AS rows_count, CAST(NULL AS BIGINT) AS anomalies
UNION ALL SELECT 'silver', (SELECT count(*) FROM silver), (SELECT count(*) FILTER (WHERE is_anomaly) FROM silver)
UNION ALL SELECT 'gold_daily', (SELECT count(*) FROM daily), NULL
UNION ALL SELECT 'gold_users', (SELECT count(*) FROM profiles), NULL
"""

ROLLUP_DAILY_FROM_LANDED_SQL = DAILY_EVENTS_SQL

TOUCHED_DAYS_SQL = f"""
WITH {SILVER_CTE},
touched AS (SELECT DISTINCT event_date FROM silver
            WHERE CAST(regexp_extract(source_file, 'dt=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS DATE) >= DATE '2026-01-25')
{_DAILY_SELECT} FROM silver
WHERE event_date IN (SELECT event_date FROM touched)
   OR (event_date IS NULL AND EXISTS (SELECT 1 FROM touched WHERE event_date IS NULL))
GROUP BY ALL
"""

SERVING_DAILY_ROWS_SQL = f"""
WITH {SILVER_CTE}, daily AS ({_DAILY_SELECT} FROM silver GROUP BY ALL)
SELECT event_date, region, category, total_events, CAST(CAST(total_revenue AS VARCHAR) AS DECIMAL(18,2)) AS total_revenue,
       CAST(CAST(avg_order AS VARCHAR) AS DECIMAL(18,4)) AS avg_order, unique_users, anomaly_count
FROM daily
WHERE event_date IS NOT NULL AND region IS NOT NULL AND category IS NOT NULL
  AND length(region) <= 64 AND length(category) <= 64
"""

SERVING_PROFILE_ROWS_SQL = f"""
WITH {SILVER_CTE}, {USER_PROFILES_CTE}, {CHURN_CTE}
SELECT user_id, total_orders, CAST(CAST(lifetime_value AS VARCHAR) AS DECIMAL(18,2)) AS lifetime_value,
       CAST(CAST(avg_order AS VARCHAR) AS DECIMAL(18,4)) AS avg_order, last_seen, COALESCE(days_since_last > 20, false) AS is_churned
FROM churn WHERE length(user_id) <= 64
"""

UPSERTED_PROFILES_SQL = f"""
WITH {SILVER_CTE}, {USER_PROFILES_CTE}, {CHURN_CTE},
updates AS (
    SELECT user_id, total_orders, CAST(CAST(lifetime_value AS VARCHAR) AS DECIMAL(18,2)) AS lifetime_value,
           CAST(CAST(avg_order AS VARCHAR) AS DECIMAL(18,4)) AS avg_order, last_seen,
           COALESCE(days_since_last > 20, false) AS is_churned
    FROM churn WHERE length(user_id) <= 64
)
SELECT user_id, total_orders, lifetime_value, avg_order, last_seen, is_churned FROM updates
UNION ALL
SELECT user_id, total_orders, lifetime_value, avg_order, timezone('UTC', last_seen), is_churned
FROM profile_store WHERE user_id NOT IN (SELECT user_id FROM updates)
"""

CONSTRAINT_VIOLATIONS_SQL = f"""
WITH {SILVER_CTE}, {USER_PROFILES_CTE}, daily AS ({_DAILY_SELECT} FROM silver GROUP BY ALL),
d AS (SELECT *, count(*) OVER (PARTITION BY event_date, region, category) AS n FROM daily),
u AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS n FROM profiles)
SELECT 'daily_events' AS table_name, count(*) AS rows_count,
       count(*) FILTER (WHERE event_date IS NULL OR region IS NULL OR category IS NULL) AS null_key_rows,
       count(*) FILTER (WHERE n > 1) AS duplicate_key_rows,
       count(*) FILTER (WHERE length(region) > 64 OR length(category) > 64) AS over_length_rows,
       count(*) FILTER (WHERE abs(round(total_revenue, 2)) >= 1e16 OR abs(round(avg_order, 2)) >= 1e16) AS overflow_rows
FROM d
UNION ALL
SELECT 'user_profiles', count(*), count(*) FILTER (WHERE user_id IS NULL), count(*) FILTER (WHERE n > 1),
       count(*) FILTER (WHERE length(user_id) > 64),
       count(*) FILTER (WHERE abs(round(lifetime_value, 2)) >= 1e16 OR abs(round(avg_order, 2)) >= 1e16)
FROM u
"""

APPROX_DAILY_TOTALS_SQL = f"""
WITH {SILVER_CTE}
SELECT event_date, region, category, count(*) AS total_events FROM silver GROUP BY ALL
"""

LANDED_ROWS_SQL = """
SELECT id, user_id, category, region, amount, event_type, timestamp, source_file, line_no FROM txn_landed
"""

COHORT_RETENTION_SQL = f"""
WITH {SILVER_CTE},
weeks AS (SELECT DISTINCT user_id, CAST(date_trunc('week', timestamp) AS DATE) AS week FROM silver WHERE timestamp IS NOT NULL),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_since, cohort_users, count(*) AS active_users,
       count(*) / cohort_users AS retention
FROM weeks JOIN cohorts USING (user_id) JOIN sizes USING (cohort_week)
GROUP BY cohort_week, weeks_since, cohort_users
"""

AMOUNT_CORRECTIONS_SQL = f"""
WITH amounts AS (SELECT id, source_file, line_no, {_AMOUNT} AS parsed FROM txn_landed WHERE id IS NOT NULL),
corrected AS (
    SELECT id, count(*) AS copies,
           first(parsed ORDER BY source_file, line_no) FILTER (WHERE parsed IS NOT NULL) AS first_amount,
           last(parsed ORDER BY source_file, line_no) FILTER (WHERE parsed IS NOT NULL) AS last_amount
    FROM amounts GROUP BY id HAVING count(DISTINCT parsed) > 1
)
SELECT id, copies, first_amount, last_amount, last_amount - first_amount AS difference FROM corrected
"""
