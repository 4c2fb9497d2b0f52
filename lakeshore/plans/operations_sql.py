"""Reference SQL (DuckDB dialect) for the run-log, offset and stream-metric queries."""

DISTINCT_RUNS_CTE = """
runs AS (SELECT DISTINCT ON (run_id) * FROM batch_log)
"""

ROWS_PER_EPOCH_SQL = f"""
WITH {DISTINCT_RUNS_CTE}
SELECT job, epoch_id, count(*) AS runs, max(rows_in) AS rows_in, CAST(sum(rows_written) AS BIGINT) AS rows_written,
       timezone('UTC', min(ts)) AS first_ts
FROM runs GROUP BY job, epoch_id
"""

DUPLICATE_EPOCHS_SQL = f"""
WITH {DISTINCT_RUNS_CTE}
SELECT job, epoch_id, count(*) AS writes, CAST(sum(rows_written) AS BIGINT) AS rows_written,
       CAST(sum(rows_written) - max(rows_written) AS BIGINT) AS duplicate_rows
FROM runs WHERE rows_written > 0 GROUP BY job, epoch_id HAVING count(*) >= 2
"""

LATENCY_HISTOGRAM_SQL = f"""
WITH {DISTINCT_RUNS_CTE},
timed AS (SELECT * FROM runs WHERE latency_s IS NOT NULL),
bounds(le, bound) AS (VALUES ('0.1', 0.1), ('0.5', 0.5), ('1', 1.0), ('2', 2.0), ('5', 5.0), ('10', 10.0),
                             ('+Inf', 'infinity'::DOUBLE)),
per_job AS (SELECT job, sum(latency_s) AS latency_sum, count(*) AS latency_count FROM timed GROUP BY job)
SELECT p.job, b.le, (SELECT count(*) FROM timed t WHERE t.job = p.job AND t.latency_s <= b.bound) AS cumulative_count,
       p.latency_sum, p.latency_count
FROM per_job p CROSS JOIN bounds b
"""

FAILURE_ALARM_SQL = f"""
WITH {DISTINCT_RUNS_CTE},
periods AS (
    SELECT job, time_bucket(INTERVAL 300 SECONDS, timezone('UTC', ts), TIMESTAMP '1970-01-01') AS period_start,
           failed_tasks
    FROM runs
)
SELECT job, period_start, period_start + INTERVAL 300 SECONDS AS period_end, CAST(sum(failed_tasks) AS BIGINT) AS failed_tasks
FROM periods GROUP BY job, period_start HAVING sum(failed_tasks) >= 1
"""

FAILURE_INCIDENTS_SQL = f"""
WITH alarms AS ({FAILURE_ALARM_SQL}),
marked AS (
    SELECT *, CASE WHEN period_start <= lag(period_end) OVER (PARTITION BY job ORDER BY period_start) + INTERVAL 1800 SECONDS
                   THEN 0 ELSE 1 END AS is_first
    FROM alarms
),
numbered AS (SELECT *, sum(is_first) OVER (PARTITION BY job ORDER BY period_start) AS incident FROM marked)
SELECT job, min(period_start) AS incident_start, max(period_end) AS incident_end, count(*) AS alarm_periods,
       CAST(sum(failed_tasks) AS BIGINT) AS failed_tasks
FROM numbered GROUP BY job, incident
"""

CONSUMER_LAG_SQL = """
WITH latest AS (
    SELECT topic, group_id, partition, arg_max(greatest(end_offset - committed_offset, 0), ts) AS lag, max(ts) AS ts
    FROM (SELECT DISTINCT * FROM consumer_offsets WHERE committed_offset IS NOT NULL)
    GROUP BY topic, group_id, partition
)
SELECT topic, group_id, CAST(sum(lag) AS BIGINT) AS lag, count(*) AS partitions, timezone('UTC', max(ts)) AS as_of
FROM latest GROUP BY topic, group_id
"""

# Broker messages decoded like the stream: a value that is not one JSON object gives all-null fields,
# and a field of the wrong JSON kind is null on its own.
STREAM_ROWS_CTE = r"""
decoded AS (
    SELECT partition, "offset", timezone('UTC', "timestamp") AS broker_ts, try(decode(value)) AS txt
    FROM txn_messages WHERE topic = 'transactions'
),
objects AS (
    SELECT *, CASE WHEN coalesce(json_valid(txt), false)
                   THEN CASE WHEN json_type(txt) = 'OBJECT' THEN txt END END AS j
    FROM decoded
),
fields AS (
    SELECT partition, "offset", broker_ts,
           CASE WHEN json_type(j, '$.id') = 'VARCHAR' THEN json_extract_string(j, '$.id') END AS id,
           CASE WHEN json_type(j, '$.user_id') = 'VARCHAR' THEN json_extract_string(j, '$.user_id') END AS user_id,
           CASE WHEN json_type(j, '$.category') = 'VARCHAR' THEN json_extract_string(j, '$.category') END AS category,
           CASE WHEN json_type(j, '$.region') = 'VARCHAR' THEN json_extract_string(j, '$.region') END AS region,
           CASE WHEN json_type(j, '$.amount') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT', 'UHUGEINT')
                THEN CAST(json_extract(j, '$.amount') AS DOUBLE) END AS amount,
           CASE WHEN json_type(j, '$.event_type') = 'VARCHAR' THEN json_extract_string(j, '$.event_type') END AS event_type,
           CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' THEN json_extract_string(j, '$.timestamp') END AS ts_text
    FROM objects
),
stream_rows AS (
    SELECT *, CAST(ts AS DATE) AS event_date, amount > 3000 AS is_anomaly FROM (
        SELECT *,
               CASE WHEN regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                    THEN TRY_CAST(replace(ts_text, 'T', ' ') AS TIMESTAMP) END AS ts
        FROM fields
    )
)
"""

PARSED_MESSAGES_SQL = f"""
WITH {STREAM_ROWS_CTE}
SELECT partition, "offset", id, user_id, category, region, amount, event_type, ts_text AS timestamp FROM fields
"""

STREAM_TABLE_SQL = f"""
WITH {STREAM_ROWS_CTE}
SELECT id, user_id, category, region, amount, event_type, ts AS timestamp, event_date, is_anomaly FROM stream_rows
"""

EVENTS_PROCESSED_SQL = f"""
WITH {STREAM_ROWS_CTE}
SELECT region, category, count(*) AS events FROM stream_rows GROUP BY region, category
"""

ANOMALIES_BY_REGION_SQL = f"""
WITH {STREAM_ROWS_CTE}
SELECT region, count(*) AS anomalies FROM stream_rows WHERE is_anomaly GROUP BY region
"""

ACTIVE_USERS_SQL = f"""
WITH {STREAM_ROWS_CTE},
w AS (SELECT time_bucket(INTERVAL 5 MINUTES, ts, TIMESTAMP '1970-01-01') AS window_start, user_id
      FROM stream_rows WHERE ts IS NOT NULL AND user_id IS NOT NULL)
SELECT window_start, window_start + INTERVAL 5 MINUTES AS window_end, count(DISTINCT user_id) AS active_users
FROM w GROUP BY window_start
"""

DAILY_STREAM_ROLLUP_SQL = f"""
WITH {STREAM_ROWS_CTE}
SELECT event_date, region, category, count(*) AS total_events, sum(amount) AS total_revenue, avg(amount) AS avg_order,
       count(DISTINCT user_id) AS unique_users, count(*) FILTER (WHERE is_anomaly) AS anomaly_count
FROM stream_rows WHERE event_date IS NOT NULL GROUP BY ALL
"""

STREAM_UNIQUE_IDS_SQL = f"""
WITH {STREAM_ROWS_CTE}
SELECT id, user_id, category, region, amount, event_type, ts AS timestamp, event_date, is_anomaly FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY broker_ts, partition, "offset") AS rn
    FROM stream_rows WHERE id IS NOT NULL
) WHERE rn = 1
"""

LATE_ARRIVALS_SQL = f"""
WITH {STREAM_ROWS_CTE}
SELECT event_date, CAST(broker_ts AS DATE) AS arrival_date, count(*) AS late_rows,
       max((epoch_us(broker_ts) - epoch_us(ts)) / 1e6) AS max_delay_s
FROM stream_rows WHERE event_date IS NOT NULL AND CAST(broker_ts AS DATE) > event_date
GROUP BY ALL
"""
