"""Pipeline health metrics computed from events, run logs and consumer offsets.

These replace hand-fed gauges: counters by label, a cumulative latency
histogram, consumer lag, distinct active users and a failure alarm, each a
grouped aggregation over the recorded facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Latency histogram upper bounds in seconds, with their labels; +Inf closes the histogram.
LATENCY_BOUNDS = [(0.1, "0.1"), (0.5, "0.5"), (1.0, "1"), (2.0, "2"), (5.0, "5"), (10.0, "10")]
INF_LABEL = "+Inf"


def distinct_runs(log: DataFrame) -> DataFrame:
    """Run records with copies shipped twice (same run_id) counted once."""
    return log.dropDuplicates(["run_id"])


def rows_per_epoch(log: DataFrame) -> DataFrame:
    """Per (job, epoch): runs, rows read (largest run), rows written (all runs) and first end time."""
    return (distinct_runs(log).groupBy("job", "epoch_id")
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.max("rows_in").alias("rows_in"),
                 F.sum("rows_written").alias("rows_written"),
                 F.min("ts").alias("first_ts")))


def duplicate_epochs(log: DataFrame) -> DataFrame:
    """Epochs written by two or more runs, with the rows written beyond the largest single write."""
    writes = distinct_runs(log).filter(F.col("rows_written") > 0)
    return (writes.groupBy("job", "epoch_id")
            .agg(F.count(F.lit(1)).alias("writes"),
                 F.sum("rows_written").alias("rows_written"),
                 F.max("rows_written").alias("_largest"))
            .filter(F.col("writes") >= 2)
            .select("job", "epoch_id", "writes", "rows_written",
                    (F.col("rows_written") - F.col("_largest")).alias("duplicate_rows")))


def latency_histogram(log: DataFrame, bounds: list[tuple[float, str]] | None = None) -> DataFrame:
    """Cumulative run-latency counts per job at fixed bounds, with sum and count on every row.

    ``bounds`` lists (upper bound in seconds, label) pairs; a +Inf row always closes the histogram.
    """
    bounds = bounds or LATENCY_BOUNDS
    timed = distinct_runs(log).filter(F.col("latency_s").isNotNull())
    buckets = [F.count_if(F.col("latency_s") <= bound).alias(f"_le_{i}") for i, (bound, _) in enumerate(bounds)]
    per_job = timed.groupBy("job").agg(*buckets, F.sum("latency_s").alias("latency_sum"),
                                       F.count(F.lit(1)).alias("latency_count"))
    pairs = [F.struct(F.lit(label).alias("le"), F.col(f"_le_{i}").alias("cumulative_count"))
             for i, (_, label) in enumerate(bounds)]
    pairs.append(F.struct(F.lit(INF_LABEL).alias("le"), F.col("latency_count").alias("cumulative_count")))
    return (per_job.select("job", F.explode(F.array(*pairs)).alias("_b"), "latency_sum", "latency_count")
            .select("job", "_b.le", "_b.cumulative_count", "latency_sum", "latency_count"))


def consumer_lag(offsets: DataFrame) -> DataFrame:
    """Latest committed backlog per (topic, group), summed over partitions; negative lag counts as 0."""
    committed = offsets.filter(F.col("committed_offset").isNotNull())
    lag = F.greatest(F.col("end_offset") - F.col("committed_offset"), F.lit(0))
    latest = (committed.groupBy("topic", "group_id", "partition")
              .agg(F.max_by(lag, "ts").alias("lag"), F.max("ts").alias("ts")))
    return (latest.groupBy("topic", "group_id")
            .agg(F.sum("lag").alias("lag"), F.count(F.lit(1)).alias("partitions"), F.max("ts").alias("as_of")))


def failure_alarm(log: DataFrame, period_s: int = 300, threshold: int = 1) -> DataFrame:
    """Every (job, period) whose failed tasks sum to at least ``threshold``."""
    period = F.window("ts", f"{period_s} seconds")
    return (distinct_runs(log).groupBy("job", period.alias("_p"))
            .agg(F.sum("failed_tasks").alias("failed_tasks"))
            .filter(F.col("failed_tasks") >= threshold)
            .select("job", F.col("_p.start").alias("period_start"), F.col("_p.end").alias("period_end"),
                    "failed_tasks"))


def failure_incidents(alarms: DataFrame, gap_s: int = 1800, period_s: int = 300) -> DataFrame:
    """Alarm periods of one job that follow each other within ``gap_s`` seconds, joined into incidents.

    ``alarms`` comes from :func:`failure_alarm` with the same ``period_s``. An incident has no maximum length.
    """
    # A session ends just before its gap is over, so a microsecond more lets periods exactly that far apart join.
    session = F.session_window("period_start", f"{gap_s + period_s} seconds 1 microsecond")
    return (alarms.groupBy("job", session.alias("_s"))
            .agg(F.min("period_start").alias("incident_start"), F.max("period_end").alias("incident_end"),
                 F.count(F.lit(1)).alias("alarm_periods"), F.sum("failed_tasks").alias("failed_tasks"))
            .drop("_s"))


def active_users(rows: DataFrame, span: str = "5 minutes", slide: str | None = None) -> DataFrame:
    """Exact distinct users per event-time window (tumbling, or sliding by ``slide``).

    Rows need timestamp and user_id; windows start at multiples of the slide since the epoch.
    """
    timed = rows.filter(F.col("timestamp").isNotNull() & F.col("user_id").isNotNull())
    window = F.window("timestamp", span, slide) if slide else F.window("timestamp", span)
    return (timed.groupBy(window.alias("_w"))
            .agg(F.countDistinct("user_id").alias("active_users"))
            .select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "active_users"))


def approx_active_users(rows: DataFrame, span: str = "5 minutes", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per window, for streams too large for exact counts."""
    timed = rows.filter(F.col("timestamp").isNotNull() & F.col("user_id").isNotNull())
    return (timed.groupBy(F.window("timestamp", span).alias("_w"))
            .agg(F.approx_count_distinct("user_id", rsd).alias("active_users_approx"))
            .select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                    "active_users_approx"))


def events_processed(rows: DataFrame) -> DataFrame:
    """Events by (region, category), nulls as their own group."""
    return rows.groupBy("region", "category").agg(F.count(F.lit(1)).alias("events"))


def anomalies_by_region(rows: DataFrame) -> DataFrame:
    """Over-limit events per region; regions without any are absent."""
    return (rows.filter(F.col("is_anomaly")).groupBy("region")
            .agg(F.count(F.lit(1)).alias("anomalies")))


def latest_active_users(rows: DataFrame, span_seconds: int = 300) -> DataFrame:
    """Distinct users in the latest event-time window: one row (window_start, active_users).

    The latest event time is one global maximum (a single value, partially
    aggregated in every task); only the rows of that one window are then
    counted, not every window. No row when there are no timed events.
    """
    timed = rows.filter(F.col("timestamp").isNotNull() & F.col("user_id").isNotNull())
    latest = timed.agg(F.max(F.unix_micros("timestamp")).alias("t")).first()["t"]
    schema = "window_start timestamp, active_users long"
    if latest is None:
        return rows.sparkSession.createDataFrame([], schema)
    span_us = span_seconds * 1_000_000
    start_us = latest // span_us * span_us
    micros = F.unix_micros("timestamp")
    in_window = (micros >= F.lit(start_us)) & (micros < F.lit(start_us + span_us))
    return timed.filter(in_window).agg(F.timestamp_micros(F.lit(start_us)).alias("window_start"),
                                       F.countDistinct("user_id").alias("active_users"))


def health_snapshot(events: DataFrame, log: DataFrame, offsets: DataFrame, span_seconds: int = 300) -> DataFrame:
    """All health metrics as labelled samples: one row per (metric, labels), like a metrics scrape."""
    def labelled(df: DataFrame, metric: str, labels: list[str], value: str) -> DataFrame:
        pairs = [F.lit(k) for k in labels]
        vals = [F.col(k).cast("string") for k in labels]  # a null label is not an empty one
        label_map = F.map_from_arrays(F.array(*pairs), F.array(*vals)) if labels else \
            F.create_map().cast("map<string,string>")
        return df.select(F.lit(metric).alias("metric"), label_map.alias("labels"),
                         F.col(value).cast("double").alias("value"))

    # Events and anomalies come from one pass over the events at the (region, category) grain.
    by_label = (events.groupBy("region", "category")
                .agg(F.count(F.lit(1)).alias("events"), F.count_if(F.col("is_anomaly")).alias("anomalies")))
    anomalies = (by_label.groupBy("region").agg(F.sum("anomalies").alias("anomalies"))
                 .filter(F.col("anomalies") > 0))
    hist = latency_histogram(log)
    sums = hist.select("job", "latency_sum", "latency_count").distinct()
    latest_window = latest_active_users(events, span_seconds)
    return (labelled(by_label, "pipeline_events_processed_total", ["region", "category"], "events")
            .unionByName(labelled(anomalies, "pipeline_anomalies_total", ["region"], "anomalies"))
            .unionByName(labelled(hist, "pipeline_processing_latency_seconds_bucket", ["job", "le"],
                                  "cumulative_count"))
            .unionByName(labelled(sums, "pipeline_processing_latency_seconds_sum", ["job"], "latency_sum"))
            .unionByName(labelled(sums, "pipeline_processing_latency_seconds_count", ["job"], "latency_count"))
            .unionByName(labelled(consumer_lag(offsets), "pipeline_consumer_lag_messages", ["topic", "group_id"],
                                  "lag"))
            .unionByName(labelled(latest_window, "pipeline_active_users_total", ["window_start"], "active_users")))
