"""Operational metrics jobs over run logs, consumer offsets and the event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshore.operators import metrics
from lakeshore.plans.streams import stream_rows_batch
from lakeshore.session import use_utc
from lakeshore.sources.tables import read_table


def _log(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "batch_log")


def run_rows_per_epoch(spark: SparkSession, root: str) -> DataFrame:
    """Per job and epoch: runs, rows read, rows written (retries included) and first end time."""
    return metrics.rows_per_epoch(_log(spark, root))


def run_duplicate_epochs(spark: SparkSession, root: str) -> DataFrame:
    """Epochs whose output was written by two or more runs, with the duplicated row count."""
    return metrics.duplicate_epochs(_log(spark, root))


def run_latency_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Per job, cumulative run-latency counts at fixed bounds with sum and count."""
    return metrics.latency_histogram(_log(spark, root))


def run_failure_alarm(spark: SparkSession, root: str) -> DataFrame:
    """Every job and five-minute period whose failed tasks sum to at least one."""
    return metrics.failure_alarm(_log(spark, root))


def run_failure_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Failure alarms that follow each other within half an hour, as incidents with start and end."""
    return metrics.failure_incidents(metrics.failure_alarm(_log(spark, root)))


def run_consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    """Latest backlog per topic and consumer group, summed over partitions."""
    use_utc(spark)
    return metrics.consumer_lag(read_table(spark, root, "consumer_offsets"))


def run_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct users per five-minute event-time window of the decoded broker messages."""
    return metrics.active_users(stream_rows_batch(spark, root))


def run_approx_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct users per five-minute window (HyperLogLog++, within 5%)."""
    return metrics.approx_active_users(stream_rows_batch(spark, root))


def run_health_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """All pipeline health metrics as labelled samples."""
    return metrics.health_snapshot(stream_rows_batch(spark, root), _log(spark, root),
                                   read_table(spark, root, "consumer_offsets"))
