"""Jobs that keep daily summaries of users and latencies, and answer from them alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators import summaries
from lakeshore.plans.transactions import silver
from lakeshore.session import run_dir, use_utc
from lakeshore.sources.tables import read_table
from lakeshore.streaming import file_table


def add_user_days(new_silver: DataFrame, table: str) -> None:
    """Add silver rows to the stored user summaries. Only the dates they have are read and written again.

    A user counts once however often a row is added, so a repeated run changes nothing.
    """
    spark = new_silver.sparkSession
    new = summaries.summarize_users(new_silver).persist()
    # The calendar bounds these.
    days = [r[0] for r in new.select("event_date").distinct().collect()]
    both = new
    if file_table.listing(spark, table).files:
        both = new.unionByName(file_table.read(spark, table).filter(F.col("event_date").isin(days)).select(new.columns))
    file_table.replace(summaries.merge_user_summaries(both), table, "event_date", days)
    new.unpersist()


def run_weekly_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Weekly active and returning users per date and region, from the stored summary of each date."""
    table = f"{run_dir(spark, 'weekly_active_users')}/user_days"
    add_user_days(silver(spark, root), table)
    return summaries.weekly_users(file_table.read(spark, table))


def run_latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 95th and 99th percentile latency of each job by day, and over all days where run_date is null."""
    use_utc(spark)
    table = f"{run_dir(spark, 'latency_percentiles')}/latency_days"
    days = summaries.summarize_latency(read_table(spark, root, "batch_log"))
    file_table.append(file_table.clustered(days, "run_date"), table, ["run_date"])
    stored = file_table.read(spark, table)
    overall = summaries.latency_over(stored, "job").withColumn("run_date", F.lit(None).cast("date"))
    return summaries.latency_over(stored, "job", "run_date").unionByName(overall)
