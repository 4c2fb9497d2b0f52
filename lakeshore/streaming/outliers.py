"""Unusual amounts in the running stream, judged by the mean and deviation of what arrived on earlier dates."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeshore.streaming import file_table, jobs
from lakeshore.streaming.dashboard import clean_events
from lakeshore.streaming.sinks import with_trigger

Figures = tuple[int, float, float]  # rows, mean, sum of squared deviations from it
FIGURES_SCHEMA = "arrival_date date, n long, mean double, m2 double"
OUTLIER_COLUMNS = ["id", "user_id", "amount", "arrival_date", "baseline_rows", "baseline_mean", "baseline_stddev"]


def merged(a: Figures, b: Figures) -> Figures:
    """The figures of two groups of rows taken together."""
    n = a[0] + b[0]
    if not n:
        return a
    apart = b[1] - a[1]
    return n, a[1] + apart * b[0] / n, a[2] + b[2] + apart * apart * a[0] * b[0] / n


def read_figures(spark: SparkSession, table: str) -> dict[date, Figures]:
    """Stored figures of each arrival date; the calendar bounds their number."""
    if not file_table.listing(spark, table).files:
        return {}
    return {r.arrival_date: (r.n, r.mean, r.m2) for r in file_table.read(spark, table).collect()}


def outlier_stream(records: DataFrame, out: str, checkpoint: str, *, k: float = 3.0, processing_time: str | None = None,
                   available_now: bool = False) -> StreamingQuery:
    """Append amounts more than ``k`` deviations from the mean of earlier dates to the table ``<out>/outliers``.

    ``<out>/figures`` keeps rows, mean and squared deviation of each arrival date, so
    earlier messages are not read again. Should messages of an earlier date come
    in late, the dates after it are judged anew from the stored unique events.
    """
    def judge(batch: DataFrame, epoch_id: int) -> None:
        spark, stream = batch.sparkSession, file_table.stream_id(batch)
        added = jobs.add_new_ids(batch, f"{out}/events", epoch_id, stream=stream)
        new = clean_events(file_table.read(spark, f"{out}/events", added.files))
        fresh = {r.broker_date: (r.n, r.mean, r.m2) for r in new.groupBy("broker_date").agg(
            F.count(F.lit(1)).alias("n"), F.avg("amount").alias("mean"), (F.var_pop("amount") * F.count(F.lit(1))).alias("m2")).collect()}
        if not fresh:
            return
        known = read_figures(spark, f"{out}/figures")
        rows = [(d, *merged(known.get(d, (0, 0.0, 0.0)), f)) for d, f in fresh.items()]
        file_table.replace(spark.createDataFrame(rows, FIGURES_SCHEMA).coalesce(1), f"{out}/figures", "arrival_date", list(fresh),
                           stream=stream, epoch=epoch_id)
        figures = read_figures(spark, f"{out}/figures")
        days = [d for d in figures if d >= min(fresh)]
        events = clean_events(file_table.read(spark, f"{out}/events").filter(F.col("broker_date").isin(days)))
        file_table.replace(flag_outliers(events, figures, k), f"{out}/outliers", "arrival_date", days)

    writer = jobs.events_with_broker_time(records).writeStream.foreachBatch(judge).option("checkpointLocation", checkpoint)
    return with_trigger(writer, processing_time, available_now).start()


def flag_outliers(events: DataFrame, figures: dict[date, Figures], k: float) -> DataFrame:
    """Events whose amount is unusual for the dates before their arrival; none without two rows and some deviation."""
    baseline, before = [], (0, 0.0, 0.0)
    for day in sorted(figures):
        if before[0] > 1 and before[2] > 0:
            baseline.append((day, before[0], before[1], math.sqrt(before[2] / (before[0] - 1))))
        before = merged(before, figures[day])
    # One row for each date.
    known = events.sparkSession.createDataFrame(baseline, "arrival_date date, baseline_rows long, baseline_mean double, baseline_stddev double")
    return (events.withColumnRenamed("broker_date", "arrival_date").join(F.broadcast(known), "arrival_date")
            .filter(F.abs(F.col("amount") - F.col("baseline_mean")) > k * F.col("baseline_stddev")).select(*OUTLIER_COLUMNS))
