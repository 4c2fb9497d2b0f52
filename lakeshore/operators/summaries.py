"""Daily summaries that answer questions about any span of days without the rows behind them.

Users are kept as Theta sketches, which can be united and intersected, and run
latencies as KLL quantile sketches, which can be merged. Both have a bounded size,
however many rows a day has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.operators.metrics import distinct_runs

# Up to 2**15 users of a date and region are counted exactly; beyond that the standard error is about 0.6%.
USER_SKETCH_BITS = 15
# Ranks are off by about 0.3%.
LATENCY_SKETCH_SIZE = 1000


def summarize_users(silver: DataFrame) -> DataFrame:
    """One sketch of users per (event_date, region); rows without a date are left out."""
    return (silver.filter(F.col("event_date").isNotNull()).groupBy("event_date", "region")
            .agg(F.theta_sketch_agg("user_id", USER_SKETCH_BITS).alias("users")))


def merge_user_summaries(summaries: DataFrame) -> DataFrame:
    """One sketch per (event_date, region) again, after summaries of further rows were added; repeats change nothing."""
    return summaries.groupBy("event_date", "region").agg(F.theta_union_agg("users", USER_SKETCH_BITS).alias("users"))


def distinct_users(summaries: DataFrame, *by: str) -> DataFrame:
    """Estimated distinct users over all given summaries, or for each value of ``by``."""
    return summaries.groupBy(*by).agg(F.theta_sketch_estimate(F.theta_union_agg("users", USER_SKETCH_BITS)).alias("users"))


def returning_users(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Estimated users found in the summaries of both spans, as one row."""
    spans = earlier.select(F.lit(0).alias("span"), "users").unionByName(later.select(F.lit(1).alias("span"), "users"))
    both = spans.agg(*[F.theta_union_agg(F.when(F.col("span") == i, F.col("users")), USER_SKETCH_BITS).alias(f"s{i}") for i in (0, 1)])
    return both.select(F.theta_sketch_estimate(F.theta_intersection("s0", "s1")).alias("users"))


def weekly_users(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Per date and region: active users of the ``days`` dates ending there, and those also active in as many before."""
    by_region = Window.partitionBy("region").orderBy(F.unix_date("event_date"))

    def united(first: int, last: int) -> Column:
        return F.theta_union_agg("users", USER_SKETCH_BITS).over(by_region.rangeBetween(first, last))

    def any_in(first: int, last: int) -> Column:
        return F.count(F.lit(1)).over(by_region.rangeBetween(first, last)) > 0

    spans = summaries.select("event_date", "region", united(1 - days, 0).alias("now"), united(1 - 2 * days, -days).alias("before"),
                             any_in(1 - 2 * days, -days).alias("_has_before"))
    both = F.theta_sketch_estimate(F.theta_intersection("now", "before"))
    return spans.select("event_date", "region", F.theta_sketch_estimate("now").alias("active_users"),
                        F.when(F.col("_has_before"), both).otherwise(F.lit(0)).cast("long").alias("returning_users"))


def summarize_latency(log: DataFrame) -> DataFrame:
    """Runs and a latency sketch per (job, run_date); runs that crashed have no latency and don't count."""
    timed = distinct_runs(log).filter(F.col("latency_s").isNotNull())
    return (timed.groupBy("job", F.to_date("ts").alias("run_date"))
            .agg(F.count(F.lit(1)).alias("runs"), F.kll_sketch_agg_double("latency_s", F.lit(LATENCY_SKETCH_SIZE)).alias("latency")))


def latency_over(summaries: DataFrame, *by: str) -> DataFrame:
    """Runs and the 50th, 95th and 99th percentile of latency for each value of ``by``, from summaries of any days."""
    merged = summaries.groupBy(*by).agg(F.sum("runs").alias("runs"), F.kll_merge_agg_double("latency", F.lit(LATENCY_SKETCH_SIZE)).alias("latency"))
    return merged.select(*by, "runs", *[F.kll_sketch_get_quantile_double("latency", F.lit(q)).alias(f"p{int(100 * q)}_s")
                                        for q in (0.5, 0.95, 0.99)])
