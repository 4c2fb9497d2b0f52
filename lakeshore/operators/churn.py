"""Early signs of churn: how a user behaved until a cut-off, and whether they came back after it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY_US = 86_400_000_000
SIGNS = ["events_log", "silent_days", "tenure_days", "daily_rate", "silence", "silence_log", "recent_share", "last_days_share", "spend_log", "types"]


def _count_since(seen: Column, cutoff: Column, days: int) -> Column:
    return F.count_if(seen & (F.unix_micros("timestamp") > F.unix_micros(cutoff) - days * DAY_US))


def activity_signs(silver: DataFrame, cutoff: datetime) -> DataFrame:
    """One row per user with an event at or before ``cutoff``: the signs, and ``is_churned`` if none came after it.

    The signs see only events up to the cut-off. The telling one is ``silence``: how many events the
    user's own pace would have brought since the last one. Rows without a time are left out.
    """
    at = F.lit(cutoff).cast("timestamp")
    seen = F.col("timestamp") <= at
    users = (silver.filter(F.col("timestamp").isNotNull()).groupBy("user_id").agg(
        F.count_if(seen).alias("events"), F.min("timestamp").alias("first"), F.max(F.when(seen, F.col("timestamp"))).alias("last"),
        _count_since(seen, at, 5).alias("recent"), _count_since(seen, at, 2).alias("latest"),
        F.coalesce(F.sum(F.when(seen, F.col("amount"))), F.lit(0.0)).alias("spend"),
        F.count_if(seen & (F.col("event_type") == "purchase")).alias("purchases"),
        F.max("timestamp").alias("very_last")).filter("events > 0"))
    silent = (F.unix_micros(at) - F.unix_micros("last")) / DAY_US
    tenure = (F.unix_micros(at) - F.unix_micros("first")) / DAY_US
    # Half a day and one event more keep users with a single event from looking endlessly busy.
    rate = F.col("events") / (tenure - silent + 0.5)
    return users.select(
        "user_id", F.log1p("events").alias("events_log"), silent.alias("silent_days"), tenure.alias("tenure_days"), rate.alias("daily_rate"),
        (silent * rate).alias("silence"), F.log1p(silent * F.col("events") / (tenure + 0.5)).alias("silence_log"),
        (F.col("recent") / F.col("events")).alias("recent_share"), (F.col("latest") / F.col("events")).alias("last_days_share"),
        F.log1p("spend").alias("spend_log"), (F.col("purchases") / F.col("events")).alias("types"),
        (F.col("very_last") <= at).alias("is_churned"))


def is_held_out(key: str | Column = "user_id") -> Column:
    """About three users in ten, by a hash of their id, so that the choice stays the same from run to run."""
    return F.pmod(F.xxhash64(key), F.lit(10)) < 3
