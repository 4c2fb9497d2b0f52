"""Gold tables over silver transactions: daily rollups, user profiles, churn and reports.

Every aggregate is a hash aggregation with a map-side partial step, so a
hot user or day is combined inside each task before the shuffle. Distinct
user counts are exact (``count(DISTINCT)``) or HyperLogLog estimates for the
approximate variants.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.functions.parsing import parse_amount
from lakeshore.operators.common import with_global_rank

DAILY_KEYS = ["event_date", "region", "category"]
DAILY_COLUMNS = DAILY_KEYS + ["total_events", "total_revenue", "avg_order", "unique_users", "anomaly_count"]


def filter_event_type(df: DataFrame, event_type: str = "purchase") -> DataFrame:
    """Rows whose event_type equals ``event_type`` exactly (case and spaces matter)."""
    return df.filter(F.col("event_type") == F.lit(event_type))


def daily_events(silver: DataFrame) -> DataFrame:
    """Per (event_date, region, category), nulls as group values: events, revenue, mean, buyers, anomalies.

    The mean is over non-null amounts (silver has none, stream rows may).
    """
    return (silver.groupBy(*DAILY_KEYS)
            .agg(F.count(F.lit(1)).alias("total_events"),
                 F.sum("amount").alias("total_revenue"),
                 F.avg("amount").alias("avg_order"),
                 F.countDistinct("user_id").alias("unique_users"),
                 F.count_if(F.col("is_anomaly")).alias("anomaly_count"))
            .select(*DAILY_COLUMNS))


def daily_purchases(silver: DataFrame, event_type: str = "purchase") -> DataFrame:
    """The daily rollup over purchases only, leaving out rows with a null date, region or category."""
    rows = filter_event_type(silver, event_type).dropna(how="any", subset=DAILY_KEYS)
    return daily_events(rows)


def approx_daily_unique_users(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Daily groups with exact event counts and HyperLogLog++ distinct-user estimates."""
    return (silver.groupBy(*DAILY_KEYS)
            .agg(F.count(F.lit(1)).alias("total_events"),
                 F.approx_count_distinct("user_id", rsd).alias("unique_users_approx")))


def user_profiles(silver: DataFrame) -> DataFrame:
    """Per user: events, lifetime value (refunds and clicks add), mean amount, latest event time."""
    return (silver.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.sum("amount").alias("lifetime_value"),
                 F.max("timestamp").alias("last_seen"))
            .withColumn("avg_order", F.col("lifetime_value") / F.col("total_orders"))
            .select("user_id", "total_orders", "lifetime_value", "avg_order", "last_seen"))


DEFAULT_AS_OF = datetime(2026, 2, 1, tzinfo=timezone.utc)
MICROS_PER_DAY = 86_400_000_000


def _micros(at: datetime) -> int:
    if at.tzinfo is None:
        at = at.replace(tzinfo=timezone.utc)
    delta = at - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def flag_churn(profiles: DataFrame, as_of: datetime = DEFAULT_AS_OF, days: int = 20) -> DataFrame:
    """Add days_since_last (whole elapsed days, floored) and is_churned (more than ``days``)."""
    elapsed = F.lit(_micros(as_of)) - F.unix_micros("last_seen")
    since = F.floor(elapsed / F.lit(MICROS_PER_DAY)).cast("long")
    return (profiles.withColumn("days_since_last", since)
            .withColumn("is_churned", F.coalesce(F.col("days_since_last") > days, F.lit(False))))


def churn_summary(flagged: DataFrame) -> DataFrame:
    """One row: churned users and all users."""
    return flagged.agg(F.count_if(F.col("is_churned")).alias("churned_users"),
                       F.count(F.lit(1)).alias("total_users"))


def revenue_by_region(daily: DataFrame) -> DataFrame:
    """Revenue per region, ranked largest first (ties by region)."""
    totals = daily.groupBy("region").agg(F.sum("total_revenue").alias("total_revenue"))
    ranked = with_global_rank(totals, [F.desc("total_revenue"), F.asc_nulls_first("region")])
    return ranked.select("region", "total_revenue", "rank")


def _keyed_daily(daily: DataFrame) -> DataFrame:
    return daily.dropna(how="any", subset=DAILY_KEYS)


def revenue_summary(daily: DataFrame) -> DataFrame:
    """Dashboard view per region over keyed daily rows; avg_order is the plain mean of daily means."""
    totals = (_keyed_daily(daily).groupBy("region")
              .agg(F.sum("total_revenue").alias("total_revenue"),
                   F.sum("total_events").alias("total_events"),
                   F.avg("avg_order").alias("avg_order"),
                   F.sum("anomaly_count").alias("total_anomalies")))
    ranked = with_global_rank(totals, [F.desc("total_revenue"), F.asc_nulls_first("region")])
    return ranked.select("region", "total_revenue", "total_events", "avg_order", "total_anomalies", "rank")


def revenue_summary_weighted(daily: DataFrame) -> DataFrame:
    """Per region like :func:`revenue_summary` but with revenue / events as the mean order value."""
    return (_keyed_daily(daily).groupBy("region")
            .agg(F.sum("total_revenue").alias("total_revenue"),
                 F.sum("total_events").alias("total_events"),
                 F.sum("anomaly_count").alias("total_anomalies"))
            .withColumn("weighted_avg_order", F.col("total_revenue") / F.col("total_events"))
            .select("region", "total_revenue", "total_events", "weighted_avg_order", "total_anomalies"))


def top_spenders(profiles: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` users with the largest lifetime value (ties by user_id), ranked from 1.

    A global top-k: each task keeps its own best ``k`` and only those are merged.
    """
    best = profiles.orderBy(F.desc("lifetime_value"), F.asc("user_id")).limit(k)
    # At most k rows remain, so ranking them in one place is bounded.
    w = Window.orderBy(F.desc("lifetime_value"), F.asc("user_id"))
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "user_id", "lifetime_value",
                       "total_orders")


def cohort_retention(silver: DataFrame) -> DataFrame:
    """Per weekly starting cohort and week since: the cohort's users, and how many of them had an event in that week.

    A user's weeks (Mondays, UTC) are gathered in one set, which the calendar
    bounds, so the events are shuffled once, already combined by user.
    """
    week = F.date_trunc("week", "timestamp").cast("date")
    users = silver.filter(F.col("timestamp").isNotNull()).groupBy("user_id").agg(F.collect_set(week).alias("weeks"))
    pairs = users.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    since = F.floor(F.date_diff("week", "cohort_week") / 7).cast("int")
    counts = pairs.groupBy("cohort_week", since.alias("weeks_since")).agg(F.count(F.lit(1)).alias("active_users"))
    # All users of a cohort are active in its first week.
    everyone = F.max(F.when(F.col("weeks_since") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    return (counts.withColumn("cohort_users", everyone)
            .select("cohort_week", "weeks_since", "cohort_users", "active_users",
                    (F.col("active_users") / F.col("cohort_users")).alias("retention")))


def amount_corrections(landed: DataFrame) -> DataFrame:
    """Event ids that landed with two or more different readable amounts: copies, first and last amount, difference.

    Every row of an id counts, but rows without a readable amount have no say
    in which came first or last.
    """
    amount = parse_amount("amount")
    placed = F.when(amount.isNotNull(), F.struct("source_file", "line_no", amount.alias("amount")))
    return (landed.filter(F.col("id").isNotNull()).groupBy("id")
            .agg(F.count(F.lit(1)).alias("copies"), F.min(placed)["amount"].alias("first_amount"),
                 F.max(placed)["amount"].alias("last_amount"), F.min(amount).alias("_low"), F.max(amount).alias("_high"))
            .filter(F.col("_low") < F.col("_high"))
            .select("id", "copies", "first_amount", "last_amount",
                    (F.col("last_amount") - F.col("first_amount")).alias("difference")))


def layer_counts(bronze: DataFrame, silver: DataFrame, gold_daily: DataFrame, gold_users: DataFrame) -> DataFrame:
    """Rows per medallion layer, and silver's anomaly count on the silver row."""
    def count_of(df: DataFrame, layer: str, anomalies=None) -> DataFrame:
        extra = anomalies if anomalies is not None else F.lit(None).cast("long")
        return df.agg(F.lit(layer).alias("layer"), F.count(F.lit(1)).alias("rows_count"), extra.alias("anomalies"))

    return (count_of(bronze, "bronze")
            .unionByName(count_of(silver, "silver", F.count_if(F.col("is_anomaly"))))
            .unionByName(count_of(gold_daily, "gold_daily"))
            .unionByName(count_of(gold_users, "gold_users")))
