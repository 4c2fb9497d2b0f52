"""Transaction jobs: landed rows to silver and gold, with their checks and reports."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators import cleaning, transactions
from lakeshore.session import run_dir, use_utc
from lakeshore.sources.tables import read_table


def landed(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "txn_landed")


def silver(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Silver transactions over the stored landed table; ``columns`` narrows what the dedupe shuffle carries."""
    rows = landed(spark, root)
    if columns:
        rows = rows.select(*cleaning.landed_columns_for(columns))
    return cleaning.clean_transactions(rows)


# Silver columns the gold tables read.
DAILY_INPUTS = ["event_date", "region", "category", "amount", "user_id", "is_anomaly"]
PURCHASE_INPUTS = DAILY_INPUTS + ["event_type"]
PROFILE_INPUTS = ["user_id", "amount", "timestamp"]


def write_silver(spark: SparkSession, root: str, out: str, processed_at: datetime | None = None) -> DataFrame:
    """Write silver with one processing time on every row and return it read back."""
    stamped = cleaning.stamp_time(silver(spark, root), "_processed_at",
                                  processed_at or datetime.now(timezone.utc))
    stamped.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def run_clean_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Silver transactions, written with a processing time and read back."""
    out = run_dir(spark, "clean_transactions")
    return write_silver(spark, root, f"{out}/silver").select(*cleaning.SILVER_COLUMNS)


def run_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Silver and the landed rows that do not reach it, written side by side.

    The deduplicated rows are stored first. One write then routes every landed
    row to ``outcome=silver`` or ``outcome=quarantine``, so the landed rows are
    read twice: to deduplicate them and to find the losing copies.
    """
    folder = run_dir(spark, "quarantine")
    out = f"{folder}/landed_outcomes"
    rows = landed(spark, root)
    cleaning.dedupe_first_landed(rows).write.parquet(f"{folder}/first_copies")
    kept = spark.read.schema(rows.schema).parquet(f"{folder}/first_copies")
    routed = cleaning.stamp_time(cleaning.route_landed_rows(rows, kept=kept), "_processed_at",
                                 datetime.now(timezone.utc))
    routed.write.mode("overwrite").partitionBy("outcome").parquet(out)
    return (spark.read.parquet(out).filter(F.col("outcome") == "quarantine")
            .select("source_file", "line_no", "id", "amount_text", "reason"))


def run_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """The first landed copy of every event id, before any validation."""
    return cleaning.dedupe_first_landed(landed(spark, root)).select(*cleaning.LANDED_COLUMNS)


def run_drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows that have an id, a user id and a timestamp."""
    return cleaning.drop_incomplete(landed(spark, root))


def run_coerce_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Every landed row's amount text and the number it reads as (null if unreadable)."""
    return landed(spark, root).select("source_file", "line_no", F.col("amount").alias("amount_text"),
                                      cleaning.parse_amount("amount").alias("amount"))


def run_keep_positive(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows whose amount reads as a number above zero, with the amount as a double."""
    return cleaning.keep_positive(cleaning.coerce_amount(landed(spark, root))).select(*cleaning.LANDED_COLUMNS)


def run_derive_event_dates(spark: SparkSession, root: str) -> DataFrame:
    """Every landed row's parsed event time and UTC date (null when the text does not parse)."""
    return (cleaning.derive_event_date(landed(spark, root), "timestamp", "event_time")
            .select("source_file", "line_no", "event_time", "event_date"))


def run_flag_large_amounts(spark: SparkSession, root: str, limit: float = 3000.0) -> DataFrame:
    """Silver rows with whether the amount is above the fixed limit."""
    flagged = cleaning.flag_threshold(silver(spark, root, ["id", "amount"]), "amount", limit, "is_large")
    return flagged.select("id", "amount", "is_large")


def run_flag_amount_outliers(spark: SparkSession, root: str, k: float = 3.0) -> DataFrame:
    """Validated rows with the two-sided k-sigma outlier flag."""
    rows = cleaning.validated_transactions(landed(spark, root).select(*cleaning.CLEANING_INPUTS))
    return cleaning.flag_sigma(rows, "amount", k).select("id", "amount", "is_anomaly")


def run_filter_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows whose event type is exactly 'purchase'."""
    return transactions.filter_event_type(silver(spark, root), "purchase")


def run_daily_events(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue, events, buyers and anomalies per region and category, all event types."""
    return transactions.daily_events(silver(spark, root, DAILY_INPUTS))


def run_daily_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue, purchases, buyers and anomalies per region and category, purchases only."""
    return transactions.daily_purchases(silver(spark, root, PURCHASE_INPUTS))


def run_approx_daily_unique_users(spark: SparkSession, root: str) -> DataFrame:
    """Daily groups with exact event counts and estimated distinct users."""
    return transactions.approx_daily_unique_users(silver(spark, root, DAILY_INPUTS))


def run_user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Per user: events, lifetime value, mean amount and last activity."""
    return transactions.user_profiles(silver(spark, root, PROFILE_INPUTS))


def run_flag_churned_users(spark: SparkSession, root: str) -> DataFrame:
    """Per user: whole days since last activity and whether the user has churned."""
    return (transactions.flag_churn(transactions.user_profiles(silver(spark, root, PROFILE_INPUTS)))
            .select("user_id", "last_seen", "days_since_last", "is_churned"))


def run_churn_summary(spark: SparkSession, root: str) -> DataFrame:
    """Churned users out of all users with profiles."""
    profiles = transactions.user_profiles(silver(spark, root, PROFILE_INPUTS))
    return transactions.churn_summary(transactions.flag_churn(profiles))


def run_revenue_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Purchase revenue per region, ranked largest first."""
    return transactions.revenue_by_region(transactions.daily_purchases(silver(spark, root, PURCHASE_INPUTS)))


def run_revenue_summary(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard summary per region from the daily table, ranked by revenue."""
    return transactions.revenue_summary(transactions.daily_events(silver(spark, root, DAILY_INPUTS)))


def run_revenue_summary_weighted(spark: SparkSession, root: str) -> DataFrame:
    """Per region summary with the event-weighted mean order value."""
    return transactions.revenue_summary_weighted(transactions.daily_events(silver(spark, root, DAILY_INPUTS)))


def run_top_spenders(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The users with the highest lifetime value, ranked."""
    return transactions.top_spenders(transactions.user_profiles(silver(spark, root, PROFILE_INPUTS)), k)


def run_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many users of each weekly starting cohort are still active in later weeks."""
    return transactions.cohort_retention(silver(spark, root, PROFILE_INPUTS))


def run_amount_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Events that landed again with another amount, which silver ignores because it keeps the first copy."""
    return transactions.amount_corrections(landed(spark, root).select("id", "amount", "source_file", "line_no"))


def run_layer_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per medallion layer and silver's anomaly count."""
    bronze = landed(spark, root)
    rows = silver(spark, root)
    return transactions.layer_counts(bronze, rows, transactions.daily_purchases(rows),
                                     transactions.user_profiles(rows))
