"""Serving loads: daily and profile tables with decimal money columns, constraint checks and the profile upsert."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators import cleaning, serving, transactions
from lakeshore.operators.transactions import DAILY_KEYS
from lakeshore.plans.transactions import DAILY_INPUTS, PROFILE_INPUTS, landed, silver
from lakeshore.session import run_dir, shared_dir
from lakeshore.sources.tables import read_table


@dataclass(frozen=True)
class ServingTarget:
    """Where a serving table lives: a folder, or a jdbc: address with a table name and connection properties."""

    location: str
    table: str
    properties: dict[str, str] = field(default_factory=dict)


def write_serving_table(df: DataFrame, target: ServingTarget, keys: list[str]) -> None:
    """Replace a keyed serving table: over JDBC for a jdbc: address, else as Parquet sorted by key."""
    if target.location.startswith("jdbc:"):
        (df.write.mode("overwrite").option("truncate", "true")
         .jdbc(target.location, target.table, properties=target.properties))
        return
    df.sortWithinPartitions(*keys).write.mode("overwrite").parquet(f"{target.location}/{target.table}")


def load_daily(spark: SparkSession, daily: DataFrame, target: ServingTarget, rejected_to: str,
               loaded_at: datetime | None = None) -> DataFrame:
    """Load daily gold rows into the serving table; returns them. Rejected rows go to the folder ``rejected_to``.

    The gold rows are checkpointed first (one row per day, region and
    category), so the two writes do not recompute them.
    """
    shared_dir(spark)
    loadable, rejected = serving.conform_daily(daily.checkpoint(), loaded_at or datetime.now(timezone.utc))
    write_serving_table(loadable, target, DAILY_KEYS)
    rejected.write.mode("overwrite").parquet(rejected_to)
    return loadable


def load_profiles(spark: SparkSession, profiles: DataFrame, target: ServingTarget, rejected_to: str,
                  updated_at: datetime | None = None) -> DataFrame:
    """Load churn-flagged profiles into the serving table; returns them. Rejected rows go to ``rejected_to``.

    The profiles (one row per user) are checkpointed first so both writes read them once.
    """
    shared_dir(spark)
    flagged = transactions.flag_churn(profiles.checkpoint())
    loadable, rejected = serving.conform_profiles(flagged, updated_at or datetime.now(timezone.utc))
    write_serving_table(loadable, target, ["user_id"])
    rejected.write.mode("overwrite").parquet(rejected_to)
    return loadable


def run_serving_load_daily(spark: SparkSession, root: str) -> DataFrame:
    """Load the daily gold table into the keyed serving table; returns the loaded rows."""
    out = run_dir(spark, "serving_load_daily")
    load_daily(spark, transactions.daily_events(silver(spark, root, DAILY_INPUTS)),
               ServingTarget(out, "daily_events"), f"{out}/rejected")
    return spark.read.parquet(f"{out}/daily_events")


def run_serving_load_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Load churn-flagged user profiles into the keyed serving table; returns the loaded rows."""
    out = run_dir(spark, "serving_load_profiles")
    load_profiles(spark, transactions.user_profiles(silver(spark, root, PROFILE_INPUTS)),
                  ServingTarget(out, "user_profiles"), f"{out}/rejected")
    return spark.read.parquet(f"{out}/user_profiles")


def run_upsert_user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Merge this run's profiles into the stored profile table, written to a new location."""
    out = run_dir(spark, "upsert_user_profiles")
    updates = load_profiles(spark, transactions.user_profiles(silver(spark, root, PROFILE_INPUTS)),
                            ServingTarget(f"{out}/load", "user_profiles"), f"{out}/rejected")
    target = read_table(spark, root, "profile_store")
    merged = serving.upsert_by_key(target, updates, ["user_id"])
    merged.write.mode("overwrite").parquet(f"{out}/profiles")
    return spark.read.parquet(f"{out}/profiles")


# Load times of the profile history; each load sees the files landed before its day, the last one all files.
PROFILE_LOADS = (datetime(2026, 1, 25, tzinfo=timezone.utc), datetime(2026, 2, 1, tzinfo=timezone.utc))


def run_profile_history(spark: SparkSession, root: str, loads: tuple[datetime, ...] = PROFILE_LOADS) -> DataFrame:
    """Every version of each user's profile with the time span in which it was valid, load after load.

    A load reads the history that the one before it stored and writes its own
    to a new folder, so a load that fails can run again.
    """
    out = run_dir(spark, "profile_history")
    history = serving.first_versions(read_table(spark, root, "profile_store"))
    rows = landed(spark, root)
    landed_on = F.regexp_extract("source_file", r"dt=(\d{4}-\d{2}-\d{2})", 1)
    for i, at in enumerate(loads):
        seen = rows if i == len(loads) - 1 else rows.filter(landed_on < at.date().isoformat())
        clean = cleaning.clean_transactions(seen.select(*cleaning.landed_columns_for(PROFILE_INPUTS)))
        flagged = transactions.flag_churn(transactions.user_profiles(clean), at)
        # Stored first: the load is used twice, and a sum of doubles must not come out differently.
        serving.conform_profiles(flagged, at)[0].write.parquet(f"{out}/load_{i}")
        serving.add_versions(history, spark.read.parquet(f"{out}/load_{i}"), at).write.parquet(f"{out}/history_{i}")
        history = spark.read.parquet(f"{out}/history_{i}")
    return history


def run_serving_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the daily and user gold tables that the keyed serving tables would reject."""
    rows = silver(spark, root, DAILY_INPUTS + PROFILE_INPUTS)
    daily = transactions.daily_events(rows)
    users = transactions.user_profiles(rows)
    return (serving.constraint_violations(daily, "daily_events", DAILY_KEYS, ["region", "category"],
                                          ["total_revenue", "avg_order"])
            .unionByName(serving.constraint_violations(users, "user_profiles", ["user_id"], ["user_id"],
                                                       ["lifetime_value", "avg_order"])))
